import itertools
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.chunks import resolve_tokenizer_file
from tillhouse.llm.queries import PIECE_MODEL_FILE, sentence_piece_ids
from tillhouse.llm.sentence_pieces import (
    StreamingViterbi,
    Vocabulary,
    decode_pieces,
    encode_pieces,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(resolve_tokenizer_file(PIECE_MODEL_FILE).read_bytes())


def reference_viterbi(
    text: str, pieces: dict[str, tuple[int, int]], byte_ids: dict[int, int]
) -> list[int]:
    fallback_cost = max(cost for _, cost in pieces.values()) + 10 * 2**16
    best = [(0, 0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (
                best[-1][0] + fallback_cost,
                end - 1,
                [byte_ids[byte] for byte in text[end - 1].encode()],
            )
        ]
        for start in range(max(0, end - 16), end):
            if piece := pieces.get(text[start:end]):
                candidates.append((best[start][0] + piece[1], start, [piece[0]]))
        best.append(min(candidates))
    ids, end = [], len(text)
    while end:
        _, end, step_ids = best[end]
        ids += reversed(step_ids)
    return ids[::-1]


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(1, 4), min_size=1
    ),
    st.text("aaabbé", max_size=60),
)
def test_streaming_viterbi_matches_reference(costs, text):
    pieces = {
        piece: (piece_id, cost)
        for piece_id, (piece, cost) in enumerate(costs.items(), 256)
    }
    byte_ids = {byte: byte for byte in range(256)}
    assert list(
        StreamingViterbi(pieces, byte_ids, -1).encode(text)
    ) == reference_viterbi(text, pieces, byte_ids)


def test_emits_ids_incrementally_on_unbounded_input(vocabulary):
    read_counter = itertools.count()
    char_stream = (
        char for char, _ in zip(itertools.cycle("thequickbrownfox"), read_counter)
    )
    viterbi = StreamingViterbi(
        vocabulary.pieces, vocabulary.byte_ids, vocabulary.unknown_id
    )
    piece_lengths = {
        piece_id: len(piece) for piece, (piece_id, _) in vocabulary.pieces.items()
    }
    emitted_chars = sum(
        piece_lengths[piece_id]
        for piece_id in itertools.islice(viterbi.encode(char_stream), 500)
    )
    assert next(read_counter) - emitted_chars <= max(piece_lengths.values())


def test_diverging_paths_are_resolved_at_end_of_long_run():
    pieces = {"x": (1, 1), "xa": (2, 1), "aa": (3, 1)}
    for length, first_id in [(400_000, 1), (400_001, 2)]:
        assert list(
            StreamingViterbi(pieces, {}, 0).encode("x" + "a" * length + "x")
        ) == [first_id, *[3] * 200_000, 1]


def test_out_of_vocabulary_character_maps_to_unknown_id_without_byte_fallback():
    assert list(StreamingViterbi({"a": (5, 1)}, {}, 0).encode("a汉a")) == [5, 0, 5]


def test_edge_case_rows_match_reference_and_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        " " * 70,
        generate_text(1, 8000),
        "a" * 20_000,
    ]
    df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "piece_ids"
    )
    encoded_df = encode_pieces(df, resolve_tokenizer_file(PIECE_MODEL_FILE))
    assert encoded_df.columns == df.columns
    actual = encoded_df.select(
        "piece_ids",
        decode_pieces("piece_ids", resolve_tokenizer_file(PIECE_MODEL_FILE)),
    ).collect()
    assert actual == [
        (
            (
                reference_viterbi(f" {text}", vocabulary.pieces, vocabulary.byte_ids),
                text,
            )
            if text
            else ([], "")
        )
        for text in texts
    ]


def test_unigram_model_ids_match_sentencepiece(spark, tmp_path):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(resolve_tokenizer_file(PIECE_MODEL_FILE).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    # Synthetic log-probabilities, in multiples of 1/16 so that floating-point sums are exact.
    rng = random.Random(1)
    for piece in model.pieces:
        piece.score = -rng.randrange(64, 256) / 16
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [
        *(generate_text(seed, 40) for seed in range(50)),
        *(text for text in EDGE_CASE_TEXTS[1:] if "▁" not in text),
    ]
    actual = (
        encode_pieces(documents(spark, texts), tmp_path / "unigram.model")
        .toArrow()["piece_ids"]
        .to_pylist()
    )
    assert actual == sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    ).encode(texts)


def test_decode_handles_null_special_and_invalid_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([1, 272, 2],), ([272, None, 10**6],), ([272, 3 + 0xFF],)],
        "ids ARRAY<INT>",
    )
    actual = [
        text
        for (text,) in df.select(
            decode_pieces("ids", resolve_tokenizer_file(PIECE_MODEL_FILE))
        ).collect()
    ]
    assert actual == ["", "the", "the ⁇  ⁇ ", "the�"]


def test_empty_input(spark):
    assert (
        encode_pieces(
            documents(spark, []), resolve_tokenizer_file(PIECE_MODEL_FILE)
        ).collect()
        == []
    )


def test_sentencepiece_decodes_sample_ids_to_original_text(spark, sample):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(PIECE_MODEL_FILE))
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    rows = sentence_piece_ids(spark, sample).toArrow().to_pylist()
    assert {
        row["doc_id"]: processor.decode(row["piece_ids"])
        for row in rows
        if row["round_trip"]
    } == texts
    assert sum(row["n_tokens"] for row in rows) < 1.05 * sum(
        len(processor.encode(text)) for text in texts.values()
    )
