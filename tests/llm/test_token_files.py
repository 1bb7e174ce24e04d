import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import chunks
from tillhouse.llm.queries import BYTE_TOKENIZER_FILE, token_file_index
from tillhouse.llm.range_coder import MAX_IDS_PER_BLOCK, decode_block, encode_block
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.word_tokenizer import WordTokenizer

FRAGMENTS = [
    *" \n\t\r.,'!-<|>09aZéàÅ× \u0085 　汉\x00\x1c",
    "'s",
    "'ll",
    " the",
    "x" * 23,
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(chunks.resolve_tokenizer_file(BYTE_TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def by_words(library) -> WordTokenizer:
    return WordTokenizer(library.to_str())


@pytest.mark.parametrize("vocabulary", [1, 2, 300, 50_257, 2**19])
def test_blocks_round_trip(vocabulary):
    rng = np.random.default_rng(vocabulary)
    blocks = [
        np.full(2048, vocabulary - 1),
        np.zeros(2048, int),
        np.arange(2048) % min(7, vocabulary),
    ]
    for length in (1, 2, 65, 511, 512, 513, 100_000):
        blocks += [
            rng.integers(0, vocabulary, length),
            rng.zipf(1.3, length) % vocabulary,
        ]
    for ids in blocks:
        assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_each_context_order_compresses_patterns_of_that_order():
    rng = np.random.default_rng(1)
    ids = rng.permutation(50_000)
    order0_ids = rng.choice(ids[:4], 20_000)
    order1_ids = np.resize(ids[:61], 20_000)
    # Each id has several possible successors, but each pair of ids has only one.
    order2_ids = np.resize(
        ids[np.outer(np.arange(1, 7), np.arange(7)).ravel() % 7], 20_000
    )
    noise_bits, *bits = (
        8 * len(encode_block(block, 50_000)) / len(block)
        for block in (ids, order0_ids, order1_ids, order2_ids)
    )
    assert noise_bits > 15 and bits[0] < 3 and bits[1] < 1 and bits[2] < 1


def test_rejects_corrupted_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(100), 100)
    # Deliberately corrupt the block by flipping one bit at each byte offset or by truncating it.
    bit_flipped_blocks = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in range(len(block))
    ]
    for corrupted_block in [*bit_flipped_blocks, block[:-4], b""]:
        with pytest.raises(ValueError, match="damaged"):
            decode_block(corrupted_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([100]), 100)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_tokenizer_matches_reference_tokenizer(library, by_words, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert by_words.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_small_cache_matches_reference_for_each_tokenizer_type(monkeypatch, name):
    monkeypatch.setattr(chunks, "_SLOT_BITS", 3)
    monkeypatch.setattr(chunks, "_MEMORY_CHUNKS", 150)
    tokenizer = Tokenizer.from_file(str(chunks.resolve_tokenizer_file(name)))
    encode = WordTokenizer(tokenizer.to_str()).encode
    for text in (generate_text(seed, 60, "ab") for seed in range(12)):
        assert encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_edge_case_rows_are_written_and_read_in_sorted_order(spark, tmp_path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000), "z" * 20_000]),
        (None, "no id"),
        (-4, "b"),
        (-4, "a"),
        (-4, "a"),
    ]
    ids, texts = zip(*rows, strict=True)
    df = with_conflicting_columns(documents(spark, texts, ids), "tie", "shard", "start")
    write_token_files(
        df,
        str(tmp_path / "ids"),
        chunks.resolve_tokenizer_file(BYTE_TOKENIZER_FILE),
        end_id=60_000,
    )

    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        )
    )
    actual = read_token_files(spark, str(tmp_path / "ids")).toArrow().sort_by("start")
    assert actual["doc_id"].to_pylist() == [doc_id for doc_id, _ in rows]
    assert actual["ids"].to_pylist() == [
        [*library.encode(text or "").ids, 60_000] for _, text in rows
    ]
    stored = pa.concat_tables(
        pq.read_table(file) for file in sorted((tmp_path / "ids").glob("*.parquet"))
    )
    assert (
        stored["doc_ids"].combine_chunks().flatten().to_pylist()
        == actual["doc_id"].to_pylist()
    )


def test_document_longer_than_block_round_trips(spark, tmp_path, library):
    df = documents(spark, ["before", " a b" * (MAX_IDS_PER_BLOCK // 2 + 5), "after"])
    write_token_files(
        df,
        str(tmp_path / "ids"),
        chunks.resolve_tokenizer_file(BYTE_TOKENIZER_FILE),
        end_id=2,
    )
    ids = np.append(
        np.tile(library.encode(" a b").ids, MAX_IDS_PER_BLOCK // 2 + 5), 2
    ).astype("<u4")
    _, long_row, last_row = sorted(
        read_token_files(spark, str(tmp_path / "ids"), with_ids=False).collect()
    )
    assert long_row == (1, 2, len(ids), zlib.crc32(ids)) and last_row.start == 2 + len(
        ids
    )


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "ids"),
        chunks.resolve_tokenizer_file(BYTE_TOKENIZER_FILE),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_sample_matches_reference_tokenizer(spark, sample, library):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(sample, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*library.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_index(spark, sample).collect()) == expected
