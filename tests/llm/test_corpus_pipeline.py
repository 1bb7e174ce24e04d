import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    with_conflicting_columns,
    write_source,
)
from tillhouse.llm.tables import read_corpus_table
from tillhouse.session import materialize

FOOTER = "\nbad cafe faded a decade"


def generate_english_text(seed: int, n_words: int = 80) -> str:
    return generate_text(seed, n_words, "abcdefgh")


@pytest.mark.side_by_side
def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_english_text(n) for n in range(10)} | {
        n: generate_text(n, 80, "mnopqrst") for n in range(10, 20)
    }
    question = generate_english_text(99, 25)
    texts = {n: text + FOOTER * (n < 10) for n, text in clean_texts.items()}
    texts |= {
        20: None,
        21: "1234",
        22: "汉字",
        23: FOOTER,
        24: clean_texts[3] + " dab",
        25: texts[12],
    }
    texts[26] = f"{generate_english_text(26)} {question.replace('a', 'b', 3)}"
    rows = [
        (n, text, "en" if n < 10 else "fr" if n < 19 else None, None, None)
        for n, text in texts.items()
    ]
    source_dir = write_source(
        spark,
        tmp_path,
        documents=[*rows, rows[1], (None, generate_english_text(27), "en", None, None)],
        benchmark=[(1, question)],
    )

    docs_df, dropped_ids = (
        with_conflicting_columns(
            read_corpus_table(spark, source_dir, "documents"),
            "score",
            "n_lines",
            "kept",
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, source_dir), "stage")
        assert (
            docs_df.dtypes == read_corpus_table(spark, source_dir, "documents").dtypes
        )
        dropped_ids.append(input_ids - {row.doc_id for row in docs_df.collect()})
    assert dropped_ids == [{20, 21, 22}, {23}, {24, 25, None}, {26}]
    retained = collect_by_id(docs_df)
    assert {n: row["text"] for n, row in retained.items()} == clean_texts | {
        0: texts[0]
    }
    assert retained[19]["lang"] == "fr" and all(
        row["n_chars"] == len(row["text"]) for row in retained.values()
    )

    encoded = collect_by_id(corpus_pipeline.run(spark, source_dir))
    assert encoded.keys() == clean_texts.keys() and all(
        row["round_trip"] for row in encoded.values()
    )


@pytest.mark.side_by_side
def test_detects_contamination_after_line_dedup_removes_middle_of_item(spark, tmp_path):
    question = f"a faded cab hedged a bag\n{generate_english_text(99, 30)}\neach deaf chef ached badly"
    contaminated_rows = [
        (
            n,
            f"{generate_english_text(n)} {question} {generate_english_text(n + 50)}",
            "en",
            None,
            None,
        )
        for n in range(6)
    ]
    clean_row = (
        6,
        f"{generate_english_text(6)} a faded cab hedged a bag",
        "en",
        None,
        None,
    )
    source_dir = write_source(
        spark,
        tmp_path,
        documents=[*contaminated_rows, clean_row],
        benchmark=[(1, question), (2, None)],
    )
    deduped_df = corpus_pipeline.drop_boilerplate(
        spark, read_corpus_table(spark, source_dir, "documents"), source_dir
    )
    assert sum(question in row.text for row in deduped_df.collect()) == 1
    assert list(
        collect_by_id(
            corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, source_dir)
        )
    ) == [6]


@pytest.mark.side_by_side
def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_source(spark, tmp_path, documents=[], benchmark=[])
        ).count()
        == 0
    )
