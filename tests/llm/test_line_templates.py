"""Tests for template-based line deduplication. All log lines, names and addresses are synthetic."""

from collections import Counter

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import sql
from tillhouse.llm.line_templates import drop_template_lines, template_lines
from tillhouse.llm.queries import line_dedup

NAMES = ["ada", "bo", "cy", "di"]


def page(doc_id: int) -> list[str]:
    return [
        f"Posted by {NAMES[doc_id % 4]} in the {generate_text(doc_id, 1)} section of this site",
        f"Posted by {generate_text(doc_id + 100, 8)}",
        "",
        f"  {doc_id}:00\tserver took {doc_id * 7} ms\r",
        f"{doc_id} {doc_id + 1} 3.5",
    ]


@pytest.mark.side_by_side
def test_replaces_variable_fields_with_wildcards_and_keeps_prose_in_same_leaf(spark):
    docs_df = documents(spark, ["\n".join(page(doc_id)) for doc_id in range(24)])
    assert set(
        template_lines(docs_df).select("line_no", "template", "n_documents").collect()
    ) == {
        (0, "Posted by <*> in the <*> section of this site", 24),
        (3, "<*> server took <*> ms", 24),
    }
    actual = collect_by_id(drop_template_lines(docs_df, keep_first=True))
    assert actual.pop(0)["text"] == "\n".join(page(0))
    for doc_id, row in actual.items():
        assert row["text"].split("\n") == [page(doc_id)[n] for n in (1, 2, 4)]
        assert (row["n_lines"], row["n_dropped"]) == (5, 2)


@pytest.mark.side_by_side
def test_replaces_field_with_wildcard_despite_majority_value(spark):
    texts = [
        f"{generate_text(doc_id, 5)}\nThis page was written by {name}"
        for doc_id, name in enumerate(["ada"] * 4 + ["bo"])
    ]
    actual = template_lines(documents(spark, texts)).collect()
    assert [row.template for row in actual] == ["This page was written by <*>"] * 5


@pytest.mark.side_by_side
def test_only_distinct_texts_count_towards_min_document_frequency(spark):
    texts = [
        f"{generate_text(doc_id, 5)}\nin five texts" + "\nin four texts" * bool(doc_id)
        for doc_id in range(5)
    ]
    texts += ["one text says it often\n" * 9] + ["a whole text that is copied"] * 9
    actual = collect_by_id(drop_template_lines(documents(spark, texts)))
    assert [actual[n]["text"] for n in range(len(texts))] == [
        text.replace("\nin five texts", "") for text in texts
    ]


@pytest.mark.side_by_side
def test_handles_edge_case_rows(spark):
    long_text = "-----\nmine alone\n" * 30_000
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "-----",
        "-----",
        *(f"-----\n{name}" for name in NAMES),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 101, 101, None, None, 102, 102]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "line", "leaf", "text_key", "n_lines", "_key_hash"
    )
    cleaned_df = drop_template_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    expected = [*EDGE_CASE_TEXTS, "mine alone\n" * 30_000, "", "", *NAMES]
    assert Counter(cleaned_df.select("doc_id", "text").collect()) == Counter(
        zip(ids, expected, strict=True)
    )


@pytest.mark.side_by_side
def test_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).count() == 0


@pytest.mark.side_by_side
def test_matches_reference_sql_on_sample_data(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert sorted(line_dedup(spark, sample).collect()) == sorted(
            connection.sql(sql.LINE_DEDUP).fetchall()
        )
