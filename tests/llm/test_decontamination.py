"""Tests for benchmark decontamination. All texts and the edits applied to them are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import benchmark_matches, decontaminate
from tillhouse.llm.edit_distance import BitPatterns
from tillhouse.llm.queries import benchmark_contamination


def least_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`, by row-wise dynamic programming."""
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.minimum(
            row + 1, np.append(row[0] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def words(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "é", text[index] + "z"]) + text[index + 1 :]
        )
    return text


def items(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.text("abé", min_size=1), st.text("abéc"), st.sampled_from([1, 1, 9])
        ),
        min_size=1,
    )
)
def test_bit_parallel_distance_matches_dynamic_programming(cases):
    patterns = [pattern * repeats for pattern, _, repeats in cases]
    texts = [text * repeats for _, text, repeats in cases]
    ends = np.cumsum([len(text) for text in texts])
    code_points = np.array([ord(char) for char in "".join(texts)], np.int32)
    actual = BitPatterns(patterns).least_distances(
        np.arange(len(cases)), code_points, np.append(0, ends[:-1]), ends
    )
    assert actual.tolist() == list(map(least_distance, patterns, texts))


@pytest.mark.parametrize(
    ("error_rate", "block_chars"), [(0.1, 10**6), (0.2, 300), (0, 10**6)]
)
def test_matches_equal_brute_force(spark, error_rate, block_chars):
    rng = random.Random(1)
    questions = [
        generate_text(seed, n_words, "abcde")
        for seed, n_words in enumerate([5, 9, 11, 25, 45])
    ] + ["ab" * 32]
    texts = [
        generate_text(rng.random(), rng.randrange(8))
        + apply_random_edits(rng, question, round(len(question) * edit_rate))
        + generate_text(n, n % 3)
        for question in questions
        for n, edit_rate in enumerate([0, 0.04, 0.09, 0.1, 0.11, 0.13, 0.2, 0.23, 0.3])
    ]
    texts += [questions[3][:70], questions[3][70:]]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
        if (distance := least_distance(question, f" {words(text)} "))
        <= len(question) * error_rate + 1e-9
    }
    matches_df = benchmark_matches(
        documents(spark, texts),
        items(spark, questions),
        error_rate=error_rate,
        block_chars=block_chars,
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_handles_edge_case_rows(spark):
    question = generate_text(1, 20)
    reformatted = question.upper().replace(" ", ",\n ")
    long_text = "filler " * 299_590 + question + " filler" * 1000
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 101, 102, 102, None]
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, reformatted, long_text, question, "clean", question],
        ids,
    )
    benchmark_df = items(spark, [question, question, None, "", "x"], [7, 7, 8, 9, None])
    assert set(benchmark_matches(docs_df, benchmark_df).collect()) == {
        (doc_id, 7, 0) for doc_id in (100, 101, 102, None)
    }

    conflicting_df = with_conflicting_columns(docs_df, "item_id", "distance")
    clean_df = decontaminate(
        conflicting_df, with_conflicting_columns(benchmark_df, "doc_id")
    )
    assert clean_df.columns == conflicting_df.columns
    assert sorted(collect_by_id(clean_df)) == list(range(len(EDGE_CASE_TEXTS)))


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, [generate_text(1, 20)]), items(spark, [])
        ).count()
        == 1
    )
    assert (
        decontaminate(
            documents(spark, []), items(spark, [generate_text(1, 20)])
        ).count()
        == 0
    )


def test_flags_exactly_the_contaminated_sample_documents(spark, sample):
    questions = {
        row["item_id"]: words(row["text"])
        for row in read_sample_rows(sample, "benchmark")
    }
    texts = {
        row["doc_id"]: words(row["text"])
        for row in read_sample_rows(sample, "documents")
    }
    expected = {
        doc_id: [n for n, item in questions.items() if item in text]
        for doc_id, text in texts.items()
    }
    actual = collect_by_id(benchmark_contamination(spark, sample))
    assert {doc_id: row["item_ids"] for doc_id, row in actual.items()} == expected
    assert (
        0
        < sum(row["contaminated"] for row in actual.values())
        == sum(map(bool, expected.values()))
    )
