"""Tests for the bag-of-n-grams features and training data sampling shared by both classifiers."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text
from tillhouse.llm import subwords
from tillhouse.llm.sampling import sample_labelled_texts


@pytest.mark.parametrize("stretch", [1, 7, 16, 10_000])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(subwords, "_CHARS_AT_ONCE", stretch)
    texts = ["", "Abab, AB!", "...", generate_text(1, 20, "abé"), "a", ""]
    bags = subwords.SubwordHasher(range(1, 5), bits=30, categories="L").counted(texts)
    for text, counts in zip(
        texts, np.split(bags.values, bags.offsets[1:-1]), strict=True
    ):
        words = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        ngrams = Counter(
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        assert sorted(counts) == sorted(
            count for ngram, count in ngrams.items() if ngram != " "
        )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts = [generate_text(n, 10) for n in range(1000)] + ["copied"] * 500 + [None, ""]
    labelled_df = documents(spark, texts).withColumn("label", F.expr("doc_id < 100"))
    sampled, labels = sample_labelled_texts(
        labelled_df, "label", max_texts=120, max_bytes=10**6
    )
    assert len(set(sampled)) == 120 and 40 < sum(labels) < 80
    assert labels == [texts.index(text) < 100 for text in sampled]
    byte_limited, _ = sample_labelled_texts(
        labelled_df.repartition(5), "label", max_texts=120, max_bytes=2000
    )
    assert (
        byte_limited == sampled[: len(byte_limited)]
        and 1900 < len("".join(byte_limited)) <= 2000
    )
