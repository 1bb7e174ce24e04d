"""Bounded, deterministic sampling of labelled texts for classifier training."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tables import sanitize_text
from tillhouse.operators.joins import join_lookup


def sample_labelled_texts(
    documents: DataFrame,
    label_column: str,
    max_texts: int,
    max_bytes: int,
    labels: DataFrame | None = None,
) -> tuple[list[str], list]:
    """Return up to `max_texts` untruncated texts, at most `max_bytes` in total, and their labels in pseudo-random order.

    `label_column` is read from `labels` if given, otherwise from `documents`. The join with `labels` is on doc_id and
    carries only the text hashes. Sampling is stratified: each label gets an equal share unless it runs out of rows.
    Duplicate texts count once, with their maximum label. Rows without a label or text are excluded, as is any text
    larger than a tenth of `max_bytes`. The sample depends only on the texts, not on their ids or partitioning.
    """
    hashed_df = documents.withColumn("text", sanitize_text()).select(
        "text",
        F.xxhash64("text").alias("key"),
        F.octet_length("text").alias("bytes"),
        "doc_id" if labels else label_column,
    )
    labelled_df = (
        join_lookup(hashed_df.drop("text"), labels, ["doc_id"], "inner")
        if labels
        else hashed_df
    )
    eligible_df = labelled_df.filter(
        F.isnotnull(label_column) & F.col("bytes").between(1, max_bytes // 10)
    )
    deduplicated_df = eligible_df.groupBy("key", "bytes").agg(
        F.max(label_column).alias("label")
    )
    # Approximate rank of each text within its label, ordered by key.
    rank = F.pmod("key", F.lit(2**53)) / 2**53 * F.col("count")
    with_counts_df = join_lookup(
        deduplicated_df, deduplicated_df.groupBy("label").count(), ["label"], "inner"
    )
    sampled_rows = (
        with_counts_df.filter(rank <= max_texts)
        .orderBy(rank, "key")
        .limit(max_texts)
        .collect()
    )

    cumulative_bytes = itertools.accumulate(row["bytes"] for row in sampled_rows)
    labels_by_key = {
        row["key"]: row["label"]
        for row, total in zip(sampled_rows, cumulative_bytes, strict=True)
        if total <= max_bytes
    }
    if not labels_by_key:
        return [], []
    text_table = (
        hashed_df.filter(f"key IN ({', '.join(map(str, labels_by_key))})")
        .select("key", "text")
        .distinct()
        .toArrow()
    )
    texts_by_key = dict(
        zip(text_table["key"].to_pylist(), text_table["text"].to_pylist(), strict=True)
    )
    return [texts_by_key[key] for key in labels_by_key], list(labels_by_key.values())
