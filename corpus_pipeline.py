"""Corpus preprocessing pipeline: language ID, line dedup, near-dedup, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the source directory. Every stage except the last
returns the `documents` schema. Stage outputs are written to Parquet and read back by the next stage, so executor
loss never triggers recomputation of an earlier stage.

The first stage drops documents whose text is null or contains no letters. The third drops rows with a null doc_id
and deduplicates on doc_id. Extra columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate, expand_benchmark_fragments
from tillhouse.llm.language_id import drop_unidentified, fit_language_model
from tillhouse.llm.line_templates import drop_template_lines
from tillhouse.llm.minhash_dedup import drop_near_duplicates
from tillhouse.llm.queries import piece_ids_with_round_trip
from tillhouse.llm.tables import read_corpus_table
from tillhouse.session import ScratchSpace, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a labelled language, and fill null `lang` with the prediction."""
    identified_df = drop_unidentified(docs.select(COLUMNS), fit_language_model(docs))
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, then drop blank documents."""
    cleaned_df = drop_template_lines(docs.select(COLUMNS), keep_first=True).filter(
        F.col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, or a fragment of one left by line dedup."""
    return decontaminate(
        docs.select(COLUMNS),
        expand_benchmark_fragments(read_corpus_table(spark, sf_dir, "benchmark")),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip decoding check."""
    return piece_ids_with_round_trip(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("minhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the source directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")
