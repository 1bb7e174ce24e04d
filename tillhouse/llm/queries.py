"""Queries that run each operator over its full input table in a source directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chunks import resolve_tokenizer_file
from tillhouse.llm.decontamination import benchmark_matches
from tillhouse.llm.embedding_dedup import find_embedding_components
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.line_templates import drop_template_lines
from tillhouse.llm.minhash_dedup import find_near_duplicate_components
from tillhouse.llm.sentence_pieces import encode_pieces
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.session import new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return the benchmark items found in each document, allowing an edit distance of up to 10% of the item length."""
    documents = read_corpus_table(spark, source, "documents")
    matches = benchmark_matches(
        documents, read_corpus_table(spark, source, "benchmark")
    )
    return (
        documents.select("doc_id")
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("distance") > 0).alias("contaminated"),
            F.count("distance").alias("n_items"),
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.min("distance").alias("least_distance"),
        )
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.9."""
    return find_embedding_components(
        read_corpus_table(spark, source, "embeddings"), threshold=0.9
    )


def minhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and Jaccard similarity >= 0.8."""
    return find_near_duplicate_components(
        read_corpus_table(spark, source, "documents"), shingle_words=4, threshold=0.8
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose template occurs in five or more distinct texts from each document."""
    cleaned = drop_template_lines(read_corpus_table(spark, source, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def token_file_index(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token ids, then read back each document's location, length and checksum."""
    path = output or new_scratch_path(spark, "token-files")
    documents = read_corpus_table(spark, source, "documents")
    write_token_files(
        documents,
        path,
        resolve_tokenizer_file(BYTE_TOKENIZER_FILE, tokenizers),
        end_id=END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, path, with_ids=False)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, source, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    documents = read_corpus_table(spark, source, "documents")
    model = fit_language_model(documents.filter(~_is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier; return per-document counts and a digest of what remains."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    n_removed = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(
        read_corpus_table(spark, source, "documents"), min_bytes=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sentence_piece_ids(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return piece_ids_with_round_trip(
        read_corpus_table(spark, source, "documents"), tokenizers
    )


def piece_ids_with_round_trip(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Return doc_id, piece_ids, n_tokens and round_trip (whether the ids decode to the original text) for each row."""
    encoded = encode_pieces(
        documents.select("doc_id", "text"),
        resolve_tokenizer_file(PIECE_MODEL_FILE, tokenizers),
        verify=True,
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def _is_held_out() -> Column:
    """Return the predicate for the 25% holdout set, based on the CRC-32 of doc_id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
