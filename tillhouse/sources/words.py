"""Word lists stored as text files: sensitive words (.txt), dictionaries (.dic) and keyword tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import LINE_BREAKS, split_on_chars, trim


def read_text_objects(spark: SparkSession, bucket: str) -> DataFrame:
    """Read each file under `bucket` as UTF-8 into a single row of `object_name` and `object_text`."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(bucket)
    )
    return files_df.select(
        F.substring_index("path", "/", -1).alias("object_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("object_text"),
    )


def filter_sensitive_word_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(F.col("object_name").endswith(".txt"))


def parse_sensitive_words(files_df: DataFrame) -> DataFrame:
    """Parse the sensitive-word files into one `word` row per entry, including duplicates."""
    return _entries(filter_sensitive_word_files(files_df), "," + LINE_BREAKS)


def sensitive_words(files_df: DataFrame) -> DataFrame:
    """Return the distinct sensitive words (case-sensitive)."""
    return parse_sensitive_words(files_df).distinct()


def parse_dictionary_words(files_df: DataFrame) -> DataFrame:
    """Parse the dictionary files, one word per line, into the distinct words used for Chinese word segmentation."""
    return _entries(
        files_df.filter(F.col("object_name").endswith(".dic")), LINE_BREAKS
    ).distinct()


def keyword_tags(files_df: DataFrame) -> DataFrame:
    """Return the distinct (`word`, `tag`) pairs, skipping lines without exactly two non-empty fields."""
    lines_df = files_df.filter(F.col("object_name") == "keyword_tags.csv").select(
        F.explode(split_on_chars("object_text", LINE_BREAKS)).alias("line")
    )
    valid_lines_df = lines_df.filter(F.col("line").rlike(r"\A[^,]+,[^,]+\z"))
    return valid_lines_df.select(
        F.substring_index("line", ",", 1).alias("word"),
        F.substring_index("line", ",", -1).alias("tag"),
    ).distinct()


def _entries(files_df: DataFrame, separators: str) -> DataFrame:
    tokens_df = files_df.select(
        F.explode(split_on_chars("object_text", separators)).alias("piece")
    )
    return tokens_df.select(trim("piece").alias("word")).filter("word != ''")
