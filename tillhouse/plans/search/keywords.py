"""Search keyword jobs. Keywords are timestamped by ingestion time, and redelivered messages are not deduplicated."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND_MS, format_shop_date
from tillhouse.functions.spans import (
    HAN_PATTERN,
    Segmenter,
    longest_match,
    build_quantity_pattern,
    smart,
)
from tillhouse.functions.text import fold_width_and_case, trim
from tillhouse.operators import heavy_hitters
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.word_search import with_word_spans
from tillhouse.plans.traffic.facts import read_page_stream
from tillhouse.sources.dimensions import Loader, make_table_loader
from tillhouse.sources.events import get_search_events
from tillhouse.sources.tables import read_table, read_topic, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.words import parse_dictionary_words, sensitive_words
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.summaries import SummaryJob, WindowSummarySpec, as_additions
from tillhouse.streaming.tables import SnapshotTable


def keywords(
    searches_df: DataFrame, word_files: DataFrame, segmenter: Segmenter = longest_match
) -> DataFrame:
    """Tokenize the search text in `item` into one row per `keyword`, with a zero-based `token_no`.

    Latin letters are normalized for case and width. Han text has no spaces, so it is segmented with the dictionary.
    """
    dictionary_df = parse_dictionary_words(word_files).filter(
        F.col("word").rlike(rf"\A{HAN_PATTERN}+\z")
    )
    normalized_text = fold_width_and_case("item")
    tokenized_df = with_word_spans(
        searches_df,
        normalized_text,
        dictionary_df,
        segmenter,
        pa.list_(pa.string()),
        "keywords",
    )
    return tokenized_df.select(
        *searches_df.columns, F.posexplode("keywords").alias("token_no", "keyword")
    )


def keyword_tokens(
    spark: SparkSession, source: str, *, segmenter: Segmenter = longest_match
) -> DataFrame:
    """Tokenize search queries with a pluggable segmenter, which defaults to forward maximum matching."""
    searches_df = get_search_events(read_topic(spark, source, "topic_log"))
    return keywords(
        searches_df, read_table(spark, source, "word_files"), segmenter
    ).select("msg_seq", "token_no", "keyword")


def keyword_smart_segmentation(spark: SparkSession, source: str) -> DataFrame:
    """Tokenize search queries in smart mode, which resolves ambiguous splits and keeps numbers with their units."""
    return keyword_tokens(spark, source, segmenter=smart)


def kiosk_search_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Tokenize kiosk search queries in smart mode, merging numbers with the units listed in `unit_words`."""
    unit_rows = (
        read_table(spark, source, "unit_words")
        .select(fold_width_and_case("unit"))
        .collect()
    )
    segmenter = partial(
        smart, quantity=build_quantity_pattern(unit for (unit,) in unit_rows)
    )
    tokens_df = keywords(
        read_table(spark, source, "search_texts"),
        read_table(spark, source, "word_files"),
        segmenter,
    )
    return tokens_df.select("msg_seq", "token_no", "keyword")


def keyword_daily_top(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """Rank each day's most searched keywords, breaking ties by keyword in ascending order."""
    searches_df = get_search_events(read_topic(spark, source, "topic_log"), "append_ms")
    counts_df = (
        keywords(searches_df, read_table(spark, source, "word_files"))
        .groupBy(format_shop_date("append_ms").alias("cur_date"), "keyword")
        .agg(
            F.count("*").alias("keyword_count"),
            F.count_distinct("mid").alias("device_count"),
        )
    )
    rank_no = F.row_number().over(
        Window.partitionBy("cur_date").orderBy(F.desc("keyword_count"), "keyword")
    )
    ranked_df = counts_df.select(
        "cur_date", rank_no.alias("rank_no"), "keyword", "keyword_count", "device_count"
    )
    return ranked_df.filter(F.col("rank_no") <= top)


def sensitive_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """Count searches whose full trimmed text exactly matches a sensitive word, per event date and word."""
    terms_df = get_search_events(read_topic(spark, source, "topic_log")).withColumn(
        "word", trim("item")
    )
    sensitive_df = join_lookup(
        terms_df,
        sensitive_words(read_table(spark, source, "word_files")),
        ["word"],
        "left_semi",
    )
    return sensitive_df.groupBy(format_shop_date("ts").alias("cur_date"), "word").agg(
        F.count("*").alias("search_count"),
        F.count_distinct("mid").alias("device_count"),
    )


class KeywordSummary(SummaryJob):
    """Counts keywords in 10-second tumbling windows of ingestion time. Each micro-batch reloads the dictionary."""

    name = "dws_traffic_keyword_window"
    windows = WindowSummarySpec(
        10 * SECOND_MS, ["keyword"], {"keyword_count": "bigint"}
    )

    def __init__(self, warehouse: Warehouse, word_files: Loader) -> None:
        super().__init__(warehouse)
        self._word_files = word_files

    def decode(self, stream: DataFrame) -> DataFrame:
        return get_search_events(stream, "append_ms").selectExpr(
            "append_ms AS ts", "item"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.add(
            version,
            as_additions(
                keywords(batch, self._word_files()).withColumn(
                    "keyword_count", F.lit(1)
                )
            ),
        )


def dws_traffic_keyword_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pages: str | None = None,
) -> DataFrame:
    """Count search keywords in 10-second tumbling windows."""
    job = KeywordSummary(
        Warehouse(spark, output), make_table_loader(spark, source, "word_files")
    )
    return job.catch_up(read_page_stream(spark, source, pages))


class HotKeywords(StreamJob):
    """Tracks heavy hitters: keywords with at least `share` of all occurrences, using at most `capacity` counters."""

    name = "ads_hot_keywords"

    def __init__(
        self,
        warehouse: Warehouse,
        word_files: Loader,
        share: float = 0.005,
        capacity: int = 2_000,
    ) -> None:
        super().__init__(warehouse)
        self._word_files = word_files
        self._share = share
        self._capacity = capacity
        self.summary = SnapshotTable(self.spark, self.output_path())

    def decode(self, stream: DataFrame) -> DataFrame:
        return get_search_events(stream).select("item")

    def process(self, batch: DataFrame, version: int) -> None:
        previous_summary_df = (
            self.summary.read(version) if self.summary.has_history(version) else None
        )
        occurrences_df = keywords(batch, self._word_files()).select("keyword")
        self.summary.replace(
            version,
            heavy_hitters.summarise(
                occurrences_df, self._capacity, previous_summary_df
            ),
        )

    def result(self) -> DataFrame:
        frequent_df = heavy_hitters.find_frequent_items(
            self.summary.read(), self._share, self._capacity
        )
        return frequent_df.toDF("keyword", "estimated_count", "total_count")


def approx_hot_keywords(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Track keywords that account for at least 0.5% of all keyword occurrences, using bounded memory."""
    job = HotKeywords(
        Warehouse(spark, output), make_table_loader(spark, source, "word_files")
    )
    return job.catch_up(stream_topic(spark, source, "topic_log"))
