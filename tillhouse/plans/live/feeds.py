"""Append-only feeds of finalized window aggregates and stream-stream join results.

Each entry point processes the backlog as a single batch, in which no row is late, and returns the feed's contents.
With a `trigger`, such as '2 seconds', it keeps consuming the input and doesn't return. Dimensions are read once at
the start of the run. See the `losses` module for how dropped rows are recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import MINUTE_MS
from tillhouse.functions.values import money_total
from tillhouse.operators.folds import keep_latest_change
from tillhouse.plans.comments.facts import (
    extract_comment_messages,
    decode_pair_records,
    extract_order_messages,
    encode_pair_records,
)
from tillhouse.plans.live.losses import (
    RAW_MESSAGE_COLUMNS,
    quarantine_future_messages,
    wait_and_report_late,
)
from tillhouse.plans.search.keywords import KeywordSummary, keywords
from tillhouse.plans.trade.order_lines import original_amount
from tillhouse.plans.trade.windows import SKU_AMOUNTS, SkuSummary, enrich_sku_windows
from tillhouse.plans.traffic.delivery import WATERMARK_DELAY_MS
from tillhouse.session import state_store_defaults
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.dimensions import Loader, make_table_loader
from tillhouse.sources.events import get_search_events
from tillhouse.sources.extracts import ORDER_LINES
from tillhouse.sources.tables import read_table, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob, with_trigger
from tillhouse.streaming.tables import AppendTable
from tillhouse.streaming.watermarks import (
    interval_join_streams,
    debounce_by_key,
    with_event_time_watermark,
    aggregate_tumbling_windows,
)


class SearchKeywordLog(StreamJob):
    """Appends the keywords of every search to a log. The dictionary can be any size and is reloaded for each batch."""

    name = "dwd_traffic_keyword"

    def __init__(self, warehouse: Warehouse, word_files: Loader) -> None:
        super().__init__(warehouse)
        self._word_files = word_files
        self.log = AppendTable(self.spark, self.output_path())

    def decode(self, stream: DataFrame) -> DataFrame:
        return get_search_events(stream, "append_ms")

    def process(self, batch: DataFrame, version: int) -> None:
        self.log.append(
            version,
            keywords(batch, self._word_files()).select(
                "msg_seq", "append_ms", "keyword"
            ),
        )

    def result(self) -> DataFrame:
        return self.log.read()


def live_keyword_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    wait_ms: int = WATERMARK_DELAY_MS,
    trigger: str | None = None,
) -> DataFrame:
    """Emit keyword counts for each 10-second window when it closes."""
    warehouse = Warehouse(spark, output)
    log_stream = stream_topic(spark, source, "topic_log", whole_backlog=True)
    keyword_job = SearchKeywordLog(
        warehouse, make_table_loader(spark, source, "word_files")
    )
    keyword_job.run(log_stream)
    occurrences = with_event_time_watermark(
        keyword_job.log.stream(), "append_ms", wait_ms
    )
    counts = aggregate_tumbling_windows(
        occurrences,
        KeywordSummary.windows.length_ms,
        ["keyword"],
        keyword_count=F.count("*"),
    )
    return _stream_to_table(
        warehouse,
        "live_keyword_window",
        counts,
        trigger,
        *([keyword_job.start(log_stream, trigger)] if trigger else []),
    )


def live_sku_order_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    wait_ms: int = WATERMARK_DELAY_MS,
    trigger: str | None = None,
) -> DataFrame:
    """Emit order amounts per SKU when each 10-second window closes, using only the deduplicated order lines.

    If a line is resent within 10 seconds, only its latest version is counted, in the window of its last commit.
    Waiting for these duplicates delays each window's output by a further 10 seconds.
    """
    warehouse = Warehouse(spark, output)
    name = "live_sku_order_window"
    length_ms = SkuSummary.windows.length_ms
    topic = stream_topic(spark, source, "topic_db", whole_backlog=True)
    line_versions = with_event_time_watermark(
        ORDER_LINES.every(topic, ["append_ms"]), "commit_ms", wait_ms
    )
    latest_lines = debounce_by_key(
        line_versions, length_ms, ORDER_LINES.keys, keep_latest_change
    )
    aggregations = {alias: money_total(column) for alias, column in SKU_AMOUNTS.items()}
    priced_lines = latest_lines.withColumn("split_original_amount", original_amount())
    totals = aggregate_tumbling_windows(
        priced_lines, length_ms, ["sku_id"], held_windows=1, **aggregations
    )
    enriched = enrich_sku_windows(totals, read_table(spark, source, "dim_store"))
    messages = parse_changes(
        topic, ORDER_LINES.table, ops=ORDER_LINES.ops, keep=RAW_MESSAGE_COLUMNS
    )
    return _stream_to_table(
        warehouse,
        name,
        enriched,
        trigger,
        quarantine_future_messages(warehouse, name, messages, "commit_ms", trigger),
    )


def live_comment_order_fact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    wait_ms: int = WATERMARK_DELAY_MS,
    trigger: str | None = None,
) -> DataFrame:
    """Interval-join each comment to its order's changes within one minute, keeping state for only about that long."""
    warehouse = Warehouse(spark, output)
    name = "live_comment_order"
    topic = stream_topic(spark, source, "topic_db", whole_backlog=True)
    comments = extract_comment_messages(
        parse_changes(topic, "comment_info", keep=["append_ms"]), "append_ms"
    )
    orders = extract_order_messages(
        parse_changes(topic, "order_info", keep=["append_ms"]), "append_ms"
    )
    pairs = interval_join_streams(
        comments, orders, ["order_key"], "ts_ms", "info_tm_ms", MINUTE_MS, wait_ms
    )
    records = encode_pair_records(pairs, read_table(spark, source, "dim_store"))
    messages = parse_changes(
        topic, "comment_info", "order_info", keep=RAW_MESSAGE_COLUMNS
    )
    quarantine_query = quarantine_future_messages(
        warehouse, name, messages, "ts_ms", trigger
    )
    return decode_pair_records(
        _stream_to_table(
            warehouse, name, records, trigger, quarantine_query, file_format="text"
        )
    )


def _stream_to_table(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    trigger: str | None,
    *auxiliary_queries: StreamingQuery,
    file_format: str = "json",
) -> DataFrame:
    """Append `stream` to the table `name` exactly once, await it and `auxiliary_queries`, and return the table."""
    writer = with_trigger(stream.writeStream, trigger).format(file_format)
    with state_store_defaults(warehouse.spark):
        query = writer.start(
            warehouse.path(name),
            checkpointLocation=warehouse.path("jobs", name, "checkpoint"),
        )
    wait_and_report_late(warehouse, name, query, *auxiliary_queries)
    return warehouse.spark.read.load(warehouse.path(name), file_format, stream.schema)
