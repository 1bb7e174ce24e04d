"""First visits and first cart additions of each day, with deduplication state that expires when the day ends.

Once counted, a visitor or user stays in the same window, even if an earlier event arrives out of order. Daily totals
are exact unless rows arrive more than `wait_ms` after the day ends. See the `losses` module for how dropped rows are
recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.live.losses import (
    RAW_MESSAGE_COLUMNS,
    quarantine_future_messages,
    wait_and_report_late,
)
from tillhouse.plans.trade.carts import CartUserSummary
from tillhouse.plans.traffic.delivery import WATERMARK_DELAY_MS
from tillhouse.plans.traffic.windows import HomeDetailSummary
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.events import get_page_views
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.summaries import DailyDistinctCountJob, as_additions
from tillhouse.streaming.watermarks import deduplicate_daily, with_event_time_watermark


class _StateStoreDedupMixin(DailyDistinctCountJob):
    """Deduplicates by key and day in Spark's state store, instead of in a state table that retains every day."""

    aggregates_stream = True

    def __init__(self, warehouse: Warehouse, wait_ms: int = WATERMARK_DELAY_MS) -> None:
        super().__init__(warehouse)
        self._wait_ms = wait_ms

    def decode(self, stream: DataFrame) -> DataFrame:
        return deduplicate_daily(
            with_event_time_watermark(self.occurrences(stream), "ts", self._wait_ms),
            self.keys,
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.add(version, as_additions(batch).withColumns(self.counts()))

    def wait_for(self, query: StreamingQuery) -> None:
        wait_and_report_late(self.warehouse, self.name, query)


class LiveHomeDetailSummary(_StateStoreDedupMixin, HomeDetailSummary):
    name = "live_home_detail_window"


class LiveCartUserSummary(_StateStoreDedupMixin, CartUserSummary):
    name = "live_cart_user_window"


def live_home_detail_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    wait_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Count daily unique visitors to home and product pages per 10-second window, evicting state for past days."""
    job = LiveHomeDetailSummary(Warehouse(spark, output), wait_ms)
    log_stream = stream_topic(spark, source, "topic_log", whole_backlog=True)
    quarantine_future_messages(
        job.warehouse,
        job.name,
        get_page_views(log_stream, *job.pages, columns=RAW_MESSAGE_COLUMNS),
        "ts",
    ).awaitTermination()
    return job.catch_up(log_stream)


def live_cart_user_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    wait_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Count users making their first cart addition of the day per 2-second window, evicting state for past days."""
    job = LiveCartUserSummary(Warehouse(spark, output), wait_ms)
    topic = stream_topic(spark, source, "topic_db", whole_backlog=True)
    cart_changes = parse_changes(topic, "cart_info", ops="cu", keep=RAW_MESSAGE_COLUMNS)
    quarantine_future_messages(
        job.warehouse, job.name, cart_changes, "commit_ms"
    ).awaitTermination()
    return job.catch_up(topic)
