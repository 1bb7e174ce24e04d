"""Deduplication of redelivered log messages and detection of late arrivals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND_MS, window_start
from tillhouse.functions.text import fingerprint
from tillhouse.operators.ordered import (
    running_max,
    sliced_evenly,
    with_running_aggregates,
)
from tillhouse.plans.traffic.windows import WINDOW_MS
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.events import events, page_views
from tillhouse.sources.tables import read_table, read_topic, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import AppendTable, SnapshotTable

DEDUP_TTL_MS = 10 * SECOND_MS
WATERMARK_DELAY_MS = 3 * SECOND_MS


class RedeliveryFilter(StreamJob):
    """Drops an event if an identical payload arrived less than `memory_ms` earlier; each duplicate resets this TTL.

    Batches must be processed in arrival order. Only the last `memory_ms` of state is retained between batches.
    """

    name = "log_deduplicated"

    def __init__(self, warehouse: Warehouse, memory_ms: int = DEDUP_TTL_MS) -> None:
        super().__init__(warehouse)
        self._memory_ms = memory_ms
        self.memory = SnapshotTable(self.spark, self.state_path("recent_payloads"))
        self.kept = AppendTable(self.spark, self.output_path())

    def decode(self, stream: DataFrame) -> DataFrame:
        parsed = events(stream, "append_ms", "payload")
        return parsed.withColumn("delivery", fingerprint("payload")).drop("payload")

    def process(self, batch: DataFrame, version: int) -> None:
        if self.memory.has_history(version):
            batch = batch.unionByName(
                self.memory.read(version), allowMissingColumns=True
            )
        # Only the first occurrence in a TTL-sized time bucket can be kept, so a burst of duplicates is
        # pre-aggregated to one row per bucket before the shuffle.
        buckets = batch.groupBy(
            "delivery", window_start("append_ms", self._memory_ms).alias("slot")
        ).agg(
            F.min(F.struct("append_ms", "msg_seq", "mid", "ts")).alias("first"),
            F.max("append_ms").alias("last_ms"),
        )
        with cached(buckets):
            max_append_ms = buckets.agg(F.max("last_ms")).first()[0]
            gap_ms = F.col("first.append_ms") - F.lag("last_ms").over(
                Window.partitionBy("delivery").orderBy("slot")
            )
            deduplicated = buckets.withColumn("pause", gap_ms).filter(
                f"pause IS NULL OR pause >= {self._memory_ms}"
            )
            unexpired = buckets.filter(
                F.col("last_ms") + self._memory_ms > max_append_ms
            )
            run_concurrently(
                self.spark,
                partial(
                    self.kept.append,
                    version,
                    deduplicated.select("first.*").filter("msg_seq IS NOT NULL"),
                ),
                partial(
                    self.memory.replace,
                    version,
                    unexpired.selectExpr("delivery", "last_ms AS append_ms"),
                ),
            )

    def result(self) -> DataFrame:
        return self.kept.read().select("msg_seq", "append_ms", "mid", "ts")


def log_redelivery_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    memory_ms: int = DEDUP_TTL_MS,
) -> DataFrame:
    """Deduplicate the log stream by payload, with a state TTL of `memory_ms` (ten seconds by default)."""
    log = stream_topic(spark, source, "topic_log", in_arrival_order=True)
    return RedeliveryFilter(Warehouse(spark, output), memory_ms).catch_up(log)


def late_page_views(
    spark: SparkSession,
    source: str,
    window_ms: int = WINDOW_MS,
    wait_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """List the page views that a watermark would drop because they arrived after their window closed.

    `high_ts` is the maximum event time among the views that arrived earlier. `late_after_wait` indicates whether
    the view would still be dropped with a watermark delay of `wait_ms`.
    """
    views = page_views(read_topic(spark, source, "topic_log", in_arrival_order=True))
    sliced = sliced_evenly(
        views, "msg_seq", like=read_table(spark, source, "topic_log")
    )
    window_end = window_start("ts", window_ms) + window_ms
    late = with_running_aggregates(
        sliced, [], ["msg_seq"], {"high_ts": running_max("ts")}
    ).filter(window_end <= F.col("high_ts"))
    return late.select(
        "msg_seq",
        "mid",
        "ts",
        window_end.alias("window_end_ms"),
        "high_ts",
        (window_end <= F.col("high_ts") - wait_ms).alias("late_after_wait"),
    )
