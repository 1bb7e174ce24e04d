"""Two strategies for order lines with multiple versions: emit retractions, or buffer and deduplicate.

Both rely on arrival time ordering, so micro-batches must be processed in arrival order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND_MS
from tillhouse.operators.folds import aggregate_columns, keep_last_by
from tillhouse.operators.holds import with_hold_start
from tillhouse.operators.ordered import sliced_evenly, with_previous
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.changes import parse_changes, fields
from tillhouse.sources.extracts import amount_fields
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import AppendTable, SnapshotTable

BUFFER_MS = 5 * SECOND_MS
_MIN_LONG = -(2**63)


def extract_line_versions(topic: DataFrame) -> DataFrame:
    """Extract all order-line inserts and updates, including redeliveries. `ts_ms` is the commit time."""
    changes = parse_changes(topic, "order_detail", ops="cu", keep=["append_ms"]).filter(
        "image.id IS NOT NULL"
    )
    return changes.select(
        "msg_seq",
        "append_ms",
        *fields("id", "order_id", "sku_id"),
        *amount_fields("split_total_amount"),
        F.col("commit_ms").alias("ts_ms"),
    )


class LineRetractions(StreamJob):
    """Append each version with sign 1, preceded by a retraction of the previous version (sign -1, amount negated)."""

    name = "dwd_trade_order_detail_signed"
    reuses_batch = True

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._last = self.state(
            "last_versions", ["id"], keep_last_by("version", "msg_seq")
        )
        self.signed = AppendTable(self.spark, self.output_path())

    def decode(self, stream: DataFrame) -> DataFrame:
        line_struct = F.struct("order_id", "sku_id", "split_total_amount", "ts_ms")
        return extract_line_versions(stream).select(
            "id", "msg_seq", line_struct.alias("line")
        )

    def process(self, batch: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            partial(
                self._last.merge, version, batch.withColumn("version", F.lit(version))
            ),
            lambda: self.signed.append(version, self._signed_rows(batch, version)),
        )

    def _signed_rows(self, batch: DataFrame, version: int) -> DataFrame:
        versions = batch
        if self._last.has_history(version):
            prior_state = self._last.lookup(batch.select("id"), version)
            versions = batch.union(prior_state.select("id", F.lit(_MIN_LONG), "line"))
        lagged = with_previous(
            sliced_evenly(versions, "msg_seq", like=batch), ["id"], ["msg_seq"], "line"
        )
        changelog = (
            lagged.filter(F.col("msg_seq") != _MIN_LONG)
            .selectExpr(
                "msg_seq", "id", "stack(2, -1, previous, 1, line) AS (sign, line)"
            )
            .filter("line IS NOT NULL")
        )
        return changelog.selectExpr(
            "msg_seq",
            "sign",
            "id",
            "line.order_id",
            "line.sku_id",
            "if(sign = 1, line.split_total_amount, -line.split_total_amount) AS split_total_amount",
            "line.ts_ms",
        )

    def result(self) -> DataFrame:
        return self.signed.read()


def order_detail_retract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert order-line versions into a signed changelog that downstream jobs can sum directly."""
    topic = stream_topic(spark, source, "topic_db", in_arrival_order=True)
    return LineRetractions(Warehouse(spark, output)).catch_up(topic)


class LineDedupBuffer(StreamJob):
    """Buffer each line for `hold_ms` after it arrives, then emit the latest version received in that window.

    The watermark is the latest arrival time of any message. Closed windows are appended to the output and
    evicted, so only open windows are kept in state.
    """

    name = "dwd_trade_order_detail_held"

    def __init__(self, warehouse: Warehouse, hold_ms: int = BUFFER_MS) -> None:
        super().__init__(warehouse)
        self._hold_ms = hold_ms
        self.open = SnapshotTable(self.spark, self.state_path("open_holds"))
        self.ended = AppendTable(self.spark, self.output_path())

    def process(self, batch: DataFrame, version: int) -> None:
        watermark_ms = batch.agg(F.max("append_ms")).first()[0]
        arrivals = extract_line_versions(batch).select(
            "id",
            "append_ms",
            F.lit(1).cast("bigint").alias("version_count"),
            F.struct("ts_ms", "append_ms", "msg_seq", "split_total_amount").alias(
                "winner"
            ),
        )
        if self.open.has_history(version):
            # Replay each open window as a single arrival at its start time, so it is restored unchanged.
            arrivals = arrivals.unionByName(
                self.open.read(version).withColumnRenamed("hold_start_ms", "append_ms")
            )

        with cached(arrivals):
            windowed = with_hold_start(
                arrivals, "id", "append_ms", self._hold_ms, "hold_start_ms"
            )
            windows = aggregate_columns(version_count=F.sum, winner=F.max)(
                windowed, ["id", "hold_start_ms"]
            )
            is_closed = F.coalesce(
                F.col("hold_start_ms") + self._hold_ms <= watermark_ms, F.lit(False)
            )
            with cached(windows):
                self.ended.append(version, windows.filter(is_closed))
                self.open.replace(version, windows.filter(~is_closed))

    def result(self) -> DataFrame:
        """Return the closed windows, plus provisional results for open windows assuming no further input."""
        windows = self.ended.read().unionByName(self.open.read())
        return windows.select(
            "id",
            "hold_start_ms",
            "version_count",
            "winner.msg_seq",
            "winner.split_total_amount",
            "winner.ts_ms",
        )


def order_detail_timed_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    hold_ms: int = BUFFER_MS,
) -> DataFrame:
    """Deduplicate order lines within `hold_ms` (five seconds by default), keeping the latest version by commit time."""
    topic = stream_topic(spark, source, "topic_db", in_arrival_order=True)
    return LineDedupBuffer(Warehouse(spark, output), hold_ms).catch_up(topic)
