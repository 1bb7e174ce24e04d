"""Order-line join with a state TTL, so state size does not grow with history."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import any_of
from tillhouse.operators.folds import keep_last_by
from tillhouse.operators.joins import as_of_join
from tillhouse.plans.trade.order_lines import LINE_INPUTS, RETENTION_MS, line_columns
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.extracts import CdcExtract, extract_records
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import AppendTable, SnapshotTable


def _with_arrival_columns(extract: CdcExtract) -> CdcExtract:
    return replace(
        extract, columns=lambda: [*extract.columns(), "msg_seq", "append_ms"]
    )


_LINES, *_PARTNERS = map(_with_arrival_columns, LINE_INPUTS)


def join_lines_within_retention(
    lines: DataFrame, records: DataFrame, retention_ms: int
) -> DataFrame:
    """Join each line to the latest order, activity and coupon in `records` that arrived within `retention_ms` of it.

    Both bounds are exclusive. An as-of join avoids row explosion when an order has many versions.
    """
    joined = lines.withColumn("until_ms", F.col("append_ms") + retention_ms - 1)
    for extract in _PARTNERS:
        versions = keep_last_by("msg_seq")(
            extract.among(records).drop("position"), [*extract.keys, "append_ms"]
        )
        joined = as_of_join(
            joined, versions, extract.keys, "until_ms", "append_ms", extract.name
        )
        matched = F.when(
            F.col(extract.name)["append_ms"] > F.col("append_ms") - retention_ms,
            F.col(extract.name),
        )
        value_cols = versions.drop(*extract.keys, "msg_seq", "append_ms").columns
        joined = joined.withColumns(
            {extract.name: matched, **{name: matched[name] for name in value_cols}}
        )
    outcome = F.when(F.isnull("order_info"), "expired").otherwise("joined")
    return joined.select("msg_seq", outcome.alias("outcome"), *line_columns())


class ExpiringOrderLines(StreamJob):
    """Join each order-line message to the order, activity and coupon that arrive within `retention_ms` of it.

    The watermark is the latest arrival time seen so far. A line is buffered until its retention period ends, then
    finalized: it is appended to the joined output or, if no order matched, to the side output. Orders, activities
    and coupons stay in state as long as they could match a buffered line.
    """

    name = "dwd_trade_order_detail_expiring"
    reuses_batch = True

    def __init__(self, warehouse: Warehouse, retention_ms: int = RETENTION_MS) -> None:
        super().__init__(warehouse)
        self._retention_ms = retention_ms
        self.waiting = SnapshotTable(self.spark, self.state_path("waiting"))
        self.joined = AppendTable(self.spark, self.output_path())
        self.expired = AppendTable(self.spark, self.output_path("expired"))

    def decode(self, stream: DataFrame) -> DataFrame:
        records = extract_records(stream, _LINES, *_PARTNERS, keep=["append_ms"])
        return records.filter(
            any_of([F.isnotnull(extract.name) for extract in LINE_INPUTS])
        )

    def process(self, batch: DataFrame, version: int) -> None:
        records = (
            batch.unionByName(self.waiting.read(version))
            if self.waiting.has_history(version)
            else batch
        )
        watermark_ms = records.agg(F.max("append_ms")).first()[0] or 0

        def is_within_retention(periods: Column | int) -> Column:
            return (
                F.col("append_ms") > watermark_ms - periods * self._retention_ms
            ).eqNullSafe(True)

        due_lines = _LINES.among(records.filter(~is_within_retention(1)))
        should_retain = is_within_retention(
            F.when(F.isnull(_LINES.name), 2).otherwise(1).cast("bigint")
        )
        with cached(
            join_lines_within_retention(due_lines, records, self._retention_ms)
        ) as finalized:
            run_concurrently(
                self.spark,
                partial(
                    self.joined.append, version, finalized.filter("outcome = 'joined'")
                ),
                partial(
                    self.expired.append,
                    version,
                    finalized.filter("outcome = 'expired'"),
                ),
                partial(self.waiting.replace, version, records.filter(should_retain)),
            )

    def result(self) -> DataFrame:
        """Return the finalized lines, plus provisional results for buffered lines assuming no further input."""
        buffered = self.waiting.read()
        provisional = join_lines_within_retention(
            _LINES.among(buffered), buffered, self._retention_ms
        )
        return (
            self.joined.read().unionByName(self.expired.read()).unionByName(provisional)
        )


def order_detail_expiring_join(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Run the order-line join with a state TTL (ten seconds by default), and report lines that expire unmatched."""
    job = ExpiringOrderLines(Warehouse(spark, output), retention_ms)
    return job.catch_up(stream_topic(spark, source, "topic_db", whole_backlog=True))
