"""The order-line fact table, used by downstream trade jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND_MS, format_shop_date, format_shop_time
from tillhouse.functions.values import MONEY_TOTAL_TYPE
from tillhouse.operators.folds import keep_latest_change
from tillhouse.operators.joins import as_of_join, join_lookup
from tillhouse.sources.extracts import (
    ORDER_LINE_ACTIVITIES,
    ORDER_LINE_COUPONS,
    ORDER_LINES,
    ORDERS,
    CdcExtract,
)
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.joins import JoinedFactJob
from tillhouse.streaming.tables import FactTable

RETENTION_MS = 10 * SECOND_MS

# Dimension and pricing columns of an order line, carried over into derived fact tables.
LINE_DIMENSION_COLUMNS = (
    "order_id",
    "user_id",
    "sku_id",
    "sku_name",
    "province_id",
    "activity_id",
    "activity_rule_id",
    "coupon_id",
)
LINE_PRICING_COLUMNS = (
    "sku_num",
    "split_original_amount",
    "split_activity_amount",
    "split_coupon_amount",
)

LINE_INPUTS = (ORDER_LINES, ORDERS, ORDER_LINE_ACTIVITIES, ORDER_LINE_COUPONS)


def original_amount() -> Column:
    """Return the line amount before discounts."""
    return (F.col("sku_num") * F.col("order_price")).cast(MONEY_TOTAL_TYPE)


def line_columns() -> list[Column | str]:
    """Return the fact columns to select from a line joined to its order, activity and coupon."""
    return [
        "id",
        *LINE_DIMENSION_COLUMNS,
        format_shop_date("create_ms").alias("date_id"),
        format_shop_time("create_ms").alias("create_time"),
        "sku_num",
        original_amount().alias("split_original_amount"),
        "split_activity_amount",
        "split_coupon_amount",
        "split_total_amount",
        F.col("commit_ms").alias("ts_ms"),
    ]


def join_line_inputs(
    lines: DataFrame, orders: DataFrame, activities: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Inner join lines to orders, and left join activities and coupons. `ts_ms` is the line's commit time."""
    enriched = lines.join(activities.drop("position"), "id", "left").join(
        coupons.drop("position"), "id", "left"
    )
    return join_lookup(enriched, orders.drop("position"), ["order_id"], "inner").select(
        line_columns()
    )


def build_order_lines(records: DataFrame) -> DataFrame:
    """Build the order-line fact in a single batch from all `LINE_INPUTS` records."""
    return join_line_inputs(
        *(extract.latest_of(extract.among(records)) for extract in LINE_INPUTS)
    )


class OrderLines(JoinedFactJob):
    """Maintain the order-line fact, upserting a line whenever a matching order, activity or coupon arrives."""

    name = "dwd_trade_order_detail"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, *LINE_INPUTS)

    def assemble(self, *inputs: DataFrame) -> DataFrame:
        return join_line_inputs(*inputs)


def maintained_order_lines(
    warehouse: Warehouse, source: str, lines: str | None = None
) -> FactTable:
    """Return the order-line fact table for downstream batch or streaming reads.

    If `lines` is given, open that table, which another process must keep current. Otherwise refresh the fact first.
    """
    if lines:
        return FactTable(warehouse.spark, lines, ORDER_LINES.keys)
    job = OrderLines(warehouse)
    job.run(stream_topic(warehouse.spark, source, "topic_db"))
    return job.fact


def dwd_trade_order_detail(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the order-line fact: lines joined with their order, activity and coupon in any arrival order."""
    return maintained_order_lines(Warehouse(spark, output), source).read()


class TimeBoundedOrderLines(JoinedFactJob):
    """Join order lines only to orders, activities and coupons captured within `retention_ms` of the line."""

    name = "dwd_trade_order_detail_bounded"

    def __init__(self, warehouse: Warehouse, retention_ms: int = RETENTION_MS) -> None:
        super().__init__(
            warehouse,
            ORDER_LINES,
            *map(
                _with_capture_time_key,
                (ORDERS, ORDER_LINE_ACTIVITIES, ORDER_LINE_COUPONS),
            ),
        )
        self._retention_ms = retention_ms

    def assemble(self, *inputs: DataFrame) -> DataFrame:
        lines, orders, *promotions = inputs
        captured_ms = F.col("position.ts_ms")
        lines = lines.select(
            "id",
            "order_id",
            "sku_id",
            "split_total_amount",
            (captured_ms - self._retention_ms).alias("from_ms"),
            (captured_ms + self._retention_ms).alias("to_ms"),
        )
        # Use an as-of join to avoid row explosion when many lines share an order that has many versions.
        joined = as_of_join(
            lines, orders, ["order_id"], "to_ms", "captured_ms", "placed"
        )
        joined = joined.filter("placed.captured_ms >= from_ms")
        for promotion in promotions:
            candidates = join_lookup(
                promotion, lines.select("id", "from_ms", "to_ms"), ["id"], "inner"
            )
            matches = candidates.filter("captured_ms BETWEEN from_ms AND to_ms").drop(
                "captured_ms", "from_ms", "to_ms"
            )
            joined = joined.join(
                keep_latest_change(matches, ["id"]).drop("position"), "id", "left"
            )
        return joined.select(
            "id",
            "order_id",
            "sku_id",
            "placed.user_id",
            "placed.province_id",
            "activity_id",
            "coupon_id",
            "split_total_amount",
        )


def _with_capture_time_key(extract: CdcExtract) -> CdcExtract:
    """Add `captured_ms` to the extract's keys, so one record is kept per key and capture time."""
    return replace(
        extract,
        keys=[*extract.keys, "captured_ms"],
        columns=lambda: [*extract.columns(), F.col("ts_ms").alias("captured_ms")],
    )


def order_detail_bounded_join(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Interval join order lines to their order, activity and coupon within `retention_ms` (ten seconds by default)."""
    job = TimeBoundedOrderLines(Warehouse(spark, output), retention_ms)
    return job.catch_up(stream_topic(spark, source, "topic_db"))
