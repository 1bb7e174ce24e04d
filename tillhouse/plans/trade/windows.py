"""Order aggregates by SKU, by province and by minute of the day.

These jobs consume the signed changelog of the order-line fact table. When a line is re-emitted or deleted, its
previous contribution is retracted, so every line is counted once, in the window of its commit time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    format_shop_date,
    format_shop_time,
    window_start,
)
from tillhouse.functions.values import MONEY_TOTAL_TYPE, money_total, total
from tillhouse.operators.folds import aggregate_columns
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.dimensions.loader import create_store_loader
from tillhouse.plans.trade.order_lines import maintained_order_lines
from tillhouse.sources.dimensions import (
    SKU_ATTRIBUTES,
    Loader,
    build_sku_catalogue,
    with_province_name,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.summaries import SummaryJob, WindowSummarySpec
from tillhouse.streaming.tables import UpsertTable

# Maps each measure of the SKU summary to the order-line column it sums.
SKU_AMOUNTS = {
    "original_amount": "split_original_amount",
    "activity_reduce_amount": "split_activity_amount",
    "coupon_reduce_amount": "split_coupon_amount",
    "order_amount": "split_total_amount",
}


def _select_timestamped_lines(signed_lines: DataFrame, *columns: str) -> DataFrame:
    """Select `sign`, the commit time as `ts` and the SQL expressions `columns`, dropping lines with no commit time."""
    return signed_lines.selectExpr("sign", "ts_ms AS ts", *columns).filter(
        "ts IS NOT NULL"
    )


def enrich_sku_windows(window_rows: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Add the SKU's name, product, trademark and categories between the key columns and the measures."""
    keys = ["stt", "edt", "cur_date", "sku_id"]
    enriched = join_lookup(
        window_rows, build_sku_catalogue(dim_store), ["sku_id"], "left"
    )
    return enriched.select(
        *keys, "sku_name", *SKU_ATTRIBUTES, *window_rows.drop(*keys).columns
    )


class SkuSummary(SummaryJob):
    """Aggregates order amounts per 10-second window and SKU, enriched with the dimension values at write time."""

    name = "dws_trade_sku_order_window"
    windows = WindowSummarySpec(
        10 * SECOND_MS, ["sku_id"], dict.fromkeys(SKU_AMOUNTS, MONEY_TOTAL_TYPE)
    )

    def __init__(self, warehouse: Warehouse, store_loader: Loader) -> None:
        super().__init__(warehouse)
        self._store = store_loader

    def decode(self, stream: DataFrame) -> DataFrame:
        return _select_timestamped_lines(
            stream,
            "sku_id",
            *(f"{column} AS {name}" for name, column in SKU_AMOUNTS.items()),
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.add(version, batch)

    def describe(self, window_rows: DataFrame) -> DataFrame:
        return enrich_sku_windows(window_rows, self._store())


class ProvinceSummary(SummaryJob):
    """Aggregates distinct orders and order amount per 4-second window and province."""

    name = "dws_trade_province_order_window"
    windows = WindowSummarySpec(
        4 * SECOND_MS,
        ["province_id"],
        {"order_count": "bigint", "order_amount": MONEY_TOTAL_TYPE},
    )

    def __init__(self, warehouse: Warehouse, store_loader: Loader) -> None:
        super().__init__(warehouse)
        self._store = store_loader
        # An order is counted in a window as long as it has at least one line in that window.
        self._orders = self.state(
            "orders",
            ["ts", "province_id", "order_id"],
            aggregate_columns(line_ct=total),
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return _select_timestamped_lines(
            stream, "province_id", "order_id", "split_total_amount AS order_amount"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        window_columns = {
            "ts": window_start("ts", self.windows.length_ms),
            "line_ct": F.col("sign"),
        }
        self._orders.merge(version, batch.withColumns(window_columns))
        orders = (
            self._orders.revisions(version)
            .filter("line_ct > 0")
            .withColumn("order_count", F.lit(1))
        )
        self.add(version, batch.unionByName(orders, allowMissingColumns=True))

    def describe(self, window_rows: DataFrame) -> DataFrame:
        return with_province_name(window_rows, self._store()).select(
            "stt",
            "edt",
            "cur_date",
            "province_id",
            "province_name",
            *self.windows.measures,
            "input_ct",
        )


class RunningDailyOrderSummary(StreamJob):
    """Maintains daily running totals of amount, distinct orders and distinct buyers for each minute with order lines.

    Each order or buyer is counted in the first minute it appears that day, which turns the distinct counts into
    running sums over at most 1,440 rows.
    """

    name = "ads_order_board"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._members = self.state(
            "members",
            ["cur_date", "kind", "member", "minute"],
            aggregate_columns(line_ct=total),
        )
        sums = aggregate_columns(
            line_ct=total, minute_amount=money_total, new_orders=total, new_buyers=total
        )
        self._minutes = self.state("minutes", ["cur_date", "minute"], sums)
        self.board = UpsertTable(
            self.spark, self.output_path(), ["stt"], internal=["line_ct"]
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return _select_timestamped_lines(
            stream, "order_id", "user_id", "split_total_amount"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        lines = batch.withColumns(
            {
                "cur_date": format_shop_date("ts"),
                "minute": window_start("ts", MINUTE_MS),
                "line_ct": F.col("sign"),
                "minute_amount": F.col("sign") * F.col("split_total_amount"),
            }
        )
        first_seen_deltas = self._first_minutes(version, lines)
        self._minutes.merge(
            version, lines.unionByName(first_seen_deltas, allowMissingColumns=True)
        )

        running_window = Window.partitionBy("cur_date").orderBy("minute")
        dashboard = self._minutes.revisions(version, group=["cur_date"]).filter(
            "sign = 1"
        )
        dashboard = dashboard.select(
            format_shop_time("minute").alias("stt"),
            "cur_date",
            "minute_amount",
            F.sum("minute_amount")
            .over(running_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("day_amount"),
            F.sum("new_orders").over(running_window).alias("day_orders"),
            F.sum("new_buyers").over(running_window).alias("day_buyers"),
            "line_ct",
        )
        self.board.upsert(version, dashboard, unless=F.col("line_ct") == 0)

    def _first_minutes(self, version: int, lines: DataFrame) -> DataFrame:
        """Merge the signed lines into state and return the deltas to each minute's first-seen order and buyer counts."""
        members = lines.unpivot(
            ["cur_date", "minute", "line_ct"], ["order_id", "user_id"], "kind", "member"
        )
        self._members.merge(version, members.filter("member IS NOT NULL"))
        member_keys = ["cur_date", "kind", "member"]
        active_members = self._members.revisions(version, group=member_keys).filter(
            "line_ct > 0"
        )
        first_seen = active_members.groupBy(*member_keys, "sign").agg(
            F.min("minute").alias("minute")
        )
        return first_seen.selectExpr(
            "cur_date",
            "minute",
            "if(kind = 'order_id', sign, 0) AS new_orders",
            "if(kind = 'user_id', sign, 0) AS new_buyers",
        )

    def result(self) -> DataFrame:
        return self.board.read()


def dws_trade_sku_order_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lines: str | None = None,
    dimensions: str | None = None,
) -> DataFrame:
    """Sum order amounts per 10-second window and SKU, enriched with product, trademark and categories."""
    warehouse = Warehouse(spark, output)
    job = SkuSummary(warehouse, create_store_loader(warehouse, source, dimensions))
    return job.catch_up(
        maintained_order_lines(warehouse, source, lines).signed_stream()
    )


def dws_trade_province_order_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lines: str | None = None,
    dimensions: str | None = None,
) -> DataFrame:
    """Count orders and sum their amounts per 4-second window and province."""
    warehouse = Warehouse(spark, output)
    job = ProvinceSummary(warehouse, create_store_loader(warehouse, source, dimensions))
    return job.catch_up(
        maintained_order_lines(warehouse, source, lines).signed_stream()
    )


def running_daily_order_amount(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lines: str | None = None,
) -> DataFrame:
    """Compute per-minute running totals of the day's order amount, orders and buyers for a live dashboard."""
    warehouse = Warehouse(spark, output)
    return RunningDailyOrderSummary(warehouse).catch_up(
        maintained_order_lines(warehouse, source, lines).signed_stream()
    )
