"""End-to-end trade pipeline that runs the landing, dimension, fact and daily report layers as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date
from tillhouse.functions.values import money_total
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.dimensions.loader import load_dimensions
from tillhouse.plans.ingest.landing import (
    DEFAULT_PARTITION,
    land_changes,
    read_landed,
    stream_landed,
)
from tillhouse.plans.trade.order_lines import LINE_INPUTS, OrderLines
from tillhouse.plans.trade.order_outcomes import CancelledLines, PaidLines
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.dimensions import build_sku_catalogue, make_table_loader
from tillhouse.sources.extracts import CdcExtract
from tillhouse.sources.warehouse import Warehouse


def build_category_report(
    lines: DataFrame, cancelled: DataFrame, paid: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Aggregate orders, buyers, and ordered, cancelled and paid amounts by order date and top-level category."""
    categories = build_sku_catalogue(dim_store).select(
        "sku_id", "category1_id", "category1_name"
    )
    flagged = lines.join(
        cancelled.selectExpr("id", "true AS is_cancelled"), "id", "left"
    ).join(paid.selectExpr("order_detail_id AS id", "true AS is_paid"), "id", "left")
    amount = F.col("split_total_amount")
    return (
        join_lookup(flagged, categories, ["sku_id"], "left")
        .groupBy(
            format_shop_date("ts_ms").alias("cur_date"),
            "category1_id",
            "category1_name",
        )
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            money_total(amount).alias("order_amount"),
            money_total(F.when(F.col("is_cancelled"), amount)).alias(
                "cancelled_amount"
            ),
            money_total(F.when(F.col("is_paid"), amount)).alias("paid_amount"),
        )
    )


def reconcile_total_amount(report: DataFrame, lines: DataFrame) -> None:
    """Raise ValueError if the report total differs from the order-line total, as with dropped or duplicated rows."""
    report_total = report.agg(money_total("order_amount")).first()[0]
    lines_total = lines.agg(money_total("split_total_amount")).first()[0]
    if report_total != lines_total:
        raise ValueError(
            f"the report adds up to {report_total}, but the order lines to {lines_total}"
        )


def warehouse_trade_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the trade pipeline from raw CDC events to the daily report per top-level category.

    Each layer streams from the previous layer's output with its own checkpoint, so a rerun, including after
    a failure, only does the remaining work. The report is reconciled before it overwrites the previous one.
    All output goes under `trade_daily`, isolated from the jobs that read the topic directly.
    """
    warehouse = Warehouse(spark, Warehouse(spark, output).path("trade_daily"))
    landing_path = land_changes(warehouse, source)
    is_change = F.col("folder") != DEFAULT_PARTITION
    landed = stream_landed(spark, landing_path)

    def read_history() -> DataFrame:
        return read_landed(spark, landing_path).filter(is_change)

    def filter_partitions(*extracts: CdcExtract) -> DataFrame:
        return landed.filter(
            F.col("folder").isin([extract.table for extract in extracts])
        )

    lines_job = OrderLines(warehouse)
    dimensions, lines = run_concurrently(
        spark,
        lambda: load_dimensions(
            warehouse, source, landed.filter(is_change), read_history
        ).result(),
        lambda: lines_job.catch_up(filter_partitions(*LINE_INPUTS)),
    )
    load_dims = make_table_loader(spark, source, "dim_store")
    cancelled, paid = run_concurrently(
        spark,
        lambda: CancelledLines(warehouse, lines_job.fact).catch_up(
            filter_partitions(CancelledLines.outcome)
        ),
        lambda: PaidLines(warehouse, lines_job.fact, load_dims).catch_up(
            filter_partitions(PaidLines.outcome)
        ),
    )
    with cached(build_category_report(lines, cancelled, paid, dimensions)) as report:
        reconcile_total_amount(report, lines)
        return warehouse.replace("ads_trade_daily", report)
