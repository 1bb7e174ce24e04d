"""Order status tracking, amount reconciliation, and referential integrity checks against the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date
from tillhouse.functions.values import money, money_total
from tillhouse.operators.folds import keep_latest_change
from tillhouse.operators.joins import join_lookup
from tillhouse.sources import extracts
from tillhouse.sources.changes import parse_changes, field, fields
from tillhouse.sources.tables import read_table, read_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.tables import UpsertTable

_STAGES = {
    "paid_ms": extracts.ORDER_PAID,
    "cancelled_ms": extracts.ORDER_CANCELLED,
    "received_ms": extracts.ORDER_RECEIVED,
    "refund_asked_ms": extracts.ORDER_REFUND_REQUESTED,
    "refunded_ms": extracts.ORDER_REFUNDED,
}
# Foreign keys from facts to dimensions, as (source table, field, dimension table).
_LOOKUPS = (
    ("comment_info", "appraise", "dim_base_dic"),
    ("payment_info", "payment_type", "dim_base_dic"),
    ("order_refund_info", "refund_type", "dim_base_dic"),
    ("order_refund_info", "refund_reason_type", "dim_base_dic"),
    ("order_info", "province_id", "dim_base_province"),
    ("order_detail", "sku_id", "dim_sku_info"),
)


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct orders and change events per day and status transition."""
    transitions = parse_changes(
        read_topic(spark, source, "topic_db"), "order_info", ops="u"
    ).filter(
        "image.id IS NOT NULL AND after.order_status IS NOT NULL "
        "AND before.order_status IS DISTINCT FROM after.order_status"
    )
    return transitions.groupBy(
        format_shop_date("ts_ms").alias("cur_date"),
        F.col("before.order_status").alias("from_status"),
        F.col("after.order_status").alias("to_status"),
    ).agg(
        F.count_distinct("image.id").alias("order_count"),
        F.count("*").alias("change_count"),
    )


def order_lifecycle(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert one row per placed order, with the time it first reached each stage and its latest state."""
    changes = parse_changes(read_topic(spark, source, "topic_db"), "order_info").select(
        field("id").alias("order_id"),
        *fields("user_id", "province_id", "order_status"),
        *extracts.amount_fields("total_amount"),
        "op",
        "ts_ms",
        "position",
    )
    orders = changes.groupBy("order_id").agg(
        F.expr(
            "min(struct(position, user_id, province_id)) FILTER (WHERE op = 'c') AS placed"
        ),
        F.expr("max(struct(position, order_status, total_amount, op)) AS latest"),
        *(
            F.expr(
                f"min(ts_ms) FILTER (WHERE op = 'u' AND order_status = '{status}') AS {stage}"
            )
            for stage, status in _STAGES.items()
        ),
    )
    lifecycles = orders.filter(
        "order_id IS NOT NULL AND placed IS NOT NULL"
    ).selectExpr(
        "order_id",
        "placed.user_id",
        "placed.province_id",
        "placed.position.ts_ms AS created_ms",
        *_STAGES,
        "latest.order_status",
        "latest.total_amount",
        "latest.op = 'd' AS is_deleted",
    )
    table = UpsertTable(
        spark, Warehouse(spark, output).path("dwd_trade_order_lifecycle"), ["order_id"]
    )
    version = table.next_version()
    table.upsert(version, lifecycles.subtract(table.read()) if version else lifecycles)
    return table.read()


def order_amount_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile current orders against their current lines and return the discrepancies.

    `problem` is 'no_order', 'no_lines', 'bad_amount' (an amount is missing or unparseable) or 'mismatch'.
    """
    is_order = F.col("source_table") == "order_info"
    changes = parse_changes(
        read_topic(spark, source, "topic_db"), "order_info", "order_detail"
    ).select(
        is_order.alias("is_order"),
        field("id"),
        F.when(is_order, field("id")).otherwise(field("order_id")).alias("order_id"),
        money(
            F.when(is_order, field("total_amount")).otherwise(
                field("split_total_amount")
            )
        ).alias("amount"),
        "op",
        "position",
    )
    latest_changes = keep_latest_change(
        changes.filter("id IS NOT NULL"), ["is_order", "id"]
    )
    line_amount = F.when(~F.col("is_order"), F.col("amount"))
    orders = (
        latest_changes.filter("op != 'd' AND order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.bool_or("is_order").alias("has_order"),
            F.max(F.when(F.col("is_order"), F.col("amount"))).alias("total_amount"),
            F.count_if(~F.col("is_order")).alias("line_count"),
            F.count(line_amount).alias("amount_count"),
            money_total(line_amount).alias("line_amount"),
        )
    )
    problem = (
        F.when(~F.col("has_order"), "no_order")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.expr("total_amount IS NULL OR amount_count < line_count"), "bad_amount")
        .when(F.expr("total_amount != line_amount"), "mismatch")
    )
    compared = orders.select(
        "order_id",
        problem.alias("problem"),
        "total_amount",
        "line_count",
        "line_amount",
    )
    return compared.filter("problem IS NOT NULL")


def dimension_lookup_misses(spark: SparkSession, source: str) -> DataFrame:
    """Report foreign keys missing from the dimension store, which cause dropped rows or nulls in lookup joins."""
    tables = dict.fromkeys(table for table, _, _ in _LOOKUPS)
    facts = parse_changes(
        read_topic(spark, source, "topic_db"), *tables, ops="cur"
    ).filter("image.id IS NOT NULL")
    stack_args = ", ".join(
        f"'{table}', '{name}', '{dim_table}', image.{name}"
        for table, name, dim_table in _LOOKUPS
    )
    foreign_keys = facts.selectExpr(
        "source_table",
        "image.id",
        "ts_ms",
        f"stack({len(_LOOKUPS)}, {stack_args}) AS (used_by, field_name, dim_table, row_key)",
    ).filter("used_by = source_table")
    dim_keys = (
        read_table(spark, source, "dim_store").select("dim_table", "row_key").distinct()
    )
    unmatched = join_lookup(foreign_keys, dim_keys, dim_keys.columns, "left_anti")
    return unmatched.groupBy(
        "source_table", "field_name", F.col("row_key").alias("missing_key")
    ).agg(
        F.count_distinct("id").alias("row_count"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )
