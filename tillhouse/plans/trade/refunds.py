"""Fact tables for refund requests and successful refund payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date, format_shop_time, time_field
from tillhouse.functions.values import money
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.dimensions.loader import create_store_loader
from tillhouse.sources.changes import ALL_OPS, field, fields
from tillhouse.sources.dimensions import Loader, inner_join_code_name
from tillhouse.sources.extracts import (
    ORDER_REFUNDED,
    PAYMENT_SUCCEEDED,
    REFUND_APPROVED,
    REFUND_REQUESTS,
    REFUNDING_ORDERS,
    CdcExtract,
    quantity_field,
)
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.joins import JoinedFactJob


def join_refund_names(requests: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Add the refund type and reason names, dropping requests if either code is not in the dictionary table."""
    for prefix in ("refund_type", "refund_reason_type"):
        requests = inner_join_code_name(
            requests, dim_store, f"{prefix}_code", f"{prefix}_name"
        )
    return requests


def build_refund_facts(requests: DataFrame, refunding_orders: DataFrame) -> DataFrame:
    """Inner-join refund requests to orders that have entered the refund process, adding the order's province."""
    return join_lookup(
        requests, refunding_orders.drop("position"), ["order_id"], "inner"
    ).select(
        "id",
        "user_id",
        "order_id",
        "sku_id",
        "province_id",
        format_shop_date("create_ms").alias("date_id"),
        format_shop_time("create_ms").alias("create_time"),
        "refund_type_code",
        "refund_type_name",
        "refund_reason_type_code",
        "refund_reason_type_name",
        "refund_reason_txt",
        "refund_num",
        "refund_amount",
        F.col("commit_ms").alias("ts_ms"),
    )


class RefundRequests(JoinedFactJob):
    """Maintains the refund request fact table."""

    name = "dwd_trade_order_refund"

    def __init__(self, warehouse: Warehouse, store_loader: Loader) -> None:
        super().__init__(warehouse, REFUND_REQUESTS, REFUNDING_ORDERS)
        self._store = store_loader

    def admit(self, main_records: DataFrame) -> DataFrame:
        return join_refund_names(main_records, self._store())

    def assemble(self, *inputs: DataFrame) -> DataFrame:
        return build_refund_facts(*inputs)


def dwd_trade_order_refund(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dimensions: str | None = None,
) -> DataFrame:
    """Maintain the refund request fact table, enriched with the province and the refund type and reason names."""
    warehouse = Warehouse(spark, output)
    job = RefundRequests(warehouse, create_store_loader(warehouse, source, dimensions))
    return job.catch_up(stream_topic(spark, source, "topic_db"))


class PaidRefunds(JoinedFactJob):
    """Maintains the fact table of successful refund payments that have an approved request and a refunded order.

    `ops` lists the CDC operation codes to process: 'r' for snapshot reads only, 'cur' to add inserts and updates.
    """

    name = "dwd_trade_refund_payment_success"

    def __init__(self, warehouse: Warehouse, ops: str = "r") -> None:
        if not ops or not set(ops) <= set(ALL_OPS):
            raise ValueError(
                f"ops must be some of the letters c, u, d and r, not {ops!r}"
            )

        payments = CdcExtract(
            "refund_payment",
            ops,
            ["id"],
            lambda: [
                *fields("id", "order_id", "sku_id"),
                field("payment_type").alias("payment_type_code"),
                time_field(field("callback_time")).alias("callback_time"),
                money(field("total_amount")).alias("refund_amount"),
            ],
            status=("image.refund_status", PAYMENT_SUCCEEDED),
        )
        requests = CdcExtract(
            "order_refund_info",
            ops,
            ["order_id", "sku_id"],
            lambda: [*fields("order_id", "sku_id"), quantity_field("refund_num")],
            status=("image.refund_status", REFUND_APPROVED),
        )
        orders = CdcExtract(
            "order_info",
            ops,
            ["order_id"],
            lambda: [field("id").alias("order_id"), *fields("user_id", "province_id")],
            status=("image.order_status", ORDER_REFUNDED),
        )
        super().__init__(warehouse, payments, requests, orders)

    def assemble(self, *inputs: DataFrame) -> DataFrame:
        payments, requests, orders = inputs
        matched_payments = join_lookup(
            payments, requests.drop("position"), ["order_id", "sku_id"], "inner"
        )
        return join_lookup(
            matched_payments, orders.drop("position"), ["order_id"], "inner"
        ).select(
            "id",
            "user_id",
            "order_id",
            "sku_id",
            "province_id",
            "payment_type_code",
            format_shop_date("callback_time").alias("date_id"),
            "callback_time",
            "refund_num",
            "refund_amount",
            "position.ts_ms",
        )


def dwd_trade_refund_payment_success(
    spark: SparkSession, source: str, output: str | None = None, ops: str = "r"
) -> DataFrame:
    """Maintain the fact table of successful refund payments, by default from CDC snapshot rows only."""
    return PaidRefunds(Warehouse(spark, output), ops).catch_up(
        stream_topic(spark, source, "topic_db")
    )
