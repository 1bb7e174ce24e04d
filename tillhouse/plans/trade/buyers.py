"""Per-buyer totals of orders, payments and refund requests, maintained incrementally from the fact tables."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date
from tillhouse.functions.values import MONEY_TOTAL_TYPE, money_total, total
from tillhouse.operators.folds import aggregate_columns
from tillhouse.plans.trade.order_lines import maintained_order_lines
from tillhouse.plans.trade.order_outcomes import PaidLines
from tillhouse.plans.trade.refunds import RefundRequests
from tillhouse.session import run_concurrently
from tillhouse.sources.dimensions import make_table_loader
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import FactTable, UpsertTable


class MoneyFacts(NamedTuple):
    ordered: FactTable
    paid: FactTable
    refunded: FactTable

    def signed_stream(self) -> DataFrame:
        """Union the three signed changelogs, with each fact's name as `kind` and its amount column as `amount`."""
        amount_cols = ("split_total_amount", "split_payment_amount", "refund_amount")
        common_cols = ("sign", "user_id", "order_id", "ts_ms")
        streams = (
            fact.signed_stream().selectExpr(
                f"'{kind}' AS kind", f"{amount_col} AS amount", *common_cols
            )
            for kind, fact, amount_col in zip(
                self._fields, self, amount_cols, strict=True
            )
        )
        return reduce(DataFrame.unionByName, streams)


def maintained_money_facts(warehouse: Warehouse, source: str) -> MoneyFacts:
    """Refresh and return the order-line, payment and refund-request fact tables."""
    spark = warehouse.spark
    topic = stream_topic(spark, source, "topic_db")
    load_dims = make_table_loader(spark, source, "dim_store")
    refunds = RefundRequests(warehouse, load_dims)
    lines, _ = run_concurrently(
        spark,
        partial(maintained_order_lines, warehouse, source),
        partial(refunds.run, topic),
    )
    payments = PaidLines(warehouse, lines, load_dims)
    payments.run(topic)
    return MoneyFacts(lines, payments.fact, refunds.fact)


class BuyerTotals(StreamJob):
    """Aggregate `MoneyFacts.signed_stream` into per-buyer totals.

    An updated fact row retracts its previous contribution, even if that belonged to another user. Row counts are
    tracked per user and order, and per user and order date. An order or date is counted only while its row count
    is positive, which keeps the distinct counts correct after retractions.
    """

    name = "dws_trade_buyer_totals"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        merge_fn = aggregate_columns(row_ct=total, amount=money_total)
        self._members = self.state("members", ["user_id", "kind", "member"], merge_fn)
        self.buyers = UpsertTable(self.spark, self.output_path(), ["user_id"])

    def process(self, batch: DataFrame, version: int) -> None:
        rows = batch.filter("user_id IS NOT NULL").withColumn(
            "day", format_shop_date("ts_ms")
        )
        unpivot_expr = "stack(2, kind, order_id, 'day', if(kind = 'ordered', day, NULL)) AS (kind, member)"
        deltas = rows.selectExpr(
            "user_id", unpivot_expr, "sign AS row_ct", "sign * amount AS amount"
        )
        self._members.merge(
            version, deltas.filter("kind != 'day' OR member IS NOT NULL")
        )

        def active_value(kind: str, column: str = "member") -> Column:
            return F.expr(f"if(kind = '{kind}' AND row_ct > 0, {column}, NULL)")

        paid = money_total(active_value("paid", "amount"))
        refunded = money_total(active_value("refunded", "amount"))
        affected_user_state = self._members.revisions(
            version, group=["user_id"]
        ).filter("sign = 1")
        buyers = affected_user_state.groupBy("user_id").agg(
            F.min(active_value("day")).alias("first_order_date"),
            F.max(active_value("day")).alias("last_order_date"),
            F.count(active_value("day")).alias("order_days"),
            F.count(active_value("ordered")).alias("order_count"),
            money_total(active_value("ordered", "amount")).alias("order_amount"),
            F.count(active_value("paid")).alias("paid_order_count"),
            paid.alias("paid_amount"),
            refunded.alias("refund_amount"),
            (paid - refunded).cast(MONEY_TOTAL_TYPE).alias("net_amount"),
        )
        self.buyers.upsert(version, buyers, unless=F.col("order_count") == 0)

    def result(self) -> DataFrame:
        return self.buyers.read()


def buyer_lifetime_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain lifetime order, payment and refund-request totals for segmenting new, repeat and high-value buyers.

    Order totals include cancelled orders, state never expires, and `net_amount` is payments minus requested refunds.
    """
    warehouse = Warehouse(spark, output)
    return BuyerTotals(warehouse).catch_up(
        maintained_money_facts(warehouse, source).signed_stream()
    )
