"""Daily product funnel metrics per SKU, from impressions to refunds."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date
from tillhouse.functions.values import money_total, total
from tillhouse.plans.trade.buyers import MoneyFacts, maintained_money_facts
from tillhouse.plans.trade.carts import CartAdditions
from tillhouse.plans.traffic.facts import DISPLAYS, PAGES, LogSplitter
from tillhouse.session import run_concurrently
from tillhouse.sources.dimensions import join_dimension
from tillhouse.sources.tables import read_table, stream_topic
from tillhouse.sources.warehouse import Warehouse


def aggregate_product_daily(
    displays: DataFrame,
    pages: DataFrame,
    cart_additions: DataFrame,
    money_facts: MoneyFacts,
) -> DataFrame:
    """Aggregate the six facts by event date and SKU. A payment counts on the payment date, not the order date."""

    def select_traffic_measures(df: DataFrame, *measures: str) -> DataFrame:
        return df.filter("item_type = 'sku_id'").selectExpr(
            "cur_date", "item AS sku_id", *measures
        )

    def select_trade_measures(df: DataFrame, *measures: str) -> DataFrame:
        return df.withColumn("cur_date", format_shop_date("ts_ms")).selectExpr(
            "cur_date", "sku_id", *measures
        )

    facts = [
        select_traffic_measures(displays, "1 AS shown"),
        select_traffic_measures(
            pages.filter("page_id = 'good_detail'"), "mid AS viewer"
        ),
        select_trade_measures(cart_additions, "sku_num AS cart_num"),
        select_trade_measures(
            money_facts.ordered.read(),
            "order_id",
            "sku_num AS order_num",
            "split_total_amount AS order_amount",
        ),
        select_trade_measures(
            money_facts.paid.read(), "split_payment_amount AS paid_amount"
        ),
        select_trade_measures(money_facts.refunded.read(), "refund_amount"),
    ]
    amount_columns = ("order_amount", "paid_amount", "refund_amount")
    # Pre-aggregate by viewer and order, then count. With two distinct counts, Spark would expand every row into three.
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), facts)
        .filter("cur_date IS NOT NULL AND sku_id != ''")
        .groupBy("cur_date", "sku_id", "viewer", "order_id")
        .agg(
            F.count("shown").alias("display_count"),
            F.count("viewer").alias("view_count"),
            *(
                F.sum(name).alias(name)
                for name in ("cart_num", "order_num", *amount_columns)
            ),
        )
        .groupBy("cur_date", "sku_id")
        .agg(
            total("display_count").alias("display_count"),
            total("view_count").alias("view_count"),
            F.count("viewer").alias("viewer_count"),
            total("cart_num").alias("cart_num"),
            F.count("order_id").alias("order_count"),
            total("order_num").alias("order_num"),
            *(money_total(name).alias(name) for name in amount_columns),
        )
    )


def warehouse_product_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_date: str = "0001-01-01",
    last_date: str = "9999-12-31",
) -> DataFrame:
    """Combine traffic and trade facts into a daily table of SKU metrics, from impressions to refunds.

    Refreshes the fact tables first, then overwrites the partitions from `first_date` to `last_date` (yyyy-MM-dd).
    Partitions in that range that no longer have any rows are cleared.
    """
    warehouse = Warehouse(spark, output)
    log_splitter = LogSplitter(warehouse)
    _, cart_additions, money_facts = run_concurrently(
        spark,
        partial(log_splitter.run, stream_topic(spark, source, "topic_log")),
        partial(
            CartAdditions(warehouse).catch_up, stream_topic(spark, source, "topic_db")
        ),
        partial(maintained_money_facts, warehouse, source),
    )
    daily_metrics = aggregate_product_daily(
        log_splitter.facts[DISPLAYS].read(),
        log_splitter.facts[PAGES].read(),
        cart_additions,
        money_facts,
    )
    enriched = join_dimension(
        daily_metrics,
        read_table(spark, source, "dim_store"),
        "dim_sku_info",
        "sku_id",
        sku_name="sku_name",
    )
    result = enriched.select(
        "cur_date", "sku_id", "sku_name", *daily_metrics.columns[2:]
    )
    return warehouse.replace_partitions(
        "ads_product_daily",
        result.filter(F.col("cur_date").between(first_date, last_date)),
        "cur_date",
        covering=lambda date: first_date <= date <= last_date,
    )
