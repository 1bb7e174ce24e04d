"""Sales reports by province, promotion and trademark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date
from tillhouse.functions.values import money_total, safe_divide, total
from tillhouse.operators.folds import aggregate_columns
from tillhouse.plans.comments.facts import GOOD_RATING_CODE, join_rating_names
from tillhouse.plans.trade.order_lines import LINE_INPUTS, build_order_lines
from tillhouse.plans.trade.order_outcomes import paid_lines, join_payment_type
from tillhouse.plans.trade.refunds import build_refund_facts, join_refund_names
from tillhouse.sources.dimensions import (
    read_dimension,
    join_dimension,
    with_province_name,
)
from tillhouse.sources.extracts import (
    COMMENTS,
    PAYMENTS,
    REFUND_REQUESTS,
    REFUNDING_ORDERS,
    materialize_records,
)
from tillhouse.sources.tables import read_table, read_topic


def _read_dated_lines(spark: SparkSession, source: str) -> DataFrame:
    lines = build_order_lines(
        materialize_records(read_topic(spark, source, "topic_db"), *LINE_INPUTS)
    )
    return lines.filter("ts_ms IS NOT NULL").withColumn(
        "cur_date", format_shop_date("ts_ms")
    )


def province_daily_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank provinces by daily order amount; ties share a rank."""
    province_totals = (
        _read_dated_lines(spark, source)
        .groupBy("cur_date", "province_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            money_total("split_total_amount").alias("order_amount"),
        )
    )
    day_window = Window.partitionBy("cur_date")
    return with_province_name(
        province_totals, read_table(spark, source, "dim_store")
    ).select(
        "cur_date",
        "province_id",
        "province_name",
        "order_count",
        "order_amount",
        safe_divide("order_amount", F.sum("order_amount").over(day_window)).alias(
            "amount_share"
        ),
        F.rank().over(day_window.orderBy(F.desc("order_amount"))).alias("rank_no"),
    )


def promotion_subsidy_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily discount for each activity and coupon, and its share of the original amount."""
    promotion_keys = ["promotion_kind", "promotion_id"]
    promotion_usage = _read_dated_lines(spark, source).selectExpr(
        "cur_date",
        "split_original_amount",
        "stack(2, 'activity', activity_id, split_activity_amount, 'coupon', coupon_id, split_coupon_amount) "
        "AS (promotion_kind, promotion_id, reduction)",
    )
    daily_totals = (
        promotion_usage.filter("promotion_id IS NOT NULL")
        .groupBy("cur_date", *promotion_keys)
        .agg(
            F.count("*").alias("line_count"),
            money_total("split_original_amount").alias("original_amount"),
            money_total("reduction").alias("reduce_amount"),
        )
    )
    dim_store = read_table(spark, source, "dim_store")
    activities, coupons = (
        read_dimension(
            dim_store, f"dim_{kind}_info", "promotion_id", promotion_name=f"{kind}_name"
        ).withColumn("promotion_kind", F.lit(kind))
        for kind in ("activity", "coupon")
    )
    return daily_totals.join(activities.union(coupons), promotion_keys, "left").select(
        "cur_date",
        *promotion_keys,
        "promotion_name",
        "line_count",
        "original_amount",
        "reduce_amount",
        safe_divide("reduce_amount", "original_amount").alias("subsidy_rate"),
    )


def trademark_refunds_and_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Compute paid amount, refund rate and share of good ratings per trademark; unknown trademarks share one row."""
    topic = read_topic(spark, source, "topic_db")
    dim_store = read_table(spark, source, "dim_store")
    records = materialize_records(
        topic, *LINE_INPUTS, PAYMENTS, REFUND_REQUESTS, REFUNDING_ORDERS, COMMENTS
    )
    payments = PAYMENTS.latest_of(join_payment_type(PAYMENTS.among(records), dim_store))
    requests = REFUND_REQUESTS.latest_of(
        join_refund_names(REFUND_REQUESTS.among(records), dim_store)
    )
    comments = COMMENTS.latest_of(join_rating_names(COMMENTS.among(records), dim_store))

    paid_amounts = paid_lines(build_order_lines(records), payments).selectExpr(
        "sku_id", "split_payment_amount AS paid_amount"
    )
    refunds = build_refund_facts(
        requests, REFUNDING_ORDERS.latest_of(REFUNDING_ORDERS.among(records))
    )
    facts = paid_amounts.unionByName(
        refunds.selectExpr("sku_id", "1 AS refund_count", "refund_amount"),
        allowMissingColumns=True,
    ).unionByName(
        comments.selectExpr(
            "sku_id",
            "1 AS comment_count",
            f"int(appraise = '{GOOD_RATING_CODE}') AS good_count",
        ),
        allowMissingColumns=True,
    )
    sum_metrics = aggregate_columns(
        paid_amount=money_total,
        refund_count=total,
        refund_amount=money_total,
        comment_count=total,
        good_count=total,
    )
    sku_totals = join_dimension(
        sum_metrics(facts, ["sku_id"]),
        dim_store,
        "dim_sku_info",
        "sku_id",
        trademark_id="tm_id",
    )
    trademark_totals = join_dimension(
        sum_metrics(sku_totals, ["trademark_id"]),
        dim_store,
        "dim_base_trademark",
        "trademark_id",
        trademark_name="tm_name",
    )
    return trademark_totals.select(
        "trademark_id",
        "trademark_name",
        "paid_amount",
        "refund_count",
        "refund_amount",
        "comment_count",
        safe_divide("refund_amount", "paid_amount").alias("refund_rate"),
        safe_divide("good_count", "comment_count").alias("good_rate"),
    )
