"""Redemption metrics for claimed coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date, time_field
from tillhouse.functions.json_text import may_contain_words
from tillhouse.functions.values import safe_divide
from tillhouse.operators.folds import keep_last_by
from tillhouse.sources.changes import parse_messages
from tillhouse.sources.dimensions import join_dimension
from tillhouse.sources.tables import read_table, read_topic

_TABLE = "coupon_use"


def get_current_claims(topic: DataFrame) -> DataFrame:
    """Return the latest record per coupon claim, from either message format, excluding deleted claims."""
    rows = parse_messages(
        topic.filter(may_contain_words(F.col("payload"), [_TABLE]))
    ).filter(F.col("source_table") == _TABLE)
    versions = rows.select(
        "data.id",
        "data.coupon_id",
        "data.user_id",
        time_field("data.get_time").alias("get_ms"),
        time_field("data.used_time").alias("used_ms"),
        "change_type",
        "ts_ms",
        "msg_seq",
    )
    return keep_last_by("ts_ms", "msg_seq")(
        versions.filter("id IS NOT NULL"), ["id"]
    ).filter("change_type != 'delete'")


def coupon_redemption(spark: SparkSession, source: str) -> DataFrame:
    """Compute the redemption rate and average time to redemption per claim date and coupon.

    A claim counts as redeemed if it has a `used_time`, regardless of its status.
    """
    claims = get_current_claims(read_topic(spark, source, "topic_db"))
    measures = {
        "claim_count": F.count("*"),
        "user_count": F.count_distinct("user_id"),
        "used_count": F.count("used_ms"),
        "redemption_rate": safe_divide(F.count("used_ms"), F.count("*")),
        "avg_wait_ms": F.avg(F.col("used_ms") - F.col("get_ms")),
    }
    daily_stats = claims.groupBy(
        format_shop_date("get_ms").alias("get_date"), "coupon_id"
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    dim_store = read_table(spark, source, "dim_store")
    enriched = join_dimension(
        daily_stats,
        dim_store,
        "dim_coupon_info",
        "coupon_id",
        coupon_name="coupon_name",
    )
    return enriched.select("get_date", "coupon_id", "coupon_name", *measures)
