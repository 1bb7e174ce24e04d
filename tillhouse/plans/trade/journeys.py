"""Conversion funnel and channel attribution reports that combine app logs with database changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import DAY_MS, MINUTE_MS, format_shop_date, window_start
from tillhouse.operators.folds import keep_last_by
from tillhouse.operators.joins import as_of_join
from tillhouse.plans.trade.carts import is_cart_addition
from tillhouse.sources.changes import parse_changes, field
from tillhouse.sources.events import prefilter_by_keywords, page_views, get_page_views
from tillhouse.sources.extracts import ORDERS, PAYMENT_SUCCEEDED
from tillhouse.sources.tables import read_topic

_FUNNEL_STAGES = (
    "home_users",
    "detail_users",
    "cart_users",
    "order_users",
    "paid_users",
)


def compute_funnel_progress(events: DataFrame, num_stages: int) -> DataFrame:
    """Count the funnel stages `reached` in order per user_id and cur_date, from (user_id, ts, stage) events.

    Each user's events are first pre-aggregated per minute into a small transition array that maps every possible
    entry stage to its exit stage. This bounds the data collected per user and day to 1,440 such arrays.
    """
    per_minute = events.groupBy(
        "user_id", window_start("ts", MINUTE_MS).alias("minute")
    ).agg(
        F.expr(
            f"sort_array(collect_set(int(ts % {MINUTE_MS}) * {num_stages} + stage - 1))"
        ).alias("acts")
    )
    exit_stages = F.expr(
        f"transform(sequence(0, {num_stages}), entry -> "
        f"aggregate(acts, entry, (done, act) -> if(act % {num_stages} = done, done + 1, done)))"
    )
    per_day = per_minute.groupBy(
        "user_id", format_shop_date("minute").alias("cur_date")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("minute", exit_stages.alias("exits")))
        ).alias("minutes")
    )
    return per_day.selectExpr(
        "user_id",
        "cur_date",
        "aggregate(minutes, 0, (done, minute) -> minute.exits[done]) AS reached",
    )


def conversion_funnel_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count daily users reaching each stage of the ordered funnel: home page, product page, cart, order, payment."""
    log_topic, db_topic = (
        read_topic(spark, source, name) for name in ("topic_log", "topic_db")
    )
    views = get_page_views(
        prefilter_by_keywords(log_topic, "uid"), "home", "good_detail", columns=["uid"]
    ).selectExpr("uid AS user_id", "ts", "if(page_id = 'home', 1, 2) AS stage")
    table, op = F.col("source_table"), F.col("op")
    stage = (
        F.when((table == "cart_info") & is_cart_addition() & field("id").isNotNull(), 3)
        .when((table == "order_info") & (op == "c"), 4)
        .when(
            (table == "payment_info")
            & (op == "u")
            & (field("payment_status") == PAYMENT_SUCCEEDED),
            5,
        )
    )
    changes = parse_changes(
        db_topic, "cart_info", "order_info", "payment_info", ops="cu"
    )
    events = (
        views.union(changes.select("image.user_id", "commit_ms", stage))
        .dropna()
        .filter("user_id != ''")
    )
    daily_counts = (
        compute_funnel_progress(events, len(_FUNNEL_STAGES))
        .groupBy("cur_date")
        .agg(
            *(
                F.count_if(F.col("reached") >= stage).alias(name)
                for stage, name in enumerate(_FUNNEL_STAGES, 1)
            )
        )
    )
    return daily_counts.filter("home_users > 0")


def order_channel_attribution(
    spark: SparkSession, source: str, look_back_ms: int = DAY_MS
) -> DataFrame:
    """Attribute each order to the channel of the buyer's last page view within the lookback window, if any."""
    orders = ORDERS.latest(read_topic(spark, source, "topic_db")).selectExpr(
        "order_id", "user_id", "total_amount", "position.ts_ms AS order_ms"
    )
    views = page_views(
        prefilter_by_keywords(read_topic(spark, source, "topic_log"), "uid"),
        "uid",
        "ch",
    )
    views = keep_last_by("msg_seq")(
        views.filter("uid != ''").withColumnRenamed("uid", "user_id"), ["user_id", "ts"]
    )
    recent_view = F.when(
        F.col("view.ts") >= F.col("order_ms") - look_back_ms, F.col("view")
    )
    attributed = as_of_join(
        orders, views, ["user_id"], "order_ms", "ts", "view"
    ).withColumn("view", recent_view)
    return attributed.selectExpr(
        *orders.columns, "view.ts AS view_ts", "view.mid", "view.ch"
    )
