"""Daily app usage reports. Redelivered messages are not deduplicated unless a report says otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import MINUTE_MS, to_shop_date, window_start
from tillhouse.functions.values import null_if_empty, safe_divide, total
from tillhouse.operators.folds import keep_first_by
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.traffic.facts import DISPLAYS, VISITOR_COLUMNS, add_event_date
from tillhouse.plans.traffic.new_visitors import first_events, repair_new_visitor_flag
from tillhouse.session import materialize
from tillhouse.sources.changes import parse_changes, field, filter_by_database
from tillhouse.sources.events import (
    EVENT_ORDER,
    events,
    get_login_events,
    prefilter_by_keywords,
    page_views,
    get_page_views,
)
from tillhouse.sources.tables import read_topic
from tillhouse.sources.warehouse import Warehouse

# 2**14 HyperLogLog registers: about 8 kB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def page_flow(spark: SparkSession, source: str) -> DataFrame:
    """Count page-to-page transitions per day; app entries have a null `from_page`."""
    views = add_event_date(
        page_views(read_topic(spark, source, "topic_log"), "page_id", "last_page_id")
    )
    transitions = (
        views.filter("page_id != ''")
        .groupBy(
            "cur_date",
            null_if_empty("last_page_id").alias("from_page"),
            F.col("page_id").alias("to_page"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("mid").alias("device_count"),
        )
    )
    outgoing_total = F.sum("move_count").over(
        Window.partitionBy("cur_date", "from_page")
    )
    return transitions.withColumn(
        "move_share", safe_divide("move_count", outgoing_total)
    )


def app_version_health(spark: SparkSession, source: str) -> DataFrame:
    """Report errors, startup time and the most frequent error code per day and app version."""
    log = read_topic(spark, source, "topic_log")
    log_events = add_event_date(
        events(log, "vc", "is_start", "has_error", "loading_time", "error_code")
    )
    # Grouping sets produce one row per device and one row per error code (with a null device) in a single pass.
    group_keys = ["cur_date", "vc"]
    subtotals = log_events.groupingSets(
        [[*group_keys, "mid"], [*group_keys, "error_code"]],
        *group_keys,
        "mid",
        "error_code",
    ).agg(
        F.count("*").alias("events"),
        F.count_if("is_start").alias("starts"),
        F.count_if("has_error").alias("errors"),
        F.sum(F.col("loading_time").cast("double")).alias("loading_ms"),
        F.count("loading_time").alias("loads"),
    )

    def sum_over_devices(column: str, data_type: str = "bigint") -> Column:
        return total(F.when(F.isnotnull("mid"), F.col(column)), data_type)

    error_code_rank = F.when(
        F.isnotnull("error_code"), F.struct(-F.col("events"), "error_code")
    )
    return subtotals.groupBy(*group_keys).agg(
        sum_over_devices("events").alias("event_count"),
        sum_over_devices("starts").alias("start_count"),
        sum_over_devices("errors").alias("error_count"),
        F.count("mid").alias("device_count"),
        F.count(F.when(F.col("errors") > 0, F.col("mid"))).alias("error_device_count"),
        safe_divide(
            sum_over_devices("loading_ms", "double"), sum_over_devices("loads")
        ).alias("avg_loading_ms"),
        F.min_by("error_code", error_code_rank).alias("top_error_code"),
    )


def new_visitor_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Count incorrect new-visitor flags, which indicate lost local data, per day and app version."""
    log_events = add_event_date(
        events(read_topic(spark, source, "topic_log"), "vc", "is_new")
    ).withColumn("event_count", F.lit(1))
    # Events with the same device, day and flag are repaired identically, so pre-aggregate them to one row.
    device_days = keep_first_by(*EVENT_ORDER, event_count=F.sum)(
        log_events, ["mid", "cur_date", "vc", "is_new"]
    )
    device_days = materialize(device_days, "device-days")
    is_corrected = F.col("is_new") == "0"
    daily_counts = (
        repair_new_visitor_flag(
            device_days.filter("is_new = '1'"), first_events(device_days)
        )
        .groupBy("cur_date", "vc")
        .agg(
            total("event_count").alias("claim_count"),
            total(F.when(is_corrected, F.col("event_count"))).alias("corrected_count"),
            F.count_if(is_corrected).alias("corrected_device_count"),
        )
    )
    return daily_counts.withColumn(
        "corrected_rate", safe_divide("corrected_count", "claim_count")
    )


def display_click_through(
    spark: SparkSession, source: str, within_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute the share of impressions that the same device opens within `within_ms`, per page, position and SKU."""
    log = read_topic(spark, source, "topic_log")
    displays = DISPLAYS.rows(
        events(
            prefilter_by_keywords(log, "displays"), *VISITOR_COLUMNS, *DISPLAYS.needs
        )
    )
    impressions = displays.filter("item_type = 'sku_id' AND item IS NOT NULL")
    detail_views = get_page_views(log, "good_detail", columns=["item"])

    # With time buckets of `within_ms`, only the last detail view in an impression's bucket and the first in the
    # next bucket matter. One row per bucket holds both, which avoids a many-to-many join of impressions and views.
    bucket_start = window_start("ts", within_ms)
    in_bucket = bucket_start == F.col("band")
    buckets = (
        detail_views.withColumn(
            "band", F.explode(F.array(bucket_start, bucket_start - within_ms))
        )
        .groupBy("mid", "item", "band")
        .agg(
            F.max(F.when(in_bucket, F.col("ts"))).alias("last_here"),
            F.min(F.when(~in_bucket, F.col("ts"))).alias("first_next"),
        )
    )
    is_opened = F.expr(f"last_here > ts OR first_next <= ts + {within_ms}")
    counts = (
        join_lookup(
            impressions.withColumn("band", bucket_start),
            buckets,
            ["mid", "item", "band"],
            "left",
        )
        .groupBy("page_id", "pos_id", F.col("item").alias("sku_id"))
        .agg(
            F.count("*").alias("display_count"),
            F.count_if(is_opened).alias("opened_count"),
        )
    )
    return counts.withColumn("open_rate", safe_divide("opened_count", "display_count"))


def registration_retention(
    spark: SparkSession, source: str, days: int = 14
) -> DataFrame:
    """Compute login retention for each daily registration cohort, from day 0 through day `days`."""
    inserts = filter_by_database(
        parse_changes(read_topic(spark, source, "topic_db"), "user_info", ops="c")
    )
    users = (
        inserts.groupBy(field("id").alias("uid"))
        .agg(to_shop_date(F.min("ts_ms")).alias("registered"))
        .dropna()
    )
    login_days = get_login_events(read_topic(spark, source, "topic_log")).select(
        "uid", to_shop_date("ts").alias("day")
    )
    # The collected set stays small: it has at most one entry per day, however often a user logs in.
    login_days_by_user = login_days.groupBy("uid").agg(
        F.collect_set("day").alias("login_days")
    )
    cohorts = (
        users.join(login_days_by_user, "uid", "left")
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy(F.col("registered").cast("string").alias("register_date"), "day_no")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(
                F.array_contains("login_days", F.date_add("registered", "day_no"))
            ).alias("login_users"),
        )
    )
    return cohorts.withColumn(
        "retention_rate", safe_divide("login_users", "cohort_size")
    )


def approx_channel_visitors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 7-day distinct devices per channel from stored daily HyperLogLog sketches."""
    views = add_event_date(page_views(read_topic(spark, source, "topic_log"), "ch"))
    daily_sketches = views.groupBy("cur_date", "ch").agg(
        F.count("*").alias("pv_ct"),
        F.hll_sketch_agg("mid", _SKETCH_BITS).alias("devices"),
    )
    stored_sketches = Warehouse(spark, output).replace_partitions(
        "dws_channel_visitor_sketch", daily_sketches, "cur_date"
    )
    is_report_date = F.col("days_later") == 0
    rolling_counts = (
        stored_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(
            F.date_add("cur_date", "days_later").cast("string").alias("cur_date"), "ch"
        )
        .agg(
            F.max(F.when(is_report_date, F.col("pv_ct"))).alias("pv_ct"),
            F.max(F.when(is_report_date, F.hll_sketch_estimate("devices"))).alias(
                "uv_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("uv_7d"),
        )
    )
    return rolling_counts.filter("pv_ct IS NOT NULL")


def approx_dwell_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of dwell time per day and page."""
    views = add_event_date(
        page_views(read_topic(spark, source, "topic_log"), "page_id", "during_time")
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "during_time",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        views.filter("page_id != '' AND during_time >= 0")
        .groupBy("cur_date", "page_id")
        .agg(
            F.count("*").alias("view_count"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
