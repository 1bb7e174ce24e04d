"""Summary (DWS) layer for user profiles: per-user preferences and activity by time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import MONEY_TYPE, safe_divide, total
from tillhouse.operators.folds import aggregate_columns
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quantiles import upper_median
from tillhouse.plans.profile.cleaning import has_required_fields, read_behavior
from tillhouse.session import cached, materialize
from tillhouse.sources.tables import read_table, stream_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.words import keyword_tags
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import AppendTable, UpsertTable

SOCIAL_EVENTS = ("comment", "share", "live")

_USER_CATEGORY = ["user_id", "category_id"]
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_MEDIAN_ACCURACY = 1_000
_MID_RANGE_PRICE = 5 * 10**13


def count_behavior_events(
    behavior_df: DataFrame, time_slots_df: DataFrame, tags_df: DataFrame
) -> DataFrame:
    """Count `events` per user, `feature` and `feature_key`, scanning the log once for all features."""
    time_of_day = F.substring(
        F.substring_index(F.col("event_time").cast("string"), " ", -1), 1, 5
    )
    feature_arrays = {
        "category": F.array("category_id"),
        "brand": F.array("brand_id"),
        "social": F.array(
            F.when(F.col("event_type").isin(*SOCIAL_EVENTS), F.col("event_type"))
        ),
        "time_slot": F.array(time_of_day),
        "keyword_tag": F.col("search_keywords"),
    }
    feature_values_df = (
        behavior_df.select(
            "user_id",
            *(values.alias(feature) for feature, values in feature_arrays.items()),
        )
        .unpivot("user_id", list(feature_arrays), "feature", "values")
        .select("user_id", "feature", F.explode("values").alias("value"))
    )
    lookup_df = _explode_slot_minutes(time_slots_df).union(
        tags_df.selectExpr("'keyword_tag'", "word", "tag")
    )
    feature_key = F.expr("if(feature IN ('time_slot', 'keyword_tag'), meaning, value)")
    keyed_df = join_lookup(
        feature_values_df, lookup_df, ["feature", "value"], "left"
    ).withColumn("feature_key", feature_key)
    valid_df = keyed_df.filter("feature_key IS NOT NULL")
    return valid_df.groupBy("user_id", "feature", "feature_key").agg(
        F.count("*").alias("events")
    )


def _explode_slot_minutes(time_slots_df: DataFrame) -> DataFrame:
    """Expand each time slot to one row per minute (HH:mm), so events need an equi-join instead of a range join."""
    minutes_df = time_slots_df.selectExpr(
        "*",
        "explode(transform(sequence(0, 1439), m -> format_string('%02d:%02d', m div 60, m % 60))) AS value",
    )
    slot_minutes_df = minutes_df.filter(
        "if(start_time <= end_time, value BETWEEN start_time AND end_time, value >= start_time OR value <= end_time)"
    )
    return slot_minutes_df.selectExpr(
        "'time_slot' AS feature", "value", "slot_name AS meaning"
    )


def get_priced_items(orders_df: DataFrame) -> DataFrame:
    """Return the distinct order items that have a user ID and a positive price."""
    return orders_df.filter("user_id IS NOT NULL AND price > 0").distinct()


def price_sensitivity(items_df: DataFrame) -> DataFrame:
    """Return the fraction of each user's items priced below the exact median of all items."""
    is_below_median = F.col("price") < upper_median(items_df, "price")
    return items_df.groupBy("user_id").agg(
        safe_divide(F.count_if(is_below_median), F.count("*")).alias(
            "price_sensitivity"
        )
    )


def build_user_summaries(counts_df: DataFrame, sensitivity_df: DataFrame) -> DataFrame:
    """Return one row per user, with preferences as maps of shares, activity as maps of counts and an array of tags."""

    def collect_feature_list(feature: str, entry: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("feature") == feature, entry)))

    def collect_feature_map(feature: str, value_col: str) -> Column:
        return F.map_from_entries(
            collect_feature_list(feature, F.struct("feature_key", value_col))
        )

    share = safe_divide(
        "events", F.sum("events").over(Window.partitionBy("user_id", "feature"))
    )
    summaries_df = (
        counts_df.withColumn("share", share)
        .groupBy("user_id")
        .agg(
            collect_feature_map("category", "share").alias("category_preference"),
            collect_feature_map("brand", "share").alias("brand_preference"),
            collect_feature_map("time_slot", "events").alias("time_slot_distribution"),
            collect_feature_list("keyword_tag", F.col("feature_key")).alias(
                "search_keyword_tags"
            ),
            collect_feature_map("social", "events").alias("social_interaction"),
        )
    )
    return summaries_df.join(sensitivity_df, "user_id", "full")


def dws_user_behavior_agg(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate each user's preferences, price sensitivity, active times, search tags and social activity.

    The stored table has one row per user. The result is unpivoted to one score per user, feature and key.
    """
    counts_df = count_behavior_events(
        read_behavior(spark, source),
        read_table(spark, source, "time_slot_config"),
        keyword_tags(read_table(spark, source, "word_files")),
    )
    sensitivity_df = price_sensitivity(
        get_priced_items(read_table(spark, source, "ods_order_info"))
    )
    stored_df = Warehouse(spark, output).replace(
        "dws_user_behavior_agg", build_user_summaries(counts_df, sensitivity_df)
    )
    score_exprs = {
        "category": "category_preference",
        "brand": "brand_preference",
        "time_slot": "time_slot_distribution",
        "keyword_tag": "map_from_entries(transform(search_keyword_tags, tag -> (tag, 1)))",
        "social": "social_interaction",
        "price_sensitivity": "map('all', price_sensitivity)",
    }
    cast_exprs = [
        f"CAST({map_expr} AS MAP<STRING, DOUBLE>) AS {feature}"
        for feature, map_expr in score_exprs.items()
    ]
    return (
        stored_df.selectExpr("user_id", *cast_exprs)
        .unpivot("user_id", list(score_exprs), "feature", "scores")
        .select("user_id", "feature", F.explode("scores").alias("feature_key", "score"))
        .filter("score IS NOT NULL")
    )


def _approx_median(price_col: str) -> Column:
    """Return the approximate median, which is always one of the input prices.

    The quantile sketch stores doubles, so prices are converted to cent offsets from the middle of the
    supported range, which doubles represent exactly.
    """
    offset_cents = ((F.col(price_col) - _MID_RANGE_PRICE) * 100).cast("bigint")
    median_cents = F.percentile_approx(offset_cents, 0.5, _MEDIAN_ACCURACY).cast(
        "decimal(18,0)"
    )
    return (median_cents / 100 + _MID_RANGE_PRICE).cast(MONEY_TYPE)


def approx_price_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Compute, per user and category, the fraction of items priced below the category's approximate median."""
    items_df = get_priced_items(read_table(spark, source, "ods_order_info")).filter(
        "category_id != ''"
    )
    medians_df = items_df.groupBy("category_id").agg(
        _approx_median("price").alias("median_price")
    )
    # Approximate medians depend on row order. Materialize them so that retried tasks use the same values.
    counts_df = (
        join_lookup(
            items_df,
            materialize(medians_df, "category-medians"),
            ["category_id"],
            "inner",
        )
        .groupBy(*_USER_CATEGORY)
        .agg(
            F.count("*").alias("item_count"),
            F.max("median_price").alias("median_price"),
            F.count_if(F.col("price") < F.col("median_price")).alias("cheap_count"),
        )
    )
    return counts_df.withColumn("sensitivity", safe_divide("cheap_count", "item_count"))


class CategoryPreferences(StreamJob):
    """Maintains category preferences. Each micro-batch deduplicates events and upserts only the affected users."""

    name = "dws_user_category_preference"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._seen = AppendTable(
            self.spark, self.state_path("seen_events"), partition_by="event_date"
        )
        self.table = UpsertTable(self.spark, self.output_path(), _USER_CATEGORY)

    def decode(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(has_required_fields() & (F.col("category_id") != ""))
        return valid_df.withColumn(
            "event_date", F.col("event_time").cast("date").cast("string")
        )

    def process(self, batch: DataFrame, version: int) -> None:
        has_history = self._seen.has_history(version)
        if has_history:
            with cached(batch):
                seen_df = self._seen.lookup(
                    batch.select("event_date", "user_id"), version
                )
                self._seen.append(version, batch.subtract(seen_df))
        else:
            self._seen.append(version, batch.distinct())

        counts_df = self._seen.written_by(version).selectExpr(
            *_USER_CATEGORY, "1L AS event_count", "event_time AS last_event_time"
        )
        if has_history:
            counts_df = counts_df.unionByName(
                self.table.lookup(counts_df.select("user_id"), version).drop(
                    "preference"
                )
            )
        merged_df = aggregate_columns(event_count=total, last_event_time=F.max)(
            counts_df, _USER_CATEGORY
        )
        preference = safe_divide(
            "event_count", F.sum("event_count").over(Window.partitionBy("user_id"))
        )
        self.table.upsert(version, merged_df.withColumn("preference", preference))

    def result(self) -> DataFrame:
        return self.table.read()


def profile_incremental_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update users' category preferences from new behavior events, without a full recompute."""
    behavior_stream = stream_table(spark, source, "ods_user_behavior_log")
    return CategoryPreferences(Warehouse(spark, output)).catch_up(behavior_stream)
