"""Detail (DWD) layer for user profiles: cleaned behavior events and self-reported profile data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import WHITESPACE, lower_ascii, split_on_chars, trim
from tillhouse.functions.values import null_if_empty
from tillhouse.operators.joins import join_lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

# Inclusive bounds for valid values. Height is in cm and weight is in kg.
VALID_RANGES = {"birth_year": (1920, 2015), "height": (100, 250), "weight": (30, 200)}

_DEVICE_COLUMNS = ("device_type", "os_version")


def null_if_out_of_range(col_name: str) -> Column:
    """Return the column with values outside its valid range replaced by null."""
    return F.when(F.col(col_name).between(*VALID_RANGES[col_name]), F.col(col_name))


def has_required_fields() -> Column:
    """Return a predicate for raw behavior rows that have a user ID, an event time and a non-blank event type."""
    return (
        F.isnotnull("user_id")
        & F.isnotnull("event_time")
        & F.isnotnull("event_type")
        & (trim("event_type") != "")
    )


def clean_behavior(raw_df: DataFrame) -> DataFrame:
    """Drop incomplete rows and exact duplicates, normalize event types and tokenize search keywords."""
    deduplicated_df = raw_df.filter(has_required_fields()).distinct()
    return deduplicated_df.select(
        "user_id",
        F.col("event_time").cast("date").alias("event_date"),
        "event_time",
        lower_ascii(trim("event_type")).alias("event_type"),
        *(null_if_empty(name).alias(name) for name in ("category_id", "brand_id")),
        F.coalesce(
            split_on_chars(lower_ascii("search_keywords"), "," + WHITESPACE), F.array()
        ).alias("search_keywords"),
        *(null_if_empty(name).alias(name) for name in _DEVICE_COLUMNS),
    )


def clean_profiles(raw_df: DataFrame) -> DataFrame:
    """Replace invalid profile values with null, keeping every row. Each column is validated independently."""
    gender = lower_ascii(trim("gender"))
    return raw_df.select(
        "user_id",
        null_if_out_of_range("birth_year").alias("birth_year"),
        F.when(gender == "f", "female").when(gender == "m", "male").alias("gender"),
        null_if_out_of_range("height").alias("height"),
        null_if_out_of_range("weight").alias("weight"),
        F.when(
            F.year("birthday").between(*VALID_RANGES["birth_year"]), F.col("birthday")
        ).alias("birthday"),
    )


def read_behavior(spark: SparkSession, source: str) -> DataFrame:
    return clean_behavior(read_table(spark, source, "ods_user_behavior_log"))


def read_profiles(spark: SparkSession, source: str) -> DataFrame:
    return clean_profiles(read_table(spark, source, "ods_user_profile"))


def count_category_events(behavior_df: DataFrame) -> DataFrame:
    """Return `event_count` per user and category. Aggregating before joins limits skew from highly active users."""
    categorized_df = behavior_df.filter("category_id IS NOT NULL")
    return categorized_df.groupBy("user_id", "category_id").agg(
        F.count("*").alias("event_count")
    )


def dwd_user_behavior(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the behavior log, overwrite the affected date partitions and quarantine incomplete rows."""
    warehouse = Warehouse(spark, output)
    raw_df = read_table(spark, source, "ods_user_behavior_log")
    device_info = F.map_from_arrays(
        F.lit(list(_DEVICE_COLUMNS)), F.array(*_DEVICE_COLUMNS)
    )
    cleaned_df = (
        clean_behavior(raw_df)
        .withColumn("device_info", device_info)
        .drop(*_DEVICE_COLUMNS)
    )
    stored_df, _ = run_concurrently(
        spark,
        partial(
            warehouse.replace_partitions, "dwd_user_behavior", cleaned_df, "event_date"
        ),
        partial(
            warehouse.replace,
            "dwd_user_behavior_rejected",
            raw_df.filter(~has_required_fields()),
        ),
    )
    return stored_df.withColumns(
        {name: F.col("device_info")[name] for name in _DEVICE_COLUMNS}
    ).drop("device_info")


def dwd_user_profile_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the self-reported profiles, replacing invalid values with null."""
    return Warehouse(spark, output).replace(
        "dwd_user_profile_clean", read_profiles(spark, source)
    )


def user_behavior_wide(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a denormalized table of behavior events and profile attributes, bypassing the warehouse layers."""
    wide_df = join_lookup(
        read_behavior(spark, source), read_profiles(spark, source), ["user_id"], "left"
    ).select(
        "user_id",
        "event_type",
        "category_id",
        null_if_empty(F.array_join("search_keywords", " ")).alias("search_keywords"),
        "device_type",
        "birth_year",
        "height",
        "weight",
        "birthday",
    )
    return Warehouse(spark, output).replace("user_behavior_wide", wide_df)
