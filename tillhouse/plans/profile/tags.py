"""Rule-based user tags: age band, gender, height and weight, and zodiac sign.

Every user with a profile gets a row. For age and gender, self-reported values take precedence; otherwise the
tag is inferred from category activity. The `basis` column records which source was used.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import SHOP_OFFSET_HOURS
from tillhouse.functions.values import total
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.profile.cleaning import (
    count_category_events,
    dwd_user_behavior,
    dwd_user_profile_clean,
    null_if_out_of_range,
    read_behavior,
    read_profiles,
)
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.tables import UpsertTable

AS_OF_YEAR = 2025
# Minimum age of each adult age band, in ascending order.
AGE_BANDS = {
    "18_24": 18,
    "25_29": 25,
    "30_34": 30,
    "35_39": 35,
    "40_49": 40,
    "50_plus": 50,
}

_GENDER_AFFINITIES = ("female", "male", "family")
_BODY_MEASURES = ("height", "weight")


def adult_age_band(as_of_year: int) -> Column:
    """Return the age band for `birth_year`, or null for minors and missing birth years."""
    age = as_of_year - F.col("birth_year")
    return F.coalesce(
        *(F.when(age >= min_age, band) for band, min_age in reversed(AGE_BANDS.items()))
    )


def _tag_basis(stated: Column, inferred: Column) -> Column:
    return (
        F.when(stated.isNotNull(), "stated")
        .when(inferred.isNotNull(), "inferred")
        .otherwise("none")
    )


def build_age_tags(
    profiles_df: DataFrame, counts_df: DataFrame, weights_df: DataFrame, as_of_year: int
) -> DataFrame:
    """Derive the age band from the birth year, falling back to the band with the highest weighted category score."""

    def build_score_sql(band: str) -> str:
        finite_weight = f"if(abs(age_{band}) < double('inf'), age_{band}, 0)"
        return f"round(sum(event_count * {finite_weight}), 6)"

    # `youth` is the negated minimum age, so ties go to the younger band.
    candidates = ", ".join(
        f"struct({build_score_sql(band)} AS score, {-min_age} AS youth, '{band}' AS band)"
        for band, min_age in AGE_BANDS.items()
    )
    weighted_df = join_lookup(counts_df, weights_df, ["category_id"], "inner")
    best_band_df = (
        weighted_df.groupBy("user_id")
        .agg(F.expr(f"greatest({candidates})").alias("best"))
        .filter("best.score > 0")
    )

    stated_band = F.when(
        F.isnotnull("birth_year"),
        F.coalesce(adult_age_band(as_of_year), F.lit("under_18")),
    )
    return profiles_df.join(best_band_df, "user_id", "left").select(
        "user_id",
        F.coalesce(stated_band, "best.band").alias("age_tag"),
        _tag_basis(stated_band, F.col("best")).alias("basis"),
        F.when(stated_band.isNull(), F.col("best.score")).alias("score"),
    )


def build_gender_tags(
    profiles_df: DataFrame, counts_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    """Use the stated gender, falling back to the category affinity with the most events. Ties resolve to 'family'."""
    affinity_counts = [
        total(F.when(F.col("gender_lean") == affinity, F.col("event_count"))).alias(
            f"{affinity}_count"
        )
        for affinity in _GENDER_AFFINITIES
    ]
    affinities_df = (
        join_lookup(counts_df, weights_df, ["category_id"], "inner")
        .groupBy("user_id")
        .agg(*affinity_counts)
    )
    inferred_gender = F.expr(
        """CASE WHEN female_count > greatest(male_count, family_count) THEN 'female'
                WHEN male_count > greatest(female_count, family_count) THEN 'male'
                WHEN female_count + male_count + family_count > 0 THEN 'family' END"""
    )
    return profiles_df.join(affinities_df, "user_id", "left").select(
        "user_id",
        F.coalesce("gender", inferred_gender).alias("gender_tag"),
        _tag_basis(F.col("gender"), inferred_gender).alias("basis"),
        *(
            F.zeroifnull(f"{affinity}_count").alias(f"{affinity}_count")
            for affinity in _GENDER_AFFINITIES
        ),
    )


def resolve_body_measures(profiles_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Resolve height and weight independently from the latest valid device reading, falling back to the profile."""
    latest_values = [
        F.max(
            F.when(null_if_out_of_range(name).isNotNull(), F.struct("sync_time", name))
        )[name].alias(f"device_{name}")
        for name in _BODY_MEASURES
    ]
    latest_df = (
        readings_df.filter("sync_time IS NOT NULL")
        .groupBy("user_id")
        .agg(*latest_values)
    )
    columns = []
    for name in _BODY_MEASURES:
        value_source = F.when(F.isnotnull(f"device_{name}"), "device").when(
            F.isnotnull(name), "profile"
        )
        columns += [
            F.coalesce(f"device_{name}", name).alias(name),
            value_source.alias(f"{name}_source"),
        ]
    return profiles_df.join(latest_df, "user_id", "left").select("user_id", *columns)


def assign_zodiac_signs(profiles_df: DataFrame, signs_df: DataFrame) -> DataFrame:
    """Look up the zodiac sign for each birthday. Date ranges are exploded to one row per day to allow an equi-join."""
    ranges_df = signs_df.selectExpr(
        "sign_name",
        "struct(start_month AS month, start_day AS day) AS opens",
        "struct(end_month AS month, end_day AS day) AS closes",
        "explode(transform(sequence(0, 371), n -> struct(int(n div 31 + 1) AS month, n % 31 + 1 AS day))) AS born",
    )
    sign_lookup_df = (
        ranges_df.filter(
            "if(opens <= closes, born >= opens AND born <= closes, born >= opens OR born <= closes)"
        )
        .groupBy("born.month", "born.day")
        .agg(F.min("sign_name").alias("constellation"))
    )
    birthdays_df = profiles_df.selectExpr(
        "user_id", "month(birthday) AS month", "day(birthday) AS day"
    )
    return join_lookup(birthdays_df, sign_lookup_df, ["month", "day"], "left").select(
        "user_id", "constellation"
    )


def profile_age_tag(
    spark: SparkSession, source: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Tag each user with an age band from their birth year, falling back to weighted category activity."""
    counts_df = count_category_events(read_behavior(spark, source))
    return build_age_tags(
        read_profiles(spark, source),
        counts_df,
        read_table(spark, source, "category_weight"),
        as_of_year,
    )


def profile_gender_tag(spark: SparkSession, source: str) -> DataFrame:
    """Tag each user as female, male or family from their stated gender, falling back to category activity."""
    counts_df = count_category_events(read_behavior(spark, source))
    return build_gender_tags(
        read_profiles(spark, source),
        counts_df,
        read_table(spark, source, "category_weight"),
    )


def profile_body_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each user's height and weight, preferring device readings over self-reported values."""
    return resolve_body_measures(
        read_profiles(spark, source), read_table(spark, source, "ods_device_sync")
    )


def profile_constellation(spark: SparkSession, source: str) -> DataFrame:
    """Tag each user with the zodiac sign for their birthday."""
    return assign_zodiac_signs(
        read_profiles(spark, source), read_table(spark, source, "constellation")
    )


def check_one_row_per_user(tags_df: DataFrame, profiles_df: DataFrame) -> None:
    """Raise ValueError unless the tag row count and distinct user count both equal the profile count."""
    row_count, user_count = tags_df.agg(
        F.count("*"), F.count_distinct("user_id")
    ).first()
    expected_count = profiles_df.count()
    if not row_count == user_count == expected_count:
        raise ValueError(
            f"{expected_count} profiles gave {row_count} tag rows for {user_count} users"
        )


def ads_user_profile_tag(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of_year: int = AS_OF_YEAR,
    update_time: str | None = None,
) -> DataFrame:
    """Run the profile pipeline from the raw tables to one row of tags per user.

    Tags are validated and then published atomically, so a failed run leaves the previous version intact.
    Tags of users who no longer have a profile are deleted. Every row is stamped with `update_time`
    (yyyy-MM-dd HH:mm:ss), which defaults to the current time in the shop's time zone.
    """
    warehouse = Warehouse(spark, output)
    behavior_df, profiles_df = run_concurrently(
        spark,
        partial(dwd_user_behavior, spark, source, warehouse.root),
        partial(dwd_user_profile_clean, spark, source, warehouse.root),
    )
    counts_df = count_category_events(behavior_df)
    weights_df = read_table(spark, source, "category_weight")
    now = datetime.now(timezone(timedelta(hours=SHOP_OFFSET_HOURS))).strftime(
        "%Y-%m-%d %H:%M:%S"
    )
    tags_df = (
        build_age_tags(profiles_df, counts_df, weights_df, as_of_year)
        .join(build_gender_tags(profiles_df, counts_df, weights_df), "user_id")
        .join(
            resolve_body_measures(
                profiles_df, read_table(spark, source, "ods_device_sync")
            ),
            "user_id",
        )
        .join(
            assign_zodiac_signs(
                profiles_df, read_table(spark, source, "constellation")
            ),
            "user_id",
        )
        .select("user_id", "age_tag", "gender_tag", *_BODY_MEASURES, "constellation")
        .withColumn("update_time", F.lit(update_time or now).cast("timestamp_ntz"))
    )
    table = UpsertTable(spark, warehouse.path("ads_user_profile_tag"), ["user_id"])
    with cached(tags_df):
        check_one_row_per_user(tags_df, profiles_df)
        version = table.next_version()
        table.upsert(
            version,
            tags_df,
            replacing=table.read().select("user_id") if version else None,
        )
    return table.read()
