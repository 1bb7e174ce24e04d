"""Models trained on user behavior: category weights, age and gender classifiers, and user segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import safe_divide, total
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.learning import (
    PersistedClassifier,
    build_feature_index,
    assign_split,
    build_sparse_vectors,
)
from tillhouse.plans.profile.cleaning import (
    count_category_events,
    read_behavior,
    read_profiles,
)
from tillhouse.plans.profile.tags import AGE_BANDS, AS_OF_YEAR, adult_age_band
from tillhouse.session import cached, materialize
from tillhouse.sources.warehouse import Warehouse

_MIN_SEGMENT_EVENTS = 5
_SEGMENT_SEED = 1


def category_weight_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Fit the category weights for age tagging on adults whose age is known.

    Each weight is a lift: the category's share of a band's events divided by its share of all events, so 1 is
    neutral. The stored table has one column per band, like the analyst-maintained weight table. The returned
    DataFrame is unpivoted to one row per category and band.
    """
    bands_df = (
        read_profiles(spark, source)
        .select("user_id", adult_age_band(as_of_year).alias("age_band"))
        .dropna()
    )
    events_df = join_lookup(
        count_category_events(read_behavior(spark, source)),
        bands_df,
        ["user_id"],
        "inner",
    )
    band_counts = F.array(
        *(
            total(F.when(F.col("age_band") == band, F.col("event_count")))
            for band in AGE_BANDS
        )
    )
    with cached(
        events_df.groupBy("category_id").agg(band_counts.alias("events"))
    ) as counts_df:
        band_indices = range(len(AGE_BANDS))
        band_totals = counts_df.agg(
            *(total(F.col("events")[i]) for i in band_indices)
        ).first()
        overall_share = safe_divide(
            sum(F.col("events")[i] for i in band_indices), F.lit(sum(band_totals))
        )
        weights = {
            f"age_{band}": safe_divide(
                safe_divide(F.col("events")[i], F.lit(band_totals[i])), overall_share
            )
            for i, band in enumerate(AGE_BANDS)
        }
        stored_df = Warehouse(spark, output).replace(
            "category_weight_fitted", counts_df.withColumns(weights)
        )
    stack_args = ", ".join(
        f"'{band}', events[{i}], age_{band}" for i, band in enumerate(AGE_BANDS)
    )
    unpivoted_df = stored_df.selectExpr(
        "category_id",
        f"stack({len(AGE_BANDS)}, {stack_args}) AS (age_band, event_count, weight)",
    )
    return unpivoted_df.filter("weight IS NOT NULL")


def _predict_from_categories(
    spark: SparkSession,
    source: str,
    model: PersistedClassifier,
    label: Column,
    classes: Sequence[str],
) -> DataFrame:
    """Predict a profile's `label` from event counts per category. User IDs divisible by 5 form the holdout set."""
    counts_df = count_category_events(read_behavior(spark, source))
    features_df = model.vectors(counts_df, "user_id", "category_id", "event_count")
    split = assign_split(label, F.col("user_id") % 5 == 0)
    users_df = read_profiles(spark, source).select(
        "user_id", split.alias("fold"), label.alias("label")
    )
    return model.train_and_score(users_df.join(features_df, "user_id"), classes)


def age_band_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Train an age band classifier on behavior and score every active user."""
    model = PersistedClassifier(Warehouse(spark, output), "age_band")
    return _predict_from_categories(
        spark, source, model, adult_age_band(as_of_year), list(AGE_BANDS)
    ).selectExpr(
        "user_id",
        "fold",
        "label AS stated_band",
        "predicted AS predicted_band",
        "probabilities[predicted] AS confidence",
    )


def gender_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a gender classifier on behavior and score every active user, including those with no stated gender."""
    model = PersistedClassifier(Warehouse(spark, output), "gender")
    scores_df = _predict_from_categories(
        spark, source, model, F.col("gender"), ["female", "male"]
    )
    female_prob = F.when(F.isnotnull("predicted"), F.zeroifnull("probabilities.female"))
    return scores_df.select(
        "user_id",
        "fold",
        F.col("label").alias("stated_gender"),
        F.when(female_prob >= 0.5, "female")
        .when(female_prob < 0.5, "male")
        .alias("predicted_gender"),
        female_prob.alias("female_probability"),
    )


def user_segments(
    spark: SparkSession, source: str, output: str | None = None, segments: int = 6
) -> DataFrame:
    """Cluster users with at least five events by their category shares (k-means) and store the centroids.

    `squared_distance` is the squared Euclidean distance from each user to their segment's centroid.
    """
    warehouse = Warehouse(spark, output)
    user_total = F.sum("event_count").over(Window.partitionBy("user_id"))
    shares_df = count_category_events(read_behavior(spark, source)).select(
        "user_id",
        "category_id",
        safe_divide("event_count", user_total).alias("share"),
        user_total.alias("event_count"),
    )
    shares_df = materialize(
        shares_df.filter(F.col("event_count") >= _MIN_SEGMENT_EVENTS), "category-shares"
    )
    assignments_df = warehouse.replace(
        "ads_user_segment", _cluster_users(shares_df, segments)
    )
    shares_df = shares_df.join(assignments_df, "user_id")

    sizes_df = assignments_df.groupBy("segment").agg(F.count("*").alias("segment_size"))
    share_sums_df = shares_df.groupBy("segment", "category_id").agg(
        F.sum("share").alias("share")
    )
    centroids_df = warehouse.replace(
        "ads_segment_centre",
        share_sums_df.join(sizes_df, "segment").select(
            "segment",
            "segment_size",
            "category_id",
            safe_divide("share", "segment_size").alias("centre"),
        ),
    )
    # The squared distance is the centroid's squared norm plus a correction over the user's nonzero categories only.
    squared_norms_df = centroids_df.groupBy("segment").agg(
        F.expr("sum(centre * centre)").alias("squared_length")
    )
    corrections_df = (
        join_lookup(shares_df, centroids_df, ["segment", "category_id"], "inner")
        .groupBy("user_id", "event_count", "segment")
        .agg(F.expr("sum(share * (share - 2 * centre))").alias("correction"))
    )
    return join_lookup(
        corrections_df, squared_norms_df, ["segment"], "inner"
    ).selectExpr(
        "user_id",
        "event_count",
        "segment",
        "greatest(squared_length + correction, 0D) AS squared_distance",
    )


def _cluster_users(shares_df: DataFrame, max_clusters: int) -> DataFrame:
    """Assign each user a `segment`. The cluster count is capped at the number of distinct feature vectors."""
    vectors_df = build_sparse_vectors(
        shares_df,
        "user_id",
        "share",
        materialize(build_feature_index(shares_df, "category_id"), "slots"),
    )
    # Seeded k-means initialization samples per partition, so fix the partitioning and row order for reproducibility.
    num_partitions = shares_df.sparkSession.sparkContext.defaultParallelism
    with cached(
        vectors_df.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
    ) as sorted_df:
        num_clusters = (
            sorted_df.select("features").distinct().limit(max_clusters).count()
        )
        if num_clusters < 2:
            return vectors_df.select("user_id", F.lit(0).alias("segment"))
        model = KMeans(
            k=num_clusters,
            seed=_SEGMENT_SEED,
            maxIter=50,
            tol=2e-3,
            predictionCol="segment",
        ).fit(sorted_df)
    return model.transform(vectors_df).select("user_id", "segment")
