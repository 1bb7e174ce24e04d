"""Model-predicted tags are accurate on held-out rows, reproducible, and free of test label leakage."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tests.comparing import count_rows, run_sql, fetch_sql_rows
from tests.inputs import change, write_inputs
from tillhouse.plans.comments.rating_model import comment_appraise_model
from tillhouse.plans.profile.models import age_band_model, gender_model, user_segments
from tillhouse.plans.profile.sql import DWD_USER_BEHAVIOR, LABELLED_ACTIVE_USERS

CATEGORY_EVENTS_SQL = f"SELECT user_id, category_id FROM ({DWD_USER_BEHAVIOR}) WHERE category_id IS NOT NULL"


@pytest.mark.parametrize(
    ("job", "model", "label", "least_accuracy"),
    [
        (age_band_model, "age_band", "band", 0.55),
        (gender_model, "gender", "gender", 0.72),
        (comment_appraise_model, "comment_rating", "appraise", 0.72),
    ],
)
def test_held_out_accuracy_meets_threshold_and_is_reported(
    spark, large_sample, tmp_path, job, model, label, least_accuracy
):
    test_rows = job(spark, large_sample, str(tmp_path)).where("fold = 'test'").collect()
    accuracy = np.mean(
        [row[f"stated_{label}"] == row[f"predicted_{label}"] for row in test_rows]
    )
    assert len(test_rows) >= 200
    assert accuracy >= least_accuracy
    report = spark.read.parquet(f"{tmp_path}/models/{model}/accuracy").first()
    assert (report.test_count, report.accuracy) == (
        len(test_rows),
        pytest.approx(accuracy),
    )


@pytest.mark.parametrize(
    ("job", "label", "least_accuracy"),
    [(age_band_model, "band", 0.55), (gender_model, "gender", 0.72)],
)
def test_accuracy_meets_threshold_on_small_training_set(
    spark, sample, job, label, least_accuracy
):
    test_rows = job(spark, sample).where("fold = 'test'").collect()
    assert (
        np.mean(
            [row[f"stated_{label}"] == row[f"predicted_{label}"] for row in test_rows]
        )
        >= least_accuracy
    )


@pytest.mark.parametrize(
    ("job", "label"), [(age_band_model, "band"), (gender_model, "gender")]
)
def test_all_active_users_are_scored_without_label_leakage(
    spark, odd_inputs, odd_source, tmp_path, job, label
):
    scores_df = job(spark, odd_source)
    active_users = Counter(
        (row["user_id"], row[f"stated_{label}"])
        for row in fetch_sql_rows(LABELLED_ACTIVE_USERS, odd_source)
    )
    assert count_rows(scores_df, "user_id", f"stated_{label}") == active_users
    for user_id, fold, stated, predicted, probability in scores_df.collect():
        assert fold == (
            "unlabelled" if stated is None else "train" if user_id % 5 else "test"
        )
        assert predicted is not None
        assert 0 <= probability <= 1

    relabelled_profiles = [
        row if row[0] % 5 else (row[0], 1950, "F", *row[3:])
        for row in odd_inputs["ods_user_profile"]
    ]
    rescored_df = job(
        spark,
        write_inputs(
            tmp_path, **{**odd_inputs, "ods_user_profile": relabelled_profiles}
        ),
    )
    assert count_rows(rescored_df, "user_id", f"predicted_{label}") == count_rows(
        scores_df, "user_id", f"predicted_{label}"
    )


def test_comment_model_handles_empty_and_minimal_training_data(spark, shop):
    def send_and_predict(*comments):
        rows = [
            {"id": comment_id, "appraise": code, "comment_txt": text}
            for comment_id, code, text in comments
        ]
        shop.send("topic_db", *(change("comment_info", "c", 0, row) for row in rows))
        return {
            row.id: row.predicted_appraise
            for row in comment_appraise_model(spark, shop.source).collect()
        }

    # These comments are synthetic. Comment 5 is in the held-out set, and comment 2 is blank.
    assert send_and_predict(
        (5, "1201", "太差"), (1, "1204", "…"), (2, "1203", " ")
    ) == {"5": None, "1": None}
    assert send_and_predict((3, "1201", "很好")) == {
        "5": "1201",
        "1": "1201",
        "3": "1201",
    }
    assert (
        send_and_predict((4, "1203", "太差")).items()
        >= {"3": "1201", "4": "1203", "5": "1203"}.items()
    )


def check_segment_distances(segments_df, source):
    """Validate each user's row against their category shares. Return the within-cluster and total sums of squares."""
    counts = (
        run_sql(CATEGORY_EVENTS_SQL, source)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 5]
    shares = counts.div(counts.sum(axis=1), axis=0)
    users = segments_df.toPandas().set_index("user_id").sort_index()
    assert list(users.event_count.items()) == list(counts.sum(axis=1).items())

    centroids = shares.groupby(users.segment).mean()
    sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(users)), centroids.index.get_indexer(users.segment)
    ]
    np.testing.assert_allclose(users.squared_distance, assigned_sq_distances, atol=1e-9)
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.95
    return assigned_sq_distances.sum(), ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_segments_are_compact_and_reproducible(spark, sample, tmp_path):
    segments_df = user_segments(spark, sample, str(tmp_path))
    within_cluster_ss, total_ss = check_segment_distances(segments_df, sample)
    assert within_cluster_ss <= 0.65 * total_ss

    stored_sizes_df = (
        spark.read.parquet(f"{tmp_path}/ads_segment_centre")
        .select("segment", "segment_size")
        .distinct()
    )
    assert count_rows(stored_sizes_df) == count_rows(
        segments_df.groupBy("segment").count()
    )
    assert stored_sizes_df.count() == 6
    assert count_rows(user_segments(spark, sample), "user_id", "segment") == count_rows(
        segments_df, "user_id", "segment"
    )


def test_segments_are_consistent_on_edge_cases(spark, odd_source):
    within_cluster_ss, total_ss = check_segment_distances(
        user_segments(spark, odd_source), odd_source
    )
    assert within_cluster_ss < total_ss


@pytest.mark.parametrize(
    "categories",
    [
        ["c1"],
        ["c1", "c2", "c3"],
        ["c1", "c2", "c3"] * 40,
        ["c94", "c155", "c1", "c2", "c3", "c4"] * 20,
    ],
    ids=["one user", "three users", "three vectors", "six vectors"],
)
def test_single_category_users_form_one_segment_per_category(spark, shop, categories):
    shop.add(
        ods_user_behavior_log=[
            (user_id, datetime(2025, 3, day), "view", None, category, *[None] * 4)
            for user_id, category in enumerate(categories)
            for day in range(1, 6)
        ]
    )
    users = user_segments(spark, shop.source).collect()
    assert len(users) == len(categories) and all(
        user.squared_distance == pytest.approx(0) for user in users
    )
    assert {user.segment for user in users} == set(range(len(set(categories))))
