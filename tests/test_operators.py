"""Test DataFrame operators against brute-force results, using random data skewed towards one hot key."""

import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import find_connected_components, get_physical_plan, count_rows
from tillhouse.functions.clock import MINUTE_MS
from tillhouse.operators import heavy_hitters
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.holds import with_hold_start
from tillhouse.operators.joins import (
    as_of_join,
    interval_join,
    join_lookup,
    null_safe_semi_join,
)
from tillhouse.operators.ordered import (
    running_last,
    running_max,
    running_sum,
    sliced_by_time,
    sliced_evenly,
    with_previous,
    with_running_aggregates,
)
from tillhouse.operators.quantiles import upper_median
from tillhouse.operators.word_search import with_word_spans

TIMELINE_SCHEMA = "key STRING, time BIGINT, value BIGINT"


def generate_timeline(seed, count=300):
    """Generate (key, time, value) rows sorted by time. Times are distinct and fall on or next to slice boundaries."""
    rng = random.Random(seed)
    times = rng.sample(
        [
            step * MINUTE_MS // 4 + offset
            for step in range(-8, 150)
            for offset in (-1, 0, 1)
        ],
        count,
    )
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(keys), time, rng.choice([None, rng.randint(-9, 99)]))
        for time in sorted(times)
    ]


@pytest.mark.parametrize("slicing", [sliced_by_time, sliced_evenly])
def test_lag_and_running_aggregates_cross_slice_boundaries(spark, slicing):
    rows = generate_timeline(1)
    expected_previous, expected_running = [], []
    for index, row in enumerate(rows):
        preceding = [value for key, _, value in rows[:index] if key == row[0]]
        non_null = [value for value in preceding if value is not None]
        expected_previous.append((*row, preceding[-1] if preceding else None))
        expected_running.append(
            (
                *row,
                sum(non_null),
                max(non_null, default=None),
                non_null[-1] if non_null else None,
            )
        )

    sliced_df = slicing(spark.createDataFrame(rows, TIMELINE_SCHEMA), "time")
    aggregates = {
        "sum": running_sum("value"),
        "max": running_max("value"),
        "last": running_last("value"),
    }
    assert count_rows(with_previous(sliced_df, ["key"], ["time"], "value")) == Counter(
        expected_previous
    )
    assert count_rows(
        with_running_aggregates(sliced_df, ["key"], ["time"], aggregates)
    ) == Counter(expected_running)


def test_lag_and_running_aggregates_spread_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sliced_df = sliced_by_time(
        session.range(80_000).selectExpr("id % 1 AS key", "id * 100 AS time"), "time"
    )
    for result_df in (
        with_previous(sliced_df, ["key"], ["time"], "time"),
        with_running_aggregates(
            sliced_df, ["key"], ["time"], {"previous": running_max("time")}
        ),
    ):
        rows_per_task = (
            result_df.select("previous", F.spark_partition_id().alias("task"))
            .toPandas()
            .task.value_counts()
        )
        assert rows_per_task.max() < rows_per_task.sum() / 4


def test_as_of_join_matches_latest_version_at_or_before_fact_time(spark):
    facts = generate_timeline(2)
    versions = generate_timeline(3, 60)

    def get_latest_version_time(key, time):
        times = [
            ts
            for version_key, ts, _ in versions
            if key is not None and version_key == key and ts <= time
        ]
        return max(times, default=None)

    input_dfs = (
        spark.createDataFrame(rows, TIMELINE_SCHEMA) for rows in (facts, versions)
    )
    joined_df = as_of_join(*input_dfs, ["key"], "time", "time", "version")
    assert count_rows(joined_df, "key", "time", "version.time") == Counter(
        (key, time, get_latest_version_time(key, time)) for key, time, _ in facts
    )


@pytest.mark.parametrize(
    ("before", "after"), [(MINUTE_MS, MINUTE_MS), (0, 0), (45_000, -15_000)]
)
def test_interval_join_returns_each_pair_within_bounds_once(spark, before, after):
    left_rows = generate_timeline(4)
    right_rows = generate_timeline(5)
    left_df = spark.createDataFrame(left_rows, TIMELINE_SCHEMA).selectExpr(
        "key", "time AS left_ms"
    )
    right_df = spark.createDataFrame(right_rows, TIMELINE_SCHEMA).selectExpr(
        "key", "time AS right_ms"
    )
    assert count_rows(
        interval_join(left_df, right_df, ["key"], "left_ms", "right_ms", before, after)
    ) == Counter(
        (key, left_ms, right_ms)
        for key, left_ms, _ in left_rows
        for right_key, right_ms, _ in right_rows
        if key is not None
        and key == right_key
        and -before <= right_ms - left_ms <= after
    )


def test_null_safe_semi_join_matches_null_keys(spark):
    rows = generate_timeline(6)
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "key STRING")
    matched_df = null_safe_semi_join(
        spark.createDataFrame(rows, TIMELINE_SCHEMA), keys_df
    )
    assert count_rows(matched_df) == Counter(
        row for row in rows if row[0] in ("a", None)
    )


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(spark):
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    facts_df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = (
        session.range(90_000).selectExpr("id % 90000 AS key").groupBy("key").count()
    )
    joined_df = join_lookup(facts_df, lookup_df, ["key"], "left")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_hold_window_is_not_extended_by_later_rows(spark):
    rows = [row for row in generate_timeline(7) if row[0] is not None] * 2
    hold_ms, start_by_key, expected = 30_000, {}, []
    for key, time, value in sorted(rows, key=lambda row: row[1]):
        if key not in start_by_key or time >= start_by_key[key] + hold_ms:
            start_by_key[key] = time
        expected.append((key, time, value, start_by_key[key]))
    result_df = with_hold_start(
        spark.createDataFrame(rows, TIMELINE_SCHEMA), "key", "time", hold_ms, "start"
    )
    assert count_rows(result_df) == Counter(expected)


def test_connected_components_handle_long_chains_and_stars(spark):
    rng = random.Random(8)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1_000, leaf) for leaf in range(900, 1_100)),
        *((rng.randint(2_000, 2_300), rng.randint(2_000, 2_300)) for _ in range(150)),
    ]
    expected = [
        (node, min(nodes))
        for nodes in find_connected_components(edges)
        for node in nodes
        if node != min(nodes)
    ]
    assert count_rows(
        find_component_roots(spark.createDataFrame(edges, "one INT, other INT"))
    ) == Counter(expected)


@pytest.mark.parametrize(
    "values", [[5], [1, 2], [3, 3, 3, 9, None], [*range(-400, 401), *[7] * 500]]
)
def test_upper_median_is_exact(spark, values):
    prices_df = spark.createDataFrame([(value,) for value in values], "price INT")
    assert upper_median(prices_df, "price") == statistics.median_high(
        value for value in values if value is not None
    )


def test_merged_heavy_hitter_summaries_respect_capacity_and_error_bound(spark):
    rng, capacity = random.Random(9), 20
    batches = [
        [str(int(rng.paretovariate(0.4))) for _ in range(1_000)] for _ in range(3)
    ]
    summary_df = None
    for batch in batches:
        summary_df = heavy_hitters.summarise(
            spark.createDataFrame(batch, "string"), capacity, summary_df
        )

    estimates = dict(summary_df.collect())
    exact = Counter(item for batch in batches for item in batch)
    assert estimates.pop(None) == exact.total()
    assert len(estimates) <= capacity < len(exact)
    assert all(
        0 <= count - estimates.get(item, 0) <= exact.total() / (capacity + 1)
        for item, count in exact.items()
    )


@pytest.mark.parametrize("block_chars", [100, 4], ids=["one block", "several blocks"])
def test_word_search_finds_every_occurrence(spark, block_chars):
    rng = random.Random(10)
    words = ["a", "aa", "aba", ".*", "茶😀", "b a", "\n"]
    texts = [
        None,
        "",
        "a" * 3_000,
        *(
            "".join(rng.choices("aab .*茶😀\n", k=rng.randint(1, 40)))
            for _ in range(60)
        ),
    ]

    def get_expected_spans(text):
        offsets = range(len(text))
        return str(
            sorted(
                (i, i + len(word))
                for word in words
                for i in offsets
                if text.startswith(word, i)
            )
        )

    result_df = with_word_spans(
        spark.createDataFrame([(text,) for text in texts], "text STRING"),
        F.col("text"),
        spark.createDataFrame([(word,) for word in words], "word STRING"),
        lambda text, spans: str(sorted(spans)),
        pa.string(),
        "spans",
        block_chars,
    )
    assert count_rows(result_df) == Counter(
        (text, None if text is None else get_expected_spans(text)) for text in texts
    )
