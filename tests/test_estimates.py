"""The approximate jobs stay within their error bounds of the exact values."""

from collections import Counter, defaultdict

import pytest

from tests.comparing import fetch_sql_rows
from tests.inputs import search
from tillhouse.plans.profile.preferences import approx_price_sensitivity
from tillhouse.plans.profile.sql import PRICED_CATEGORY_ITEMS
from tillhouse.plans.search.keywords import approx_hot_keywords
from tillhouse.plans.search.sql import EXACT_KEYWORD_COUNTS
from tillhouse.plans.traffic.reports import (
    approx_channel_visitors,
    approx_dwell_quantiles,
)
from tillhouse.plans.traffic.sql import EXACT_CHANNEL_VISITORS, SORTED_DWELL_TIMES
from tillhouse.streaming.tables import open_table


@pytest.fixture(params=["odd_source", "large_sample"])
def source(request):
    return request.getfixturevalue(request.param)


def group_values(rows, keys, column):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row[column])
    return dict(groups)


def assert_quantile(estimate, values, quantile, tolerance):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + tolerance) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - tolerance) * len(values) - 1
    )


def assert_hot_keywords(result_df, exact_counts):
    total = exact_counts.total()
    rows = result_df.collect()
    assert {row.keyword for row in rows} >= {
        keyword for keyword, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in rows:
        assert row.total_count == total
        assert exact_counts[row.keyword] >= 0.004 * total
        assert abs(row.estimated_count - exact_counts[row.keyword]) <= 0.001 * total


def test_visitor_counts_are_within_five_percent(spark, source):
    exact_rows = {
        (row["cur_date"], row["ch"]): row
        for row in fetch_sql_rows(EXACT_CHANNEL_VISITORS, source)
    }
    rows = approx_channel_visitors(spark, source).collect()
    assert Counter((row.cur_date, row.ch) for row in rows) == Counter(exact_rows.keys())
    for row in rows:
        exact = exact_rows[row.cur_date, row.ch]
        assert row.pv_ct == exact["pv_ct"]
        for metric in ("uv_1d", "uv_7d"):
            assert abs(row[metric] - exact[metric]) <= max(2, 0.05 * exact[metric])


def test_dwell_quantile_rank_error_is_within_half_a_percent(spark, source):
    dwell_times = {
        (row["cur_date"], row["page_id"]): row["dwell_times"]
        for row in fetch_sql_rows(SORTED_DWELL_TIMES, source)
    }
    rows = approx_dwell_quantiles(spark, source).collect()
    assert Counter((row.cur_date, row.page_id) for row in rows) == Counter(
        dwell_times.keys()
    )
    for row in rows:
        values = dwell_times[row.cur_date, row.page_id]
        assert row.view_count == len(values)
        assert row.p50_ms <= row.p90_ms <= row.p99_ms
        for percentile in (50, 90, 99):
            assert_quantile(row[f"p{percentile}_ms"], values, percentile / 100, 0.005)


def test_price_sensitivity_is_exact_given_median_within_one_percent_rank_error(
    spark, source
):
    items = fetch_sql_rows(PRICED_CATEGORY_ITEMS, source)
    category_prices = group_values(items, ["category_id"], "price")
    user_prices = group_values(items, ["user_id", "category_id"], "price")
    rows = approx_price_sensitivity(spark, source).collect()
    assert Counter((row.user_id, row.category_id) for row in rows) == Counter(
        user_prices.keys()
    )

    medians = {(row.category_id, row.median_price) for row in rows}
    assert len(medians) == len(category_prices)
    for category, median in medians:
        assert_quantile(median, category_prices[(category,)], 0.5, 0.01)
    for row in rows:
        prices = user_prices[row.user_id, row.category_id]
        cheap_count = sum(price < row.median_price for price in prices)
        assert (row.item_count, row.cheap_count, row.sensitivity) == (
            len(prices),
            cheap_count,
            cheap_count / len(prices),
        )


def test_all_hot_keywords_are_detected(spark, source):
    exact_counts = Counter(
        {
            row["keyword"]: row["keyword_count"]
            for row in fetch_sql_rows(EXACT_KEYWORD_COUNTS, source)
        }
    )
    assert_hot_keywords(approx_hot_keywords(spark, source), exact_counts)


def test_keyword_summary_size_stays_bounded_across_runs(spark, shop):
    exact_counts = Counter()
    for run in range(3):
        words = (
            [f"rare{run}x{i}" for i in range(3_000)] + ["tea"] * 20 + [f"fad{run}"] * 30
        )
        exact_counts.update(words)
        shop.send("topic_log", search(" ".join(words)))
        assert_hot_keywords(
            approx_hot_keywords(spark, shop.source, shop.output), exact_counts
        )
    assert open_table(spark, f"{shop.output}/ads_hot_keywords").read().count() <= 2_001
