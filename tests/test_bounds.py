"""Test the jobs' boundary conditions and persisted state against hand-written expected results. All rows are synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.comparing import JOBS, count_rows
from tests.inputs import DAY, HOUR, MINUTE, SECOND, change, event
from tillhouse.streaming.tables import open_table

pytestmark = pytest.mark.side_by_side


def make_payment_change(offset_ms: int, **fields: object) -> str:
    return change(
        "payment_info",
        "u",
        offset_ms,
        {"payment_status": "1602", **fields},
        {"payment_status": "1601"},
    )


def test_payment_interval_join_bounds_are_inclusive(spark, shop):
    order_lines = [
        change("order_detail", "c", offset_s * SECOND, {"id": offset_s, "order_id": 1})
        for offset_s in (-61, -60, 2, 3)
    ]
    shop.send("topic_db", make_payment_change(0, order_id=1), *order_lines)
    joined_df = shop.runner(spark)(
        "payment_order_interval_join", before_ms=MINUTE, after_ms=2 * SECOND
    )
    assert count_rows(joined_df, "order_detail_id") == Counter([("-60",), ("2",)])


def test_funnel_counts_only_in_order_stages_within_same_day(spark, shop):
    stage_times = {
        "at once": [0] * 5,
        "pays tomorrow": [0, 1, 2, 3, DAY],
        "orders first": [1, 2, 3, 0, 4],
    }
    for user, (
        home_ms,
        detail_ms,
        cart_ms,
        order_ms,
        payment_ms,
    ) in stage_times.items():
        shop.send("topic_log", event("m", home_ms, uid=user, page_id="home"))
        shop.send("topic_log", event("m", detail_ms, uid=user, page_id="good_detail"))
        shop.send(
            "topic_db",
            change("cart_info", "c", cart_ms, {"id": 1, "user_id": user}),
            make_payment_change(payment_ms, user_id=user),
        )
        shop.send(
            "topic_db", change("order_info", "c", order_ms, {"id": 1, "user_id": user})
        )
    assert count_rows(JOBS["conversion_funnel_daily"](spark, shop.source)) == Counter(
        [("2025-03-01", 3, 3, 3, 2, 1)]
    )


def test_order_is_attributed_to_view_within_one_day_lookback(spark, shop):
    for user, view_ms in [
        ("edge", -DAY),
        ("too early", -DAY - 1),
        ("same moment", 0),
        ("after", 1),
    ]:
        shop.send("topic_log", event(user, view_ms, uid=user))
        shop.send(
            "topic_db", change("order_info", "c", 0, {"id": user, "user_id": user})
        )
    attributions = dict(
        JOBS["order_channel_attribution"](spark, shop.source)
        .select("order_id", "mid")
        .collect()
    )
    assert attributions == {
        "edge": "edge",
        "too early": None,
        "same moment": "same moment",
        "after": None,
    }


def test_order_reconciliation_reports_each_discrepancy_type(spark, shop):
    orders = {"agrees": "0.30", "mismatch": "0.31", "no_lines": 1, "bad_amount": 1}
    order_lines = [
        ("agrees", 0.1),
        ("agrees", 0.2),
        ("mismatch", 0.3),
        ("bad_amount", "one"),
        ("no_order", 2),
    ]
    shop.send(
        "topic_db",
        *(
            change("order_info", "c", 0, {"id": order_id, "total_amount": amount})
            for order_id, amount in orders.items()
        ),
        *(
            change(
                "order_detail",
                "c",
                0,
                {"id": line_id, "order_id": order_id, "split_total_amount": amount},
            )
            for line_id, (order_id, amount) in enumerate(order_lines)
        ),
    )
    actual = count_rows(
        JOBS["order_amount_reconciliation"](spark, shop.source),
        "order_id",
        "problem",
        "line_amount",
    )
    expected_totals = {
        "mismatch": Decimal("0.3"),
        "no_lines": 0,
        "bad_amount": 0,
        "no_order": 2,
    }
    assert actual == Counter(
        (order_id, order_id, amount) for order_id, amount in expected_totals.items()
    )


def test_inactivity_gap_over_30_minutes_ends_session(spark, shop):
    shop.send(
        "topic_log",
        *(
            event("m", offset_ms, last_page_id="home")
            for offset_ms in (0, 30 * MINUTE, HOUR + 1)
        ),
    )
    assert count_rows(
        shop.runner(spark)("visit_sessions"), "first_seq", "page_count"
    ) == Counter([(1, 2), (3, 1)])


def test_incremental_lifecycle_run_writes_only_changed_orders(spark, shop):
    run = shop.runner(spark)
    shop.send(
        "topic_db",
        *(
            change("order_info", "c", 0, {"id": n, "order_status": "1001"})
            for n in (1, 2)
        ),
    )
    run("order_lifecycle")
    shop.send(
        "topic_db", change("order_info", "u", 5, {"id": 2, "order_status": "1002"})
    )
    assert count_rows(run("order_lifecycle"), "order_id", "order_status") == Counter(
        [("1", "1001"), ("2", "1002")]
    )
    table = open_table(spark, f"{shop.output}/dwd_trade_order_lifecycle")
    assert count_rows(table.written_by(1), "order_id") == Counter([("2",)])


@pytest.mark.parametrize(
    ("job", "state"),
    [
        ("log_redelivery_dedup", "log_deduplicated/recent_payloads"),
        ("order_detail_timed_dedup", "dwd_trade_order_detail_held/open_holds"),
    ],
)
def test_dedup_jobs_evict_expired_state(spark, shop, job, state):
    def run_and_count_state_rows(record_ids, arrival):
        shop.send(
            "topic_log",
            *(event("m", record_id) for record_id in record_ids),
            arrival=arrival,
        )
        order_lines = (
            change("order_detail", "c", 0, {"id": record_id, "order_id": 1})
            for record_id in record_ids
        )
        shop.send(
            "topic_db",
            change("order_info", "c", 0, {"id": 1}),
            *order_lines,
            arrival=arrival,
        )
        shop.runner(spark)(job)
        return open_table(spark, f"{shop.output}/jobs/{state}").read().count()

    assert run_and_count_state_rows(range(5), 0) == 5
    assert run_and_count_state_rows([5], 2 * DAY) == 1


def test_persisted_behavior_aggregates_and_fitted_weights_have_one_row_per_key(
    spark, shop
):
    events = [(1, "c1"), (1, "c1"), (1, "c1"), (1, "c2"), (2, "c2"), (2, "c2")]
    shop.add(
        ods_user_profile=[(1, 2003, *[None] * 4), (2, 1960, *[None] * 4)],
        ods_user_behavior_log=[
            (user, datetime(2025, 3, day), "view", None, category, *[None] * 4)
            for day, (user, category) in enumerate(events, 1)
        ],
    )
    for job in ("dws_user_behavior_agg", "category_weight_fit"):
        shop.runner(spark)(job)
    users_df = spark.read.parquet(f"{shop.output}/dws_user_behavior_agg")
    assert dict(users_df.select("user_id", "category_preference").collect()) == {
        1: {"c1": 0.75, "c2": 0.25},
        2: {"c2": 1},
    }
    assert dict(users_df.dtypes)["search_keyword_tags"] == "array<string>"
    weights_df = spark.read.parquet(f"{shop.output}/category_weight_fitted")
    assert count_rows(
        weights_df, "category_id", "age_18_24", "age_25_29", "age_50_plus"
    ) == Counter([("c1", 1.5, None, 0), ("c2", 0.5, None, 2)])
