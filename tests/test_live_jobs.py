"""Watermarked jobs accept late rows only within their allowed lateness, including across restarts."""

import itertools
from collections import Counter

import pytest

from tests.comparing import JOBS, SQL_STATEMENTS, assert_same_rows, count_rows, run_sql
from tests.inputs import DAY, HOUR, MINUTE, SECOND, change, event, search, write_inputs
from tillhouse.plans.live.daily_firsts import (
    live_cart_user_window,
    live_home_detail_window,
)
from tillhouse.plans.live.feeds import (
    live_comment_order_fact,
    live_keyword_window,
    live_sku_order_window,
)

pytestmark = pytest.mark.side_by_side


def test_window_is_emitted_once_and_drops_late_rows(spark, shop):
    def send_search_and_run(text, arrival):
        shop.send("topic_log", search(text), arrival=arrival)
        return count_rows(
            live_keyword_window(spark, shop.source, shop.output),
            "stt",
            "keyword",
            "keyword_count",
        )

    assert not send_search_and_run("cup", 13 * SECOND - 1)
    assert not send_search_and_run("tea tea", 9 * SECOND)
    closed_window = Counter([("2025-03-01 00:00:00", "tea", 2)])
    assert send_search_and_run("cup", 13 * SECOND) == closed_window
    assert send_search_and_run("tea", 9 * SECOND) == closed_window
    assert count_rows(
        spark.read.json(f"{shop.output}/live_keyword_window_late"), "dropped"
    ) == Counter([(1,)])


def test_keyword_tokenization_supports_large_dictionary(spark, shop):
    chars = [chr(0x4E00 + i) for i in range(27)]
    long_word = "茶" * 101
    words = [long_word, *map("".join, itertools.product(chars, repeat=4))]
    shop.add(word_files=[("large.dic", "\n".join(words))])
    shop.send("topic_log", search(long_word + words[1] + words[-1]))
    shop.send("topic_log", search("cup"), arrival=MINUTE)
    windows_df = live_keyword_window(spark, shop.source, shop.output)
    assert len(words) > 500_000 and count_rows(windows_df, "keyword") == Counter(
        [(long_word,), (words[1],), (words[-1],)]
    )


def test_resent_order_line_replaces_previous_version_in_open_window(spark, shop):
    for line_id, ts, amount in [
        (1, SECOND, 10),
        (1, 2 * SECOND, 7),
        (2, 3 * SECOND, 1),
        (3, MINUTE, 99),
    ]:
        order_line = {"id": line_id, "sku_id": 4, "split_total_amount": amount}
        shop.send("topic_db", change("order_detail", "c", ts, order_line))
        windows_df = live_sku_order_window(spark, shop.source, shop.output)
    assert count_rows(windows_df, "stt", "sku_id", "order_amount") == Counter(
        [("2025-03-01 00:00:00", "4", 8)]
    )


def test_resent_order_line_is_deduplicated_across_window_boundary(spark, shop):
    for line_id, ts in [
        (1, 9 * SECOND),
        (1, 11 * SECOND),
        (2, 400 * DAY),
        (3, 20 * SECOND),
        (4, MINUTE),
    ]:
        shop.send(
            "topic_db",
            change(
                "order_detail",
                "c",
                ts,
                {"id": line_id, "split_total_amount": 10 * line_id},
            ),
        )
        windows_df = live_sku_order_window(spark, shop.source, shop.output)
    assert count_rows(windows_df, "stt", "order_amount") == Counter(
        [("2025-03-01 00:00:10", 10), ("2025-03-01 00:00:20", 30)]
    )
    assert count_rows(
        spark.read.parquet(f"{shop.output}/live_sku_order_window_ahead"), "msg_seq"
    ) == Counter([(3,)])


def test_stream_join_evicts_expired_state(spark, shop):
    def send_and_get_joined_ids(*payloads):
        shop.send("topic_db", *payloads, arrival=HOUR)
        return sorted(
            row.order_id
            for row in live_comment_order_fact(
                spark, shop.source, shop.output
            ).collect()
        )

    def make_comment(order_id, offset_ms):
        return change(
            "comment_info", "c", offset_ms, {"id": order_id, "order_id": order_id}
        )

    assert send_and_get_joined_ids(change("order_info", "c", 0, {"id": 1})) == []
    assert send_and_get_joined_ids(
        make_comment(1, MINUTE),
        make_comment(2, HOUR),
        change("order_info", "c", HOUR, {"id": 2}),
    ) == [1, 2]
    state_reader = spark.read.format("statestore").option("joinSide", "right")
    order_state_df = state_reader.load(
        f"{shop.output}/jobs/live_comment_order/checkpoint"
    )
    assert count_rows(order_state_df, "value.order_key") == Counter([("2",)])


def test_visitors_are_deduplicated_per_day_and_old_state_is_evicted(spark, shop):
    def send_visits_and_run(*visits):
        shop.send(
            "topic_log",
            *(event(mid, ts, page_id="home") for mid, ts in visits),
            arrival=2 * DAY,
        )
        return dict(
            live_home_detail_window(spark, shop.source, shop.output)
            .select("stt", "home_uv_ct")
            .collect()
        )

    send_visits_and_run(("a", HOUR), ("a", 9 * HOUR))
    first_day = {"2025-03-01 00:00:00": 1, "2025-03-01 01:00:00": 1}
    assert send_visits_and_run(("a", 0), ("b", 0)) == first_day
    both_days = {**first_day, "2025-03-02 00:01:00": 1}
    assert send_visits_and_run(("a", DAY + MINUTE)) == both_days
    assert send_visits_and_run(("c", DAY - 1)) == both_days
    assert (
        spark.read.format("statestore")
        .load(f"{shop.output}/jobs/live_home_detail_window/checkpoint")
        .count()
        == 1
    )


def test_future_event_is_quarantined_without_advancing_watermark(spark, shop):
    future_event = event("wrong clock", 400 * DAY, page_id="home")
    for payloads in (
        [future_event],
        [event("a", 0, page_id="home")],
        [event("b", 0, page_id="home")],
    ):
        shop.send("topic_log", *payloads)
        windows_df = live_home_detail_window(spark, shop.source, shop.output)
    assert count_rows(windows_df, "stt", "home_uv_ct") == Counter(
        [("2025-03-01 00:00:00", 2)]
    )
    assert count_rows(
        spark.read.parquet(f"{shop.output}/live_home_detail_window_ahead"), "payload"
    ) == Counter([(future_event,)])


def test_old_cart_user_state_is_evicted_and_late_rows_are_reported(spark, shop):
    for user_id, ts in [(1, 0), (1, DAY + MINUTE), (2, HOUR)]:
        shop.send(
            "topic_db",
            change("cart_info", "c", ts, {"id": ts, "user_id": user_id}),
            arrival=2 * DAY,
        )
        windows_df = live_cart_user_window(spark, shop.source, shop.output)
    assert count_rows(windows_df, "cur_date", "cart_add_uu_ct") == Counter(
        [("2025-03-01", 1), ("2025-03-02", 1)]
    )
    assert (
        spark.read.format("statestore")
        .load(f"{shop.output}/jobs/live_cart_user_window/checkpoint")
        .count()
        == 1
    )
    assert count_rows(
        spark.read.json(f"{shop.output}/live_cart_user_window_late"), "dropped"
    ) == Counter([(1,)])


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if name.startswith("live_") and "keyword" not in name],
)
def test_job_matches_sql_on_edge_cases_without_future_events(
    spark, odd_inputs, tmp_path_factory, name
):
    delayed_topics = {
        topic: [
            (seq, arrival + 10**13, *rest) for seq, arrival, *rest in odd_inputs[topic]
        ]
        for topic in ("topic_log", "topic_db")
    }
    source = write_inputs(tmp_path_factory.mktemp(name), **odd_inputs | delayed_topics)
    assert_same_rows(JOBS[name](spark, source), run_sql(SQL_STATEMENTS[name], source))
