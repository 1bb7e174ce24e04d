"""Test that the layered jobs join, scan and aggregate only the rows they need. All messages are synthetic."""

from collections import Counter
from decimal import Decimal
from unittest.mock import Mock

import pytest

from tests.comparing import (
    SQL_STATEMENTS,
    assert_same_rows,
    get_physical_plan,
    count_rows,
    run_sql,
)
from tests.inputs import DAY, HOUR, MIDNIGHT_MS, event, search
from tillhouse.plans.layers.products import aggregate_product_daily
from tillhouse.plans.trade.buyers import MoneyFacts
from tillhouse.plans.traffic.facts import (
    PAGES,
    LogSplitter,
    add_event_date,
    parse_log_for_split,
    get_valid_events,
)
from tillhouse.plans.traffic.new_visitors import NewVisitorRepair
from tillhouse.plans.traffic.windows import LoginSummary
from tillhouse.sources.events import get_login_events, get_search_events, get_page_views
from tillhouse.sources.tables import read_topic, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.tables import FactTable


def get_plan_leaves(plan) -> list:
    leaves = plan.collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


@pytest.mark.side_by_side
def test_new_visitor_repair_joins_and_caches_only_events_flagged_new(spark, shop):
    shop.send(
        "topic_log",
        event("a", 0, "1"),
        event("a", DAY, "1"),
        *(event("a", offset) for offset in range(1, 51)),
    )
    events_df = get_valid_events(
        parse_log_for_split(read_topic(spark, shop.source, "topic_log"))
    )
    with NewVisitorRepair(LogSplitter(Warehouse(spark, shop.output))).applied(
        1, events_df
    ) as repaired_df:
        assert count_rows(repaired_df, "is_new") == {("1",): 1, ("0",): 51}
        leaves = get_plan_leaves(repaired_df._jdf.queryExecution().optimizedPlan())
        assert [
            leaf.stats().rowCount().get()
            for leaf in leaves
            if leaf.nodeName() == "InMemoryRelation"
        ] == [2]


def test_new_visitor_repair_uses_skew_join_for_hot_device(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    columns = [
        "id AS msg_seq",
        "if(id < 100, string(id), 'hot') AS mid",
        "id AS ts",
        "'1' AS is_new",
    ]
    events_df = add_event_date(session.range(30_000).selectExpr(*columns))
    with NewVisitorRepair(LogSplitter(Warehouse(session, str(tmp_path)))).applied(
        1, events_df
    ) as repaired_df:
        assert len(repaired_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(repaired_df)


@pytest.mark.side_by_side
def test_new_visitor_repair_preserves_invalid_flags_and_duplicate_messages(spark, shop):
    flags = ["1", None, "", "yes", "0"]
    payloads = [
        *(event("a", i, flag) for i, flag in enumerate(flags)),
        event("a", DAY, "1"),
        event(None, 0),
        None,
    ]
    shop.add(
        topic_log=[
            (seq, MIDNIGHT_MS, None, payload) for seq, payload in enumerate(payloads)
        ]
        * 2
    )
    expected = [
        *(("page", seq, flag) for seq, flag in enumerate([*flags, "0"])),
        ("dirty", 6, None),
    ]
    assert count_rows(
        shop.runner(spark)("dwd_base_log"), "branch", "msg_seq", "is_new"
    ) == Counter(expected * 2)


@pytest.mark.side_by_side
def test_corrected_is_new_flag_is_reevaluated_when_earlier_first_event_arrives(
    spark, shop
):
    def send_and_get_flags(*payloads):
        shop.send("topic_log", *payloads)
        return [
            row.is_new
            for row in shop.runner(spark)("dwd_base_log").orderBy("msg_seq").collect()
        ]

    assert send_and_get_flags(
        event("a", 3 * HOUR, None), event("a", 4 * HOUR, "1")
    ) == [None, "0"]
    assert send_and_get_flags(event("a", 2 * HOUR, "1")) == [None, "1", "1"]
    assert send_and_get_flags(event("a", HOUR, "0")) == [None, "0", "0", "0"]


@pytest.mark.side_by_side
def test_page_fact_scans_skip_unrelated_page_views(spark, shop):
    other_views = [
        event("a", 0, uid="7", page_id=page, last_page_id="mine")
        for page in ("cart", "good_list", "trade")
    ]
    visit_events = [
        event("a", 0, uid="7", page_id="home"),
        search("tea"),
        *other_views * 6,
    ]
    shop.send("topic_log", *visit_events * 300)
    splitter = LogSplitter(Warehouse(spark, shop.output))
    splitter.run(stream_topic(spark, shop.source, "topic_log"))
    pages_df = splitter.facts[PAGES].written_by(1)
    for filtered_df in (
        get_page_views(pages_df, "home", "good_detail"),
        get_search_events(pages_df),
        get_login_events(pages_df),
    ):
        assert len(filtered_df.collect()) == 300
        (scan,) = get_plan_leaves(filtered_df._jdf.queryExecution().executedPlan())
        assert scan.metrics().apply("numOutputRows").value() < 2 * 300


@pytest.mark.side_by_side
def test_summaries_count_duplicate_views_with_null_or_empty_page_ids(spark, shop):
    page_pairs = [
        (page, last)
        for page in (None, "", "home")
        for last in (None, "", "login", "home")
    ]
    views = [
        event(str(i), i, uid=str(i), page_id=page, last_page_id=last)
        for i, (page, last) in enumerate(page_pairs)
    ]
    shop.send("topic_log", *views * 2, event("a", 0, uid=""), event("a", 0))
    shop.add(topic_db=[], word_files=[])
    result_df = shop.runner(spark)("warehouse_summaries_from_facts")
    assert_same_rows(
        result_df,
        run_sql(SQL_STATEMENTS["warehouse_summaries_from_facts"], shop.source),
    )
    measures = dict(result_df.select("measure", "measure_value").collect())
    assert measures.items() >= {"pv_ct": 26, "home_uv_ct": 4, "uu_ct": 9}.items()


def test_batch_is_aggregated_once_and_writes_only_changed_windows(
    spark, tmp_path, monkeypatch
):
    job = LoginSummary(Warehouse(spark, str(tmp_path)))
    publish_spy = Mock(wraps=job._sums._publish)
    monkeypatch.setattr(job._sums, "_publish", publish_spy)
    signed_rows = [
        (1, 0, None, 1),
        (1, 0, None, 1),
        (1, HOUR, 1, 1),
        (-1, HOUR, 1, 1),
        (1, None, None, None),
    ]
    job.add(
        1,
        spark.createDataFrame(
            signed_rows, "sign INT, ts BIGINT, back_ct INT, uu_ct INT"
        ),
    )
    assert count_rows(job._sums.read()) == Counter([(0, 0, 2, 2), (None, 0, 0, 1)])
    _, sums_df = publish_spy.call_args.args
    assert (
        sums_df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [")
        == 1
    )


@pytest.mark.side_by_side
def test_product_daily_handles_duplicate_and_null_ids_without_expand(spark, tmp_path):
    def make_trade_df(extra_schema, *rows):
        full_rows = [
            (row_id, "1", MIDNIGHT_MS, *row) for row_id, row in enumerate(rows)
        ]
        return spark.createDataFrame(
            full_rows, f"id INT, sku_id STRING, ts_ms BIGINT, {extra_schema}"
        )

    facts = MoneyFacts(
        *(FactTable(spark, str(tmp_path / name), ["id"]) for name in MoneyFacts._fields)
    )
    order_lines = [
        ("a", 1, Decimal("0.10")),
        ("a", 2, Decimal("0.20")),
        ("b", None, None),
        (None, 4, Decimal(1)),
    ]
    facts.ordered.upsert(
        1,
        make_trade_df(
            "order_id STRING, sku_num INT, split_total_amount DECIMAL(16,2)",
            *order_lines,
        ),
    )
    facts.paid.upsert(1, make_trade_df("split_payment_amount DECIMAL(16,2)", (None,)))
    facts.refunded.upsert(1, make_trade_df("refund_amount DECIMAL(16,2)"))
    views = [
        ("1", "a"),
        ("1", "a"),
        ("1", "b"),
        ("1", None),
        ("2", "a"),
        ("", "a"),
        (None, "a"),
    ]
    pages_df = spark.createDataFrame(
        [("2025-03-01", "good_detail", "sku_id", *view) for view in views],
        "cur_date STRING, page_id STRING, item_type STRING, item STRING, mid STRING",
    )
    daily_df = aggregate_product_daily(
        pages_df, pages_df, make_trade_df("sku_num INT", (2,), (2,), (None,)), facts
    )
    expected = [
        ("1", 4, 3, 2, 4, 2, 7, Decimal("1.30"), 0, 0),
        ("2", 1, 1, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert count_rows(daily_df) == Counter(("2025-03-01", *row) for row in expected)
    assert "Expand" not in get_physical_plan(daily_df)
