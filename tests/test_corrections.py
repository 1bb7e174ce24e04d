"""Stored tables match a full recompute after late-arriving rules and facts, reruns and unsafe table names.

All names and messages here are synthetic test data.
"""

import json
from collections import Counter
from decimal import Decimal

import pytest

from tests.comparing import JOBS, SQL_STATEMENTS, count_rows, fetch_sql_rows
from tests.inputs import DAY, HOUR, MINUTE, SECOND, change, event, search, write_inputs
from tillhouse.session import ScratchSpace
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.streaming.tables import open_table


@pytest.mark.side_by_side
def test_late_rule_applies_retroactively_to_dimension_changes(spark, shop):
    run_job = shop.runner(spark)

    def load_cells_after_rule_change(op, offset_ms, columns):
        rule = {
            "source_table": "user_info",
            "sink_table": "dim_user",
            "sink_row_key": "id",
            "sink_columns": columns,
        }
        shop.send("config_changes", change("table_process_dim", op, offset_ms, rule))
        return set(count_rows(run_job("dim_load"), "row_key", "qualifier"))

    shop.send(
        "topic_db",
        *(
            change("user_info", "c", ts, {"id": ts, "name": "Kim", "level": 1})
            for ts in (2, 4, 6)
        ),
    )
    assert run_job("dim_load").isEmpty()
    assert load_cells_after_rule_change("c", 1, "name") == {
        ("2", "name"),
        ("4", "name"),
        ("6", "name"),
    }
    assert load_cells_after_rule_change("u", 3, "level") == {
        ("4", "level"),
        ("6", "level"),
    }
    assert load_cells_after_rule_change("d", 5, "level") == set()


@pytest.mark.side_by_side
def test_late_rule_reroutes_earlier_messages_and_retracts_stale_output(spark, shop):
    run_job = shop.runner(spark)

    def route_after_rule_change(op, offset_ms, sink):
        rule = {
            "source_table": "favor_info",
            "source_type": "insert",
            "sink_table": sink,
            "sink_columns": "id",
        }
        shop.send("config_changes", change("table_process_dwd", op, offset_ms, rule))
        return count_rows(
            run_job("dwd_base_db").filter("field_name = 'id'"),
            "field_text",
            "sink_table",
        )

    long_name = "t" * 300
    shop.send(
        "topic_db", *(change("favor_info", "c", ts, {"id": ts}) for ts in (2, 4, 6))
    )
    assert run_job("dwd_base_db").isEmpty()
    assert route_after_rule_change("c", 1, "old") == Counter(
        [("2", "old"), ("4", "old"), ("6", "old")]
    )
    assert route_after_rule_change("u", 4, long_name) == Counter(
        [("2", "old"), ("4", long_name), ("6", long_name)]
    )
    assert route_after_rule_change("d", 5, long_name) == Counter(
        [("2", "old"), ("4", long_name)]
    )


@pytest.mark.parametrize("job", ["ods_cdc_relay", "cdc_current_rows"])
@pytest.mark.side_by_side
def test_long_and_unsafe_table_names_are_preserved(spark, shop, job):
    run_job = shop.runner(spark)
    names = [
        "t" * 300,
        "t" * 301,
        "茶" * 90,
        "../up",
        "__HIVE_DEFAULT_PARTITION__",
        "plain",
    ]
    shop.send("topic_db", *(change(name, "c", 0, {"id": 1}) for name in names))
    assert count_rows(run_job(job), "source_table") == Counter(
        (name,) for name in names
    )


def test_source_database_is_configurable(spark, shop, caplog):
    run_job = shop.runner(spark)
    rule = {
        "source_table": "user_info",
        "sink_table": "dim_user",
        "sink_row_key": "id",
        "sink_columns": "name",
    }
    shop.send("config_changes", change("table_process_dim", "c", 0, rule))
    shop.send(
        "topic_db",
        change("user_info", "c", 1, {"id": 1, "name": "Kim"}).replace(
            '"shop"', '"outlet"'
        ),
    )
    assert run_job("cdc_current_rows", database="outlet").count() == 1
    diff_df = run_job("dim_source_database_diff", left_db="outlet", right_db="shop")
    assert count_rows(diff_df) == Counter(
        [("dim_user", "1", "name", "left_only", "Kim", None)]
    )
    assert "'shop' has no changes" in caplog.text and "'outlet' has" not in caplog.text
    assert run_job(
        "dim_source_database_diff", left_db="outlet", right_db="outlet"
    ).isEmpty()


@pytest.mark.side_by_side
def test_summaries_track_fact_tables_and_corrections_without_reading_topics(
    spark, shop, empty_source
):
    run_job = shop.runner(spark)

    def run_summary(job_name, *columns, **fact_paths):
        fact_paths = fact_paths or {"pages": f"{shop.output}/dwd_traffic/page"}
        return count_rows(
            JOBS[job_name](spark, empty_source, shop.output, **fact_paths),
            "cur_date",
            *columns,
        )

    shop.send("topic_log", event("a", DAY, "1", uid="7", page_id="home"))
    run_job("dwd_base_log")
    visitor_summary_args = (
        "dws_traffic_vc_ch_ar_is_new_window",
        "is_new",
        "uv_ct",
        "pv_ct",
    )
    assert run_summary(*visitor_summary_args) == Counter([("2025-03-02", "1", 1, 1)])

    shop.send("topic_log", event("a", 0, "1"), search("tea"))
    run_job("dwd_base_log")
    corrected_rows = [
        ("2025-03-01", "1", 1, 1),
        ("2025-03-01", "0", 1, 1),
        ("2025-03-02", "0", 1, 1),
    ]
    assert run_summary(*visitor_summary_args) == Counter(corrected_rows)
    assert run_summary("dws_traffic_home_detail_window", "home_uv_ct") == Counter(
        [("2025-03-02", 1)]
    )
    assert run_summary("dws_user_login_window", "uu_ct") == Counter([("2025-03-02", 1)])
    assert run_summary("dws_traffic_keyword_window", "keyword") == Counter(
        [("2025-03-01", "tea")]
    )

    shop.send("topic_db", change("cart_info", "c", 0, {"id": 1, "user_id": 7}))
    run_job("dwd_trade_cart_add")
    run_job("cart_lake_merge")
    cart_add_path = f"{shop.output}/dwd_trade_cart_add"
    assert run_summary(
        "dws_trade_cart_add_uu_window", additions=cart_add_path
    ) == Counter([("2025-03-01",)])
    assert (
        JOBS["cart_conversion"](
            spark, empty_source, lake=f"{shop.output}/dwd_trade_cart_lake"
        ).count()
        == 1
    )


@pytest.mark.side_by_side
def test_late_input_replaces_and_deletes_published_records(spark, shop):
    run_job = shop.runner(spark)
    shop.send("topic_db", change("order_info", "c", 0, {"id": 1, "province_id": 3}))
    for ts, amount in [(0, 5), (DAY, 7)]:
        shop.send(
            "topic_db",
            change(
                "order_detail",
                "c",
                ts,
                {"id": 1, "order_id": 1, "split_total_amount": amount},
            ),
        )
        assert count_rows(run_job("trade_summary_publish"), "order_amount") == Counter(
            [(amount,)] * 2
        )
    published_df = spark.read.json(
        f"{shop.output}/published/dws_trade_province_order_window"
    )
    assert sorted(published_df.columns) == sorted(
        run_job("dws_trade_province_order_window").columns
    )
    assert count_rows(published_df, "stt", "province_name", "order_count") == Counter(
        [("2025-03-02 00:00:00", "", 1)]
    )


@pytest.mark.side_by_side
def test_published_records_match_summary_rows(spark, odd_source):
    lines = JOBS["trade_summary_publish"](spark, odd_source).collect()
    for name in ("dws_trade_sku_order_window", "dws_trade_province_order_window"):
        records = [
            json.loads(line.record_json, parse_float=Decimal)
            for line in lines
            if line.summary_name == name
        ]
        expected = (
            row.items() for row in fetch_sql_rows(SQL_STATEMENTS[name], odd_source)
        )
        assert Counter(frozenset(record.items()) for record in records) == Counter(
            frozenset(field for field in row if field[1] is not None)
            for row in expected
        )
    assert all(
        line.field_names == ",".join(sorted(json.loads(line.record_json)))
        for line in lines
    )


@pytest.mark.side_by_side
def test_expiring_join_evicts_state_at_retention_boundary(spark, shop):
    run_job = shop.runner(spark)
    shop.send("topic_db", change("order_info", "c", 0, {"id": 1, "user_id": 7}))
    for line_id, arrival in [(1, SECOND - 1), (2, SECOND), (3, MINUTE)]:
        shop.send(
            "topic_db",
            change("order_detail", "c", 0, {"id": line_id, "order_id": 1}),
            arrival=arrival,
        )
    order_lines_df = run_job("order_detail_expiring_join", retention_ms=SECOND)
    expected = [("1", "joined", "7"), ("2", "expired", None), ("3", "expired", None)]
    assert count_rows(order_lines_df, "id", "outcome", "user_id") == Counter(expected)
    assert (
        open_table(spark, f"{shop.output}/jobs/dwd_trade_order_detail_expiring/waiting")
        .read()
        .count()
        == 1
    )
    assert (
        open_table(spark, f"{shop.output}/dwd_trade_order_detail_expiring_expired")
        .read()
        .first()
        .id
        == "2"
    )


@pytest.mark.side_by_side
def test_tags_are_deleted_when_user_profile_is_removed(spark, shop, tmp_path):
    for folder, users in [("both", (1, 2)), ("one", (1,))]:
        source = write_inputs(
            tmp_path / folder,
            ods_user_profile=[(user, 1990, *[None] * 4) for user in users],
        )
        tags_df = JOBS["ads_user_profile_tag"](spark, source, shop.output)
    assert count_rows(tags_df, "user_id") == Counter([(1,)])


@pytest.mark.side_by_side
def test_rebuild_clears_date_partition_without_input(spark, shop, tmp_path):
    run_job = shop.runner(spark)
    shop.send("topic_log", *(event("a", day * DAY + HOUR) for day in range(3)))
    run_job("warehouse_traffic_daily")
    rebuild_source = write_inputs(
        tmp_path / "later", topic_log=[(1, 0, None, event("a", 2 * DAY))]
    )
    report_df = JOBS["warehouse_traffic_daily"](
        spark, rebuild_source, shop.output, "2025-03-02"
    )
    assert count_rows(report_df, "cur_date") == Counter(
        [("2025-03-01",), ("2025-03-03",)]
    )
    assert spark.read.parquet(f"{shop.output}/dwd_traffic_page").count() == 2


@pytest.mark.side_by_side
def test_scratch_tables_are_deleted_on_exit(spark):
    with ScratchSpace(spark, "trial") as scratch:
        (file_path,) = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        assert HadoopFileSystem(spark, file_path).exists(file_path)
    assert not HadoopFileSystem(spark, file_path).exists(file_path)
