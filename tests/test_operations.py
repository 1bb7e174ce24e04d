"""Tests for operational job behaviour: stored outputs, parameters, reruns and data quality checks.

The comments, word lists and malformed messages here are synthetic test data.
"""

import json
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import JOBS, SQL_STATEMENTS, assert_same_rows, count_rows, run_sql
from tests.inputs import DAY, MIDNIGHT_MS, SECOND, change, event, write_inputs
from tillhouse.plans.comments.facts import CommentFacts, comment_order_fact
from tillhouse.plans.comments.moderation import comment_moderation, sensitive_word_load
from tillhouse.plans.dimensions.loader import DimensionLoader
from tillhouse.plans.dimensions.maintenance import (
    dim_hashed_key_export,
    join_exported_cell,
)
from tillhouse.plans.ingest.landing import ods_cdc_relay, ods_snapshot_publish
from tillhouse.plans.ingest.routing import FactRouter, dwd_base_db
from tillhouse.plans.profile.cleaning import dwd_user_behavior
from tillhouse.plans.profile.sql import PROFILE_TAGS_WITHOUT_TIME
from tillhouse.plans.profile.tags import ads_user_profile_tag
from tillhouse.plans.trade.carts import cart_lake_merge
from tillhouse.plans.trade.daily import reconcile_total_amount
from tillhouse.plans.trade.order_lines import order_detail_bounded_join
from tillhouse.plans.trade.refunds import dwd_trade_refund_payment_success
from tillhouse.plans.trade.windows import dws_trade_province_order_window
from tillhouse.plans.traffic.daily import warehouse_traffic_daily
from tillhouse.plans.traffic.facts import BRANCHES, dwd_base_log
from tillhouse.plans.traffic.windows import dws_user_login_window
from tillhouse.session import new_scratch_path
from tillhouse.sources.dimensions import make_table_loader
from tillhouse.sources.rules import with_rule_change_triggers
from tillhouse.sources.tables import stream_table, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.tables import open_table


def read_files(folder, pattern):
    return {
        path: path.read_bytes()
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }


def read_json_lines(folder):
    return [
        json.loads(line)
        for content in read_files(folder, "part-*").values()
        for line in content.splitlines()
    ]


@pytest.fixture
def running():
    """Yield a function that starts a streaming job and returns its ``processAllAvailable``. Queries stop at teardown."""
    queries = []

    def start_job(job, stream_df):
        queries.append(job.start(stream_df, every="100 milliseconds"))
        return queries[-1].processAllAvailable

    yield start_job
    for query in queries:
        query.stop()


def test_running_job_picks_up_dictionary_updates(spark, shop, running):
    job = CommentFacts(
        Warehouse(spark, shop.output),
        make_table_loader(spark, shop.source, "dim_store"),
    )
    process_available = running(job, stream_topic(spark, shop.source, "topic_db"))
    for comment_id in (1, 2):
        shop.send(
            "topic_db",
            change("comment_info", "c", 0, {"id": comment_id, "appraise": "1201"}),
        )
        process_available()
        shop.add(dim_store=[("dim_base_dic", "1201", "dic_name", "good")])
    assert count_rows(job.result(), "id", "appraise_name") == Counter([("2", "good")])


def test_running_loader_creates_recreates_and_drops_tables(spark, shop, running):
    table_loaders = (
        make_table_loader(spark, shop.source, name)
        for name in ("config_changes", "dim_store", "topic_db")
    )
    loader = DimensionLoader(Warehouse(spark, shop.output), *table_loaders)
    streams = (
        stream_table(spark, shop.source, name)
        for name in ("topic_db", "config_changes")
    )
    process_available = running(loader, with_rule_change_triggers(*streams))
    rule = {
        "source_table": "user_info",
        "sink_table": "dim_user",
        "sink_row_key": "id",
        "sink_columns": "name",
    }

    def send_and_get_row_keys(op, offset_ms):
        shop.send("config_changes", change("table_process_dim", op, offset_ms, rule))
        shop.send(
            "topic_db",
            change("user_info", "c", offset_ms, {"id": offset_ms, "name": "Kim"}),
        )
        process_available()
        return [row.row_key for row in loader.result().collect()]

    assert send_and_get_row_keys("c", 1) == ["1"]
    assert send_and_get_row_keys("u", 2) == ["2"]
    assert send_and_get_row_keys("d", 3) == []
    assert loader.catalogue.read().first().is_dropped


def test_running_router_picks_up_rules_and_quarantines_malformed_messages(
    spark, shop, running
):
    table_loaders = (
        make_table_loader(spark, shop.source, name)
        for name in ("config_changes", "topic_db")
    )
    router = FactRouter(Warehouse(spark, shop.output), *table_loaders)
    process_available = running(router, stream_topic(spark, shop.source, "topic_db"))
    shop.send("topic_db", change("favor_info", "c", 0, {"id": 1}), "{cut", "{}", None)
    process_available()
    rule = {
        "source_table": "favor_info",
        "source_type": "insert",
        "sink_table": "dwd_favor",
        "sink_columns": "id",
    }
    shop.send("config_changes", change("table_process_dwd", "c", 1, rule))
    shop.send("topic_db", change("favor_info", "c", 1, {"id": 2, "note": "left out"}))
    process_available()

    (partition_dir,) = Path(router.outputs.path).rglob("sink_table=dwd_favor")
    assert [record["data"] for record in read_json_lines(partition_dir)] == [
        {"id": "2", "ts": str(MIDNIGHT_MS + 1)}
    ]
    assert count_rows(router.rejected.read(), "payload") == Counter([("{cut",)])


def test_job_can_consume_upstream_job_tables(spark, shop):
    def run_summary():
        table_paths = {
            "lines": f"{shop.output}/dwd_trade_order_detail",
            "dimensions": f"{shop.output}/dim_tables",
        }
        summary_df = dws_trade_province_order_window(
            spark, shop.source, shop.output, **table_paths
        )
        return count_rows(summary_df, "province_name", "order_amount")

    rule = {
        "source_table": "province",
        "sink_table": "dim_base_province",
        "sink_row_key": "id",
        "sink_columns": "name",
    }
    shop.send("config_changes", change("table_process_dim", "r", 0, rule))
    shop.send(
        "topic_db",
        change("province", "c", 0, {"id": 3, "name": "North"}),
        change("order_info", "c", 0, {"id": 1, "province_id": 3}),
        change(
            "order_detail", "c", 0, {"id": 1, "order_id": 1, "split_total_amount": 5}
        ),
    )
    for name in ("dim_load", "dwd_trade_order_detail"):
        JOBS[name](spark, shop.source, shop.output)
    shop.send(
        "topic_db",
        change(
            "order_detail", "c", 0, {"id": 2, "order_id": 1, "split_total_amount": 2}
        ),
    )
    assert run_summary() == Counter([("North", 5)])

    JOBS["dwd_trade_order_detail"](spark, shop.source, shop.output)
    assert run_summary() == Counter([("North", 7)])


def test_strict_routing_fails_on_malformed_message(spark, shop):
    shop.send("topic_db", "{}", None)
    dwd_base_db(spark, shop.source, shop.output, strict=True)
    (msg_seq,) = shop.send("topic_db", "[1]")
    with pytest.raises(
        StreamingQueryException, match=f"message {msg_seq} is not a JSON object"
    ):
        dwd_base_db(spark, shop.source, shop.output, strict=True)


def test_relay_partitions_messages_from_starting_sequence_number(spark, shop):
    _, second_seq, _ = shop.send(
        "topic_db", change("user_info", "c", 0), change("cart_info", "c", -1), "{cut"
    )
    ods_cdc_relay(spark, shop.source, shop.output, from_seq=second_seq)
    partitions = {
        "/".join(path.parts[-3:-1]) for path in read_files(shop.output, "*.parquet")
    }
    assert partitions == {
        "source_table=cart_info/ds=20250228",
        "source_table=_other/ds=20250301",
    }


def test_restored_file_is_ingested_regardless_of_modification_time(spark, shop):
    shop.send("topic_db", change("cart_info", "c", 0))
    ods_cdc_relay(spark, shop.source, shop.output)
    shop.send("topic_db", change("cart_info", "c", 0))
    os.utime(max(read_files(shop.source, "*.parquet")), (1, 1))
    assert ods_cdc_relay(spark, shop.source, shop.output).first().message_count == 2


def test_state_is_stored_on_disk_without_changing_session_config(spark, shop):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    shop.send("topic_db", change("cart_info", "c", 0, {"id": 1}))
    JOBS["cdc_current_rows"](session, shop.source, shop.output)
    assert (
        len(read_files(shop.output, "*.changelog"))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == original_conf


def test_snapshot_overwrites_previous_snapshot(spark, shop):
    shop.add(
        ods_order_info=[
            (
                1,
                None,
                2**60,
                "茶",
                datetime(2025, 3, 1, microsecond=1_999),
                Decimal("5.10"),
            )
        ]
    )
    for snapshot_ms in (1, 2):
        ods_snapshot_publish(spark, shop.source, shop.output, snapshot_ms)
    after = {
        "order_id": 1,
        "user_id": None,
        "item_id": 2**60,
        "category_id": "茶",
        "order_time": MIDNIGHT_MS + 1,
    }
    source = {"db": "shop", "table": "ods_order_info", "ts_ms": 0}
    assert read_json_lines(shop.output) == [
        {
            "before": None,
            "after": {**after, "price": 5.1},
            "source": source,
            "op": "r",
            "ts_ms": 2,
        }
    ]


def test_log_split_tables_match_full_rebuild(spark, odd_source, tmp_path):
    dwd_base_log(spark, odd_source, str(tmp_path))
    for folder, job_name in [
        ("dirty", "log_quarantine"),
        *((branch.name, branch.table) for branch in BRANCHES),
    ]:
        stored_df = (
            open_table(spark, f"{tmp_path}/dwd_traffic/{folder}")
            .read()
            .drop("cur_date")
        )
        assert_same_rows(stored_df, run_sql(SQL_STATEMENTS[job_name], odd_source))


def test_summaries_are_stored_as_json(spark, shop):
    shop.send("topic_log", event("phone", 0, uid="7"))
    dws_user_login_window(spark, shop.source, shop.output)
    (record,) = read_json_lines(f"{shop.output}/dws_user_login_window")
    expected = {
        "stt": "2025-03-01 00:00:00",
        "edt": "2025-03-01 00:00:10",
        "back_ct": 0,
        "uu_ct": 1,
    }
    assert record.items() >= expected.items()


def test_cart_lake_merge_leaves_other_partitions_untouched(spark, shop):
    shop.send("topic_db", change("cart_info", "c", 0, {"id": 1}))
    cart_lake_merge(spark, shop.source, shop.output)
    first_day_files = read_files(shop.output, "ds=20250301/*")
    shop.send("topic_db", change("cart_info", "u", DAY, {"id": 1}))
    assert cart_lake_merge(spark, shop.source, shop.output).count() == 2
    assert read_files(shop.output, "ds=20250301/*") == first_day_files != {}


def test_comment_record_includes_all_order_fields(spark, shop):
    shop.send(
        "topic_db",
        change("order_info", "u", 0, {"id": 1, "gift_note": 'say "hi"'}),
        change("comment_info", "c", 0, {"id": 2, "order_id": 1}),
    )
    comment_order_fact(spark, shop.source, shop.output)
    (record,) = read_json_lines(f"{shop.output}/dwd_comment_order")
    assert (
        record.items()
        >= {
            "id": 2,
            "info_id": "1",
            "info_gift_note": 'say "hi"',
            "dic_name": "N/A",
        }.items()
    )


def test_review_queue_reflects_comment_edits(spark, shop):
    def send_and_get_review_queue(*comments):
        rows = [
            {"id": comment_id, "comment_txt": text} for comment_id, text in comments
        ]
        shop.send("topic_db", *(change("comment_info", "u", 0, row) for row in rows))
        comment_moderation(spark, shop.source, shop.output)
        return count_rows(
            open_table(spark, f"{shop.output}/ads_comment_review").read(),
            "comment_txt",
            "masked_txt",
        )

    shop.add(word_files=[("words.txt", "darn")])
    assert send_and_get_review_queue((1, "Darn lid"), (2, "fine")) == Counter(
        [("Darn lid", "**** lid")]
    )
    assert send_and_get_review_queue((1, "loose lid"), (2, "darn")) == Counter(
        [("darn", "****")]
    )


def test_loading_words_from_bucket_overwrites_stored_words(spark, shop, tmp_path):
    shop.add(word_files=[("old.txt", "stale")])
    sensitive_word_load(spark, shop.source, shop.output)
    bucket = tmp_path / "bucket"
    (bucket / "more").mkdir(parents=True)
    (bucket / "a.txt").write_bytes("坏, darn\r\n".encode())
    (bucket / "more" / "b.txt").write_bytes(b"darn")
    (bucket / "notes.md").write_bytes(b"ignored")

    assert count_rows(
        sensitive_word_load(spark, shop.source, shop.output, str(bucket))
    ) == Counter([("坏",), ("darn",)])
    report = spark.read.parquet(f"{shop.output}/sensitive_words_report").first()
    assert report.asDict() == {"files_read": 2, "pieces_kept": 3, "words_stored": 2}


def test_hashed_key_export_supports_lookup_by_original_key(spark, shop):
    shop.add(dim_store=[("dim_base_dic", "1201", "dic_name", "good")])
    codes_df = spark.createDataFrame([("1201",), ("9",), (None,)], "code STRING")
    joined_df = join_exported_cell(
        codes_df,
        dim_hashed_key_export(spark, shop.source),
        "dim_base_dic",
        "code",
        "dic_name",
    )
    assert dict(joined_df.collect()) == {"1201": "good", "9": "N/A", None: "N/A"}


def test_join_retention_is_configurable(spark, shop):
    shop.send(
        "topic_db",
        change("order_info", "c", 0, {"id": 1}),
        *(
            change("order_detail", "c", ts, {"id": ts, "order_id": 1})
            for ts in (20 * SECOND, 20 * SECOND + 1)
        ),
    )
    joined_df = order_detail_bounded_join(spark, shop.source, retention_ms=20 * SECOND)
    assert count_rows(joined_df, "id") == Counter([("20000",)])


def test_refund_payment_cdc_ops_are_configurable(spark, shop):
    join_keys = {"order_id": 1, "sku_id": 2}
    shop.send(
        "topic_db",
        change(
            "refund_payment", "u", 0, {"id": 3, "refund_status": "1602", **join_keys}
        ),
        change("order_refund_info", "c", 0, {"refund_status": "0705", **join_keys}),
        change("order_info", "r", 0, {"id": 1, "order_status": "1006"}),
    )
    assert dwd_trade_refund_payment_success(spark, shop.source, ops="cur").count() == 1
    with pytest.raises(ValueError, match="ops"):
        dwd_trade_refund_payment_success(spark, shop.source, ops="x")


def test_date_range_rebuild_leaves_other_partitions_untouched(spark, shop):
    shop.send("topic_log", event("a", 0, "1"), event("a", DAY, "1"))
    warehouse_traffic_daily(spark, shop.source, shop.output)
    first_day_files = read_files(shop.output, "cur_date=2025-03-01/*")

    shop.send(
        "topic_log", event("b", 0, "1"), event("b", DAY, "1"), event("c", DAY, "1")
    )
    report_df = warehouse_traffic_daily(
        spark, shop.source, shop.output, "2025-03-02", "2025-03-02"
    )
    assert count_rows(report_df, "cur_date", "uv_ct", "new_uv_ct") == Counter(
        [("2025-03-01", 1, 1), ("2025-03-02", 3, 1)]
    )
    assert read_files(shop.output, "cur_date=2025-03-01/*") == first_day_files != {}


def test_cleaning_overwrites_affected_partitions_and_quarantines_incomplete_rows(
    spark, tmp_path
):
    def run_cleaning(folder, *events):
        rows = [
            (user_id, datetime(2025, 3, day), "view", *[None] * 6)
            for user_id, day in events
        ]
        source = write_inputs(tmp_path / folder, ods_user_behavior_log=rows)
        return dwd_user_behavior(spark, source, str(tmp_path / "warehouse"))

    run_cleaning("first", (1, 1), (2, 2))
    assert count_rows(run_cleaning("second", (3, 2), (None, 2)), "user_id") == Counter(
        [(1,), (3,)]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/warehouse/dwd_user_behavior_rejected").count()
        == 1
    )


def test_tags_that_fail_validation_are_not_published(spark, shop):
    shop.add(ods_user_profile=[(1, 1990, "F", None, None, None)])
    published_rows = count_rows(ads_user_profile_tag(spark, shop.source, shop.output))
    shop.add(ods_user_profile=[(1, 1950, "M", None, None, None)])
    with pytest.raises(ValueError, match="tag rows"):
        ads_user_profile_tag(spark, shop.source, shop.output)
    assert (
        count_rows(open_table(spark, f"{shop.output}/ads_user_profile_tag").read())
        == published_rows
    )


def test_published_tags_match_standalone_jobs(spark, odd_source):
    expected_sql = f"SELECT *, TIMESTAMP '2025-04-01' AS update_time FROM ({PROFILE_TAGS_WITHOUT_TIME})"
    tags_df = ads_user_profile_tag(spark, odd_source, update_time="2025-04-01 00:00:00")
    assert_same_rows(tags_df, run_sql(expected_sql, odd_source))


def test_layered_trade_job_can_share_warehouse_with_standalone_jobs(
    spark, odd_source, tmp_path
):
    for name in (
        "dwd_trade_order_detail",
        "warehouse_trade_daily",
        "dwd_trade_order_cancel",
    ):
        assert_same_rows(
            JOBS[name](spark, odd_source, str(tmp_path)),
            run_sql(SQL_STATEMENTS[name], odd_source),
        )


def test_reconciliation_fails_on_total_amount_mismatch(spark):
    with pytest.raises(ValueError, match="adds up to 9.99"):
        reconcile_total_amount(
            spark.sql("SELECT 9.99 AS order_amount"),
            spark.sql("SELECT 10 AS split_total_amount"),
        )


def test_job_fails_when_output_exists_without_checkpoint(spark, shop):
    Path(shop.output, "dwd_trade_cart_lake").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        cart_lake_merge(spark, shop.source, shop.output)


def test_scratch_path_is_under_cluster_shared_folder(spark, shared_folder):
    assert new_scratch_path(spark, "trial").startswith(f"{shared_folder}/trial-")
