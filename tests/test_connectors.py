"""Tests for external source and sink connectors. Kafka records are built by hand, so no broker is needed."""

import json
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.comparing import count_rows
from tests.inputs import change, to_json
from tillhouse.plans.trade.carts import cart_conversion, dwd_trade_cart_add
from tillhouse.sources.connectors import (
    ConnectorConfig,
    to_kafka_records,
    normalize_kafka_records,
    require_single_partition,
)
from tillhouse.streaming.publishing import start_publishing
from tillhouse.streaming.tables import UpsertTable

KAFKA_RECORD_SCHEMA = (
    "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
)


def test_spark_conf_overrides_input_source_for_batch_and_streaming_jobs(
    spark, tmp_path
):
    payload = change("cart_info", "c", 0, {"id": 1, "sku_id": 4, "sku_num": 2})
    (tmp_path / "part-1.json").write_text(
        to_json({"msg_seq": 9, "append_ms": 0, "payload": payload})
    )
    session = spark.newSession()
    session.conf.set("spark.tillhouse.input.topic_db.format", "json")
    session.conf.set("spark.tillhouse.input.topic_db.path", str(tmp_path))

    assert count_rows(
        cart_conversion(session, "unused"), "sku_id", "cart_count"
    ) == Counter([(4, 1)])
    assert count_rows(
        dwd_trade_cart_add(session, "unused"), "msg_seq", "sku_num"
    ) == Counter([(9, 2)])


def test_normalized_kafka_records_have_unique_sequence_numbers(spark):
    timestamp = datetime(1970, 1, 1, 0, 0, 5, tzinfo=UTC)
    records_df = spark.createDataFrame(
        [
            (b"phone", "茶".encode(), 0, 0, timestamp),
            (None, None, 1, 0, timestamp),
            (None, b"\xff", 0, 1, timestamp),
        ],
        KAFKA_RECORD_SCHEMA,
    )
    assert count_rows(normalize_kafka_records(records_df)) == Counter(
        [(0, 5_000, "phone", "茶"), (1, 5_000, None, None), (65_536, 5_000, None, "�")]
    )


def test_arrival_order_jobs_reject_multi_partition_topics(spark):
    def collect_ordered_payloads(*partition_offsets):
        rows = [
            (None, b"%d" % n, *position, datetime(2025, 3, 1, 0, n, tzinfo=UTC))
            for n, position in enumerate(partition_offsets)
        ]
        records_df = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
        return [
            row.payload
            for row in require_single_partition(normalize_kafka_records(records_df))
            .orderBy("msg_seq")
            .collect()
        ]

    assert collect_ordered_payloads((0, 5), (0, 900), (0, 901)) == ["0", "1", "2"]
    with pytest.raises(Exception, match="goes by arrival order"):
        collect_ordered_payloads((0, 900), (1, 5), (0, 901))


def test_deleted_keys_become_tombstones(spark):
    df = spark.createDataFrame(
        [("1", 5, None), ("2", None, True)], "id STRING, amount INT, deleted BOOLEAN"
    )
    assert count_rows(to_kafka_records(df, ["id"]), "key", "value") == Counter(
        [('{"id":"1"}', '{"id":"1","amount":5}'), ('{"id":"2"}', None)]
    )


def test_rows_are_routed_by_topic_column(spark):
    df = spark.createDataFrame(
        [({"id": "1"}, "dwd_favor")], "data MAP<STRING, STRING>, sink_table STRING"
    )
    record = to_kafka_records(
        df, topic_column="sink_table", value_column="data"
    ).first()
    assert (record.topic, json.loads(record.value)) == ("dwd_favor", {"id": "1"})


def test_publishing_sends_latest_version_per_key_and_resumes_from_checkpoint(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path / "table"), ["id"])
    sink = ConnectorConfig("parquet", {"path": str(tmp_path / "sink")})
    for versions in ([1, 2], [3]):
        for version in versions:
            table.upsert(
                version,
                spark.createDataFrame([("a", version * 10)], "id STRING, amount INT"),
            )
        start_publishing(table, sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert count_rows(
        spark.read.parquet(sink.options["path"]), "version", "amount"
    ) == Counter([(2, 20), (3, 30)])
