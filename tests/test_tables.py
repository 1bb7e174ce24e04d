"""Tests for the versioned tables written by micro-batches."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import count_rows
from tillhouse.operators.folds import aggregate_columns
from tillhouse.streaming.tables import (
    SNAPSHOT_INTERVAL_CONF,
    AppendTable,
    FactTable,
    SnapshotTable,
    StateTable,
    UpsertTable,
    open_table,
)

SUM_AMOUNT = aggregate_columns(amount=F.sum)


@pytest.fixture
def amounts(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key STRING, amount BIGINT"
    ).coalesce(1)


def test_append_is_idempotent_for_replayed_versions(spark, tmp_path, amounts):
    table = AppendTable(spark, str(tmp_path))
    for version in (1, 2, 2, 1):
        table.append(version, amounts(("a", version)))
    assert count_rows(table.read()) == Counter([("a", 1), ("a", 2)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, amounts):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(1, amounts(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(2, amounts(("b", 2)).filter("raise_error('disk full') IS NULL"))
    assert count_rows(table.read()) == Counter([("a", 1)])

    table.replace(2, amounts(("b", 2)))
    assert count_rows(table.read()) == Counter([("b", 2)])


def test_upserts_update_delete_and_reinsert_keys(spark, tmp_path, amounts):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(1, amounts(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(2, amounts(("a", 0), (None, 2)), unless=F.col("amount") == 0)
    table.upsert(
        3, amounts(("b", 3)), replacing=amounts(("b", 0), ("c", 0)).select("key")
    )
    assert count_rows(table.read()) == Counter([("b", 3), (None, 2)])

    table.merge(4, amounts(("a", 4), ("b", 4), ("b", 4)), SUM_AMOUNT)
    assert count_rows(table.read()) == Counter([("a", 4), ("b", 11), (None, 2)])
    assert count_rows(table.read(before=3)) == Counter([("b", 1), ("c", 1), (None, 2)])


def test_revisions_return_before_and_after_images_of_changed_rows(
    spark, tmp_path, amounts
):
    table = StateTable(spark, str(tmp_path), ["key"], SUM_AMOUNT)
    table.merge(1, amounts(("a", 1), ("b", 1)))
    table.merge(2, amounts(("a", 2), ("c", 2)))
    assert count_rows(table.revisions(2), "sign", "key", "amount") == Counter(
        [(-1, "a", 1), (1, "a", 3), (1, "c", 2)]
    )


def test_snapshot_preserves_rows_and_is_excluded_from_stream(spark, tmp_path, amounts):
    session = spark.newSession()
    session.conf.set(SNAPSHOT_INTERVAL_CONF, "8")
    table = UpsertTable(session, str(tmp_path / "table"), ["key"], partition_by="key")
    writes = [
        ("gone", 1),
        ("old", 2),
        ("gone", 0),
        *(("007", version) for version in range(4, 10)),
    ]
    for version, row in enumerate(writes, 1):
        table.upsert(version, amounts(row), unless=F.col("amount") == 0)
    assert len(table.superseded_folders()) == 7
    assert count_rows(table.read()) == Counter([("old", 2), ("007", 9)])

    sink_path = str(tmp_path / "copy")
    writer = table.stream().writeStream.trigger(availableNow=True)
    writer.start(
        sink_path, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    streamed_counts = count_rows(
        spark.read.parquet(sink_path), "version", "key", "amount"
    )
    assert streamed_counts == Counter(
        (version, *row) for version, row in enumerate(writes, 1)
    )


def test_open_table_opens_output_tables_and_rejects_state_tables(
    spark, tmp_path, amounts
):
    output_table = UpsertTable(
        spark, str(tmp_path / "output"), ["key"], partition_by="key", file_format="json"
    )
    output_table.upsert(1, amounts(("a", 1)))
    output_table.upsert(2, amounts(("a", 2)))
    assert count_rows(open_table(spark, output_table.path).read()) == Counter(
        [("a", 2)]
    )

    state_table = StateTable(spark, str(tmp_path / "state"), ["key"], SUM_AMOUNT)
    with pytest.raises(FileNotFoundError):
        open_table(spark, state_table.path)
    state_table.merge(1, amounts(("a", 1)))
    with pytest.raises(ValueError, match="state of a job"):
        open_table(spark, state_table.path)


def test_lookup_scan_size_stays_bounded_as_table_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def count_scanned_rows(table_size: int) -> int:
        table = StateTable(
            session, str(tmp_path / str(table_size)), ["key"], SUM_AMOUNT
        )
        table.merge(
            1,
            session.range(table_size).selectExpr(
                "md5(string(id)) AS key", "id AS amount"
            ),
        )
        matched_df = table.lookup(
            session.range(20).selectExpr("md5(string(id)) AS key")
        )
        assert sorted(row.amount for row in matched_df.collect()) == list(range(20))
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(300_000) < 2 * count_scanned_rows(30_000) < 10_000


def test_lookup_handles_more_keys_than_in_list_limit(spark, tmp_path, amounts):
    table = StateTable(spark, str(tmp_path), ["key"], SUM_AMOUNT)
    rows = [(None, 0), *((str(number), number) for number in range(1000))]
    table.merge(1, amounts(*rows))
    assert count_rows(table.lookup(amounts(*rows[::3]).select("key"))) == Counter(
        rows[::3]
    )


def test_partition_values_support_arbitrary_strings(spark, tmp_path, amounts):
    table = UpsertTable(spark, str(tmp_path), ["key"], partition_by="key")
    rows = [
        (key, 1)
        for key in (
            "x" * 300,
            "x" * 301,
            "",
            "../茶",
            "__HIVE_DEFAULT_PARTITION__",
            None,
            "plain",
        )
    ]
    table.upsert(1, amounts(*rows))
    table.merge(2, amounts(*rows[:3]), SUM_AMOUNT)
    assert count_rows(table.read()) == Counter(
        [*((key, 2) for key, _ in rows[:3]), *rows[3:]]
    )


def test_fact_table_stream_emits_retractions_for_replaced_rows(
    spark, tmp_path, amounts
):
    table = FactTable(spark, str(tmp_path / "fact"), ["key"])
    table.upsert(1, amounts(("a", 1), ("b", 1), ("c", 1)))
    table.upsert(
        2, amounts(("a", 2)), replacing=amounts(("a", 0), ("b", 0)).select("key")
    )
    assert count_rows(open_table(spark, table.path).read()) == Counter(
        [("a", 2), ("c", 1)]
    )

    writer = table.signed_stream().writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    expected_changelog = [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 1, 1),
        ("a", 1, -1),
        ("a", 2, 1),
        ("b", 1, -1),
    ]
    assert count_rows(spark.read.parquet(str(tmp_path / "copy"))) == Counter(
        expected_changelog
    )
