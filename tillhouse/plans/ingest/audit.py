"""Topic audits: CDC message decoding, gap detection and delivery lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    format_partition_date,
    format_shop_date,
    format_shop_time,
)
from tillhouse.functions.text import fingerprint
from tillhouse.operators.ordered import sliced_by_time, with_previous
from tillhouse.sources.changes import (
    parse_changes,
    field,
    parse_messages,
    filter_by_database,
    add_change_header,
)
from tillhouse.sources.events import events
from tillhouse.sources.tables import read_topic

_LAG_COUNTS = {
    "over_3s_count": 3 * SECOND_MS,
    "over_minute_count": MINUTE_MS,
    "over_hour_count": HOUR_MS,
}


def cdc_decode(spark: SparkSession, source: str) -> DataFrame:
    """Decode both CDC message formats into one typed row per message, listing the changed fields for updates."""
    before, after = F.col("before"), F.col("after")
    differing_fields = F.filter(
        F.array_union(F.map_keys(before), F.map_keys(after)),
        lambda name: ~before[name].eqNullSafe(after[name]),
    )
    changed_fields = F.when(F.col("shape") == "change", differing_fields).otherwise(
        F.array_distinct(F.map_keys("old"))
    )
    return parse_messages(read_topic(spark, source, "topic_db")).select(
        "msg_seq",
        "shape",
        "source_db",
        "source_table",
        "change_type",
        F.col("data")["id"].alias("row_id"),
        "ts_ms",
        "commit_ms",
        format_shop_time("ts_ms").alias("change_time"),
        format_partition_date("ts_ms").alias("ds"),
        F.when(
            F.col("change_type") == "update",
            F.array_join(F.sort_array(changed_fields), ","),
        ).alias("changed_fields"),
    )


def cdc_gap_check(spark: SparkSession, source: str) -> DataFrame:
    """Detect lost or out-of-order changes by checking each update and delete against the row's previous state.

    `problem` is 'no_origin' if the row didn't exist, 'no_before' if the change has no before image, and
    'mismatch' if its before image differs from the previous state. Redelivered messages are deduplicated.
    """
    changes = filter_by_database(
        parse_changes(read_topic(spark, source, "topic_db"), keep=["payload"])
    ).select(
        "source_table",
        field("id").alias("row_id"),
        "ts_ms",
        "op",
        F.when(F.size("before") > 0, _row_fingerprint(F.col("before"))).alias(
            "starts_from"
        ),
        _row_fingerprint(F.col("image")).alias("ends_as"),
        fingerprint("payload").alias("delivery"),
        "msg_seq",
    )
    deduplicated = (
        changes.filter("row_id IS NOT NULL")
        .groupBy(changes.columns[:-1])
        .agg(F.min("msg_seq").alias("msg_seq"))
    )
    states = deduplicated.drop("delivery").withColumn(
        "state", F.struct("msg_seq", "op", "ends_as")
    )
    with_prev_state = with_previous(
        sliced_by_time(states, "ts_ms"),
        ["source_table", "row_id"],
        ["ts_ms", "msg_seq"],
        "state",
    )
    problem = (
        F.when(F.expr("previous IS NULL OR previous.op = 'd'"), "no_origin")
        .when(F.isnull("starts_from"), "no_before")
        .when(F.expr("starts_from != previous.ends_as"), "mismatch")
    )
    checked = with_prev_state.filter("op IN ('u', 'd')").select(
        "msg_seq",
        "source_table",
        "row_id",
        "op",
        problem.alias("problem"),
        F.col("previous.msg_seq").alias("previous_seq"),
    )
    return checked.filter("problem IS NOT NULL")


def delivery_lag_daily(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the lag from event time to arrival per topic and arrival date, to help tune watermark delays."""
    log_events = events(read_topic(spark, source, "topic_log"), "append_ms")
    db_changes = add_change_header(read_topic(spark, source, "topic_db")).filter(
        "ts_ms IS NOT NULL"
    )
    lags = log_events.selectExpr(
        "'topic_log' AS topic", "append_ms", "append_ms - ts AS lag_ms"
    ).union(db_changes.selectExpr("'topic_db'", "append_ms", "append_ms - ts_ms"))
    return lags.groupBy("topic", format_shop_date("append_ms").alias("cur_date")).agg(
        F.count("*").alias("message_count"),
        *(
            F.count_if(F.col("lag_ms") > threshold_ms).alias(name)
            for name, threshold_ms in _LAG_COUNTS.items()
        ),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def _row_fingerprint(row: Column) -> Column:
    """Return a row fingerprint that ignores field order and treats null fields as absent."""
    non_null_entries = F.filter(
        F.map_entries(row), lambda entry: entry["value"].isNotNull()
    )
    return fingerprint(F.to_json(F.sort_array(non_null_entries)))
