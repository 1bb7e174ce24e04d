"""Parse change data capture (CDC) messages from the database.

A *change* is a JSON envelope with `op` (c insert, u update, d delete, r snapshot), a source table and a
capture time `ts_ms`. Its row *image* is `after` if that is non-empty, otherwise `before`. Changes are ordered by
`position`: capture time, then arrival order. Some tables send *flat messages* instead, with the fields
`table`, `type`, `ts` (in seconds), `data` and `old`. All functions support batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND_MS
from tillhouse.functions.json_text import (
    preserve_number_text,
    may_contain_words,
    with_parsed_object,
)
from tillhouse.functions.values import epoch_ms, cast_if_matches

SHOP_DB = "shop"
ALL_OPS = "cudr"

_ROW_TYPE = "MAP<STRING, STRING>"
_HEADER_SCHEMA = (
    "op STRING, ts_ms STRING, source STRUCT<db STRING, `table` STRING, ts_ms STRING>"
)
_IMAGES_SCHEMA = f"before {_ROW_TYPE}, after {_ROW_TYPE}"
_FLAT_SCHEMA = (
    f"`table` STRING, type STRING, ts STRING, data {_ROW_TYPE}, old {_ROW_TYPE}"
)
_IMAGE_EXPR = "if(size(message.after) > 0, message.after, message.before)"


def parse_changes(
    topic: DataFrame, *tables: str, ops: str = ALL_OPS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the changes to the given source tables (all by default) whose op is one of the letters in `ops`.

    Output columns: msg_seq, source_db, source_table, op, ts_ms, commit_ms, before, after, image, position, and
    the topic columns listed in `keep`.
    """
    candidates = topic.filter(may_be_change(tables, ops))
    parsed = with_parsed_object(
        candidates,
        preserve_number_text(F.col("payload")),
        f"{_HEADER_SCHEMA}, {_IMAGES_SCHEMA}",
        "message",
    )
    ts_ms = epoch_ms("message.ts_ms")
    changes = parsed.filter(_is_change(ops)).select(
        "msg_seq",
        *keep,
        F.col("message.source.db").alias("source_db"),
        F.col("message.source.table").alias("source_table"),
        "message.op",
        ts_ms.alias("ts_ms"),
        epoch_ms("message.source.ts_ms").alias("commit_ms"),
        "message.before",
        "message.after",
        F.expr(_IMAGE_EXPR).alias("image"),
        F.struct(ts_ms.alias("ts_ms"), "msg_seq").alias("position"),
    )
    return changes.filter(F.col("source_table").isin(*tables)) if tables else changes


def may_be_change(
    tables: Sequence[str], ops: str = ALL_OPS, value: str | None = None
) -> Column:
    """Build a prefilter that rejects messages that can't match `tables` and `ops`, or can't contain `value`.

    JSON parsing dominates the cost of a job, and this check skips it for most messages in a topic.
    """
    keyword_groups = [
        [f'{table}"' for table in tables],
        [f'"{op}"' for op in ops] if ops != ALL_OPS else [],
        [value] if value else [],
    ]
    return may_contain_words(F.col("payload"), *filter(None, keyword_groups))


def get_malformed_messages(topic: DataFrame) -> DataFrame:
    """Return the non-null messages that aren't JSON objects, using a minimal schema to keep parsing cheap."""
    parsed = with_parsed_object(
        topic.filter("payload IS NOT NULL"), F.col("payload"), "op STRING", "message"
    )
    return parsed.filter("message IS NULL").drop("message")


def add_change_header(topic: DataFrame) -> DataFrame:
    """Add source_table, op and ts_ms, all null if the message isn't a change. Row images aren't parsed."""
    header = F.struct(
        F.col("message.source.table").alias("source_table"),
        "message.op",
        epoch_ms("message.ts_ms").alias("ts_ms"),
    )
    parsed = with_parsed_object(topic, F.col("payload"), _HEADER_SCHEMA, "message")
    return parsed.withColumn("message", F.when(_is_change(), header)).select(
        *topic.columns, "message.*"
    )


def parse_messages(topic: DataFrame, *, with_rows: bool = True) -> DataFrame:
    """Parse changes and flat messages into a common schema, with `shape` set to 'change' or 'flat'.

    Other columns: msg_seq, source_db, source_table, change_type (insert, update, delete), ts_ms, commit_ms,
    data (the row image or flat data), before, after and old. Disable `with_rows` to skip the last four for speed.
    """
    payload = F.col("payload")
    schema = f"{_HEADER_SCHEMA}, {_IMAGES_SCHEMA}, {_FLAT_SCHEMA}"
    parsed = with_parsed_object(
        topic.filter(payload.isNotNull()),
        preserve_number_text(payload),
        schema if with_rows else schema.replace(_ROW_TYPE, "STRUCT<>"),
        "message",
    )
    flat_ts_ms = cast_if_matches("message.ts", r"\d{1,10}", "bigint") * SECOND_MS
    is_flat = F.expr(
        "message.table != '' AND message.type != '' AND message.data IS NOT NULL"
    )
    shape = F.when(_is_change(), "change").when(
        is_flat & flat_ts_ms.isNotNull(), "flat"
    )

    def choose_by_shape(
        change_value: Column, flat_value: Column | None = None
    ) -> Column:
        return F.when(F.col("shape") == "change", change_value).otherwise(flat_value)

    change_type = F.expr(
        "CASE message.op WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'insert' END"
    )
    data = choose_by_shape(F.expr(_IMAGE_EXPR), F.col("message.data")).alias("data")
    row_columns = (
        [data, "message.before", "message.after", "message.old"] if with_rows else []
    )
    valid_messages = parsed.withColumn("shape", shape).filter("shape IS NOT NULL")
    return valid_messages.select(
        "msg_seq",
        "shape",
        choose_by_shape(F.col("message.source.db")).alias("source_db"),
        choose_by_shape(F.col("message.source.table"), F.col("message.table")).alias(
            "source_table"
        ),
        choose_by_shape(change_type, F.col("message.type")).alias("change_type"),
        choose_by_shape(epoch_ms("message.ts_ms"), flat_ts_ms).alias("ts_ms"),
        choose_by_shape(epoch_ms("message.source.ts_ms")).alias("commit_ms"),
        *row_columns,
    )


def _is_change(ops: str = ALL_OPS) -> Column:
    has_op_and_table = F.col("message.op").isin(*ops) & (
        F.col("message.source.table") != ""
    )
    return has_op_and_table & epoch_ms("message.ts_ms").isNotNull()


def filter_by_database(changes: DataFrame, database: str = SHOP_DB) -> DataFrame:
    """Filter changes to one source database. The default is the production database, which excludes test copies."""
    return changes.filter(F.col("source_db") == database)


def field(name: str) -> Column:
    """Return a field of the row image as a string column, aliased to the field name."""
    return F.expr(f"image['{name}'] AS {name}")


def fields(*names: str) -> list[Column]:
    return [field(name) for name in names]


def primary_key() -> Column:
    """Return the primary key of the changed row: `dic_code` for `base_dic`, and `id` for every other table."""
    return F.when(F.col("source_table") == "base_dic", field("dic_code")).otherwise(
        field("id")
    )
