"""A mirror of the source database, rebuilt from its CDC stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json_text import extract_json_field
from tillhouse.operators.folds import keep_last_by
from tillhouse.sources.changes import (
    SHOP_DB,
    parse_changes,
    filter_by_database,
    primary_key,
)
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import UpsertTable


class SourceMirror(StreamJob):
    """Upserts the latest change per row. Deletes stay in state as tombstones, so older messages can't restore a row."""

    name = "cdc_current_rows"
    aggregates_stream = True

    def __init__(self, warehouse: Warehouse, database: str = SHOP_DB) -> None:
        super().__init__(warehouse)
        self._database = database
        self.rows = UpsertTable(
            self.spark,
            self.output_path(),
            ["source_table", "row_id"],
            partition_by="source_table",
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        payload = F.col("payload")
        after_json = F.when(F.size("after") > 0, extract_json_field(payload, "after"))
        changes = filter_by_database(
            parse_changes(stream, keep=["payload"]), self._database
        ).select(
            "source_table",
            primary_key().alias("row_id"),
            "op",
            "ts_ms",
            "msg_seq",
            F.lit(1).alias("change_count"),
            after_json.otherwise(extract_json_field(payload, "before")).alias(
                "row_json"
            ),
        )
        return keep_last_by("ts_ms", "msg_seq", change_count=F.sum)(
            changes.filter("row_id IS NOT NULL"), self.rows.keys
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.rows.upsert(version, batch, unless=F.col("op") == "d")

    def result(self) -> DataFrame:
        return self.rows.read().select(
            "source_table",
            "row_id",
            "op",
            "ts_ms",
            "msg_seq",
            "change_count",
            "row_json",
        )


def cdc_current_rows(
    spark: SparkSession, source: str, output: str | None = None, database: str = SHOP_DB
) -> DataFrame:
    """Mirror every table in the shop database and return the latest image of each non-deleted row."""
    return SourceMirror(Warehouse(spark, output), database).catch_up(
        stream_topic(spark, source, "topic_db")
    )
