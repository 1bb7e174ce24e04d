"""Publish a job's output to an external sink, such as a Kafka topic, a database or the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.folds import keep_last_by
from tillhouse.sources.connectors import KAFKA, ConnectorConfig, to_kafka_records
from tillhouse.streaming.job import with_trigger
from tillhouse.streaming.tables import KeyedTable, VersionedTable


def start_publishing(
    table: VersionedTable,
    sink: ConnectorConfig,
    checkpoint_path: str,
    every: str | None = None,
    topic_column: str | None = None,
    value_column: str | None = None,
) -> StreamingQuery:
    """Stream the rows written to `table` to `sink` with at-least-once delivery.

    Each batch is deduplicated to the latest version per key, so updates can't arrive out of order. Kafka
    records are formatted by `to_kafka_records`. Other sinks receive the rows as is, including `version`
    and, for keyed tables, `deleted`.
    """
    keys = table.keys if isinstance(table, KeyedTable) else []

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = (
            keep_last_by("version")(batch_df, keys).select(batch_df.columns)
            if keys
            else batch_df
        )
        if sink.format == KAFKA:
            output_df = to_kafka_records(
                output_df.drop("version"), keys, topic_column, value_column
            )
        sink.append(output_df)

    writer = (
        table.stream().drop(*table.internal).writeStream.foreachBatch(publish_batch)
    )
    return (
        with_trigger(writer, every)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )
