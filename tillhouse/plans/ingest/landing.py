"""Raw layer ingestion: land the CDC stream in partitioned storage and publish full-table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import format_partition_date, to_epoch_ms
from tillhouse.functions.values import money, whole_number
from tillhouse.sources.changes import SHOP_DB, parse_changes, field, add_change_header
from tillhouse.sources.tables import SCHEMAS, read_table, stream_topic
from tillhouse.sources.warehouse import (
    ORIGINAL_VALUE_COLUMN,
    Warehouse,
    cluster_for_write,
    with_safe_partition_value,
)
from tillhouse.streaming.job import with_trigger

LANDED_TABLE = "ods_changes"
DEFAULT_PARTITION = "_other"
SNAPSHOT_MS = 1_739_980_800_000

_LANDED_SCHEMA = f"{SCHEMAS['topic_db']}, op STRING, {ORIGINAL_VALUE_COLUMN} STRING, source_table STRING, ds STRING"


def start_landing_stream(
    topic: DataFrame,
    landing_path: str,
    checkpoint: str,
    from_seq: int | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Write messages to `landing_path` exactly once, starting at `from_seq`, partitioned by source table and date.

    CDC events are partitioned by capture date. All other messages go to '_other', partitioned by arrival date.
    """
    if from_seq is not None:
        topic = topic.filter(F.col("msg_seq") >= from_seq)
    messages = add_change_header(topic.filter("payload IS NOT NULL")).select(
        "msg_seq",
        "append_ms",
        "payload",
        "op",
        F.coalesce("source_table", F.lit(DEFAULT_PARTITION)).alias("source_table"),
        format_partition_date(F.coalesce("ts_ms", "append_ms")).alias("ds"),
    )
    messages = with_safe_partition_value(messages, "source_table")
    writer = cluster_for_write(messages, "source_table", "ds").writeStream.partitionBy(
        "source_table", "ds"
    )
    return (
        with_trigger(writer, trigger)
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .start(landing_path)
    )


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the landed messages. Filter on `ds` or `folder` (the path-safe `source_table`) to prune partitions."""
    return _named(spark.read.schema(_LANDED_SCHEMA).parquet(landing_path))


def stream_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the landed messages as a stream, which every job accepts in place of the topic."""
    return _named(spark.readStream.schema(_LANDED_SCHEMA).parquet(landing_path))


def _named(df: DataFrame) -> DataFrame:
    columns = {
        "folder": F.col("source_table"),
        "source_table": F.coalesce(ORIGINAL_VALUE_COLUMN, "source_table"),
    }
    return df.withColumns(columns).drop(ORIGINAL_VALUE_COLUMN)


def land_changes(
    warehouse: Warehouse,
    source: str,
    checkpoint: str | None = None,
    from_seq: int | None = None,
) -> str:
    """Land the messages that arrived since the last run and return the landing path."""
    landing_path = warehouse.path(LANDED_TABLE)
    checkpoint = checkpoint or warehouse.path("jobs", LANDED_TABLE, "checkpoint")
    topic = stream_topic(warehouse.spark, source, "topic_db")
    start_landing_stream(topic, landing_path, checkpoint, from_seq).awaitTermination()
    return landing_path


def ods_cdc_relay(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    from_seq: int | None = None,
) -> DataFrame:
    """Land the raw CDC stream and return storage statistics per source table, date and operation."""
    landed = read_landed(
        spark, land_changes(Warehouse(spark, output), source, checkpoint, from_seq)
    )
    return landed.groupBy("source_table", "ds", "op").agg(
        F.count("*").alias("message_count"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
        F.min("msg_seq").alias("first_seq"),
        F.max("msg_seq").alias("last_seq"),
    )


def build_snapshot_messages(
    df: DataFrame, table: str, snapshot_ms: int, db: str = SHOP_DB
) -> DataFrame:
    """Serialize each row as the `payload` of a CDC snapshot event, converting shop-local timestamps to epoch ms."""
    after_columns = [
        to_epoch_ms(name).alias(name) if dtype == "timestamp_ntz" else name
        for name, dtype in df.dtypes
    ]
    envelope = F.struct(
        F.lit(None).cast("string").alias("before"),
        F.struct(*after_columns).alias("after"),
        F.struct(
            F.lit(db).alias("db"), F.lit(table).alias("table"), F.lit(0).alias("ts_ms")
        ).alias("source"),
        F.lit("r").alias("op"),
        F.lit(snapshot_ms).alias("ts_ms"),
    )
    return df.select(
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("payload")
    )


def ods_snapshot_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    snapshot_ms: int = SNAPSHOT_MS,
) -> DataFrame:
    """Publish the order items as the initial snapshot of a CDC stream and return the parsed snapshot events."""
    table = "ods_order_info"
    published = Warehouse(spark, output).replace(
        f"ods_snapshots/{table}",
        build_snapshot_messages(read_table(spark, source, table), table, snapshot_ms),
        "text",
    )
    return parse_changes(published.withColumn("msg_seq", F.lit(0))).select(
        "source_table",
        "op",
        "ts_ms",
        *(
            whole_number(field(name)).alias(name)
            for name in ("order_id", "user_id", "item_id")
        ),
        field("category_id"),
        whole_number(field("order_time")).alias("order_time_ms"),
        money(field("price")).alias("price"),
    )
