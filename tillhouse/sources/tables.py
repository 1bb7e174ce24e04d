"""Schemas and batch and streaming readers for the raw inputs.

The source directory stores each input as `<name>.parquet`, either a single file or a directory that keeps receiving
files. Session config can override the location of any input; see `connectors`. If a topic has fewer files or
partitions than the cluster has cores, set `spark.tillhouse.decode.partitions` to repartition it before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.connectors import (
    KAFKA,
    ConnectorConfig,
    require_single_partition,
)
from tillhouse.sources.folders import HadoopFileSystem

SCHEMAS = {
    "topic_log": "msg_seq BIGINT, append_ms BIGINT, device_key STRING, payload STRING",
    "topic_db": "msg_seq BIGINT, append_ms BIGINT, payload STRING",
    "config_changes": "msg_seq BIGINT, append_ms BIGINT, payload STRING",
    "dim_store": "dim_table STRING, row_key STRING, qualifier STRING, cell_text STRING",
    "word_files": "object_name STRING, object_text STRING",
    "search_texts": "msg_seq BIGINT, item STRING",
    "unit_words": "unit STRING",
    "ods_user_behavior_log": (
        "user_id BIGINT, event_time TIMESTAMP_NTZ, event_type STRING, item_id BIGINT, category_id STRING, "
        "brand_id STRING, search_keywords STRING, device_type STRING, os_version STRING"
    ),
    "ods_user_profile": (
        "user_id BIGINT, birth_year INT, gender STRING, height DECIMAL(6,1), weight DECIMAL(6,1), "
        "birthday DATE"
    ),
    "ods_order_info": (
        "order_id BIGINT, user_id BIGINT, item_id BIGINT, category_id STRING, order_time TIMESTAMP_NTZ, "
        "price DECIMAL(16,2)"
    ),
    "ods_device_sync": (
        "user_id BIGINT, device_type STRING, sync_time TIMESTAMP_NTZ, height DECIMAL(6,1), "
        "weight DECIMAL(6,1)"
    ),
    "category_weight": (
        "category_id STRING, age_18_24 DOUBLE, age_25_29 DOUBLE, age_30_34 DOUBLE, age_35_39 DOUBLE, "
        "age_40_49 DOUBLE, age_50_plus DOUBLE, gender_lean STRING"
    ),
    "time_slot_config": "slot_name STRING, start_time STRING, end_time STRING",
    "constellation": "sign_name STRING, start_month INT, start_day INT, end_month INT, end_day INT",
}

DECODE_PARTITIONS_CONF = "spark.tillhouse.decode.partitions"

_BATCH_BYTES_PER_CORE = 256 * 2**20
# By default Spark silently skips new files dated over a week before the newest one, which can affect restored files.
_UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the current contents of an input as a batch DataFrame."""
    if connector := ConnectorConfig.of_input(spark, name):
        return connector.read(spark, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(source_dir, name))


def stream_table(
    spark: SparkSession, source_dir: str, name: str, *, whole_backlog: bool = False
) -> DataFrame:
    """Read an input as a stream, starting from its earliest file.

    The backlog is processed in micro-batches sized to the cluster. Files may not be in message order, so
    jobs that depend on that order should set `whole_backlog` to read it in a single batch.
    """
    if connector := ConnectorConfig.of_input(spark, name):
        return connector.read(spark, SCHEMAS[name], streaming=True)
    path = _table_path(source_dir, name)
    if HadoopFileSystem(spark, source_dir).is_file(path):
        # The streaming file source accepts a directory or a glob pattern, but not a single file.
        path = f"{source_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if not whole_backlog:
        batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def read_topic(
    spark: SparkSession, source_dir: str, name: str, *, in_arrival_order: bool = False
) -> DataFrame:
    """Read a topic as a batch DataFrame, ready for decoding. See `stream_topic` for `in_arrival_order`."""
    return _prepare_for_decoding(
        read_table(spark, source_dir, name), name, in_arrival_order
    )


def stream_topic(
    spark: SparkSession,
    source_dir: str,
    name: str,
    *,
    whole_backlog: bool = False,
    in_arrival_order: bool = False,
) -> DataFrame:
    """Read a topic as a stream, ready for decoding.

    Set `in_arrival_order` if the job needs `msg_seq` to be a total order over all messages. This reads the whole
    backlog in one batch and fails if the input has no total order, as with a multi-partition Kafka topic.
    """
    messages_df = stream_table(
        spark, source_dir, name, whole_backlog=whole_backlog or in_arrival_order
    )
    return _prepare_for_decoding(messages_df, name, in_arrival_order)


def _prepare_for_decoding(
    messages_df: DataFrame, name: str, in_arrival_order: bool
) -> DataFrame:
    spark = messages_df.sparkSession
    if (
        in_arrival_order
        and (connector := ConnectorConfig.of_input(spark, name))
        and connector.format == KAFKA
    ):
        messages_df = require_single_partition(messages_df)
    num_partitions = spark.conf.get(DECODE_PARTITIONS_CONF, None)
    return (
        messages_df.repartition(int(num_partitions), "msg_seq")
        if num_partitions
        else messages_df
    )


def _table_path(source_dir: str, name: str) -> str:
    return f"{source_dir}/{name}.parquet"
