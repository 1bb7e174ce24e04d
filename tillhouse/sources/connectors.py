"""Connectors for external sources and sinks: Kafka, JDBC, or any other format on Spark's classpath.

Inputs are overridden through session config, so jobs run unchanged and no addresses or passwords are hardcoded:

    spark.tillhouse.input.<input>.format     the format, such as kafka, jdbc or json
    spark.tillhouse.input.<input>.<option>   any Spark reader option for that format
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

KAFKA = "kafka"

_FORMATS_WITH_OWN_SCHEMA = (KAFKA, "jdbc")
_MAX_PARTITIONS = 2**16


@dataclass(frozen=True)
class ConnectorConfig:
    """A Spark data source format and its reader or writer options."""

    format: str
    options: Mapping[str, str]

    @classmethod
    def of_input(cls, spark: SparkSession, name: str) -> ConnectorConfig | None:
        """Load an input's connector from the session config, or return None if it has none."""
        prefix = f"spark.tillhouse.input.{name}."
        if spark.conf.get(f"{prefix}format", None) is None:
            return None
        settings = spark.conf.getAll
        options = {
            key.removeprefix(prefix): settings[key]
            for key in settings
            if key.startswith(prefix)
        }
        return cls(options.pop("format"), options)

    def read(
        self, spark: SparkSession, schema: str, *, streaming: bool = False
    ) -> DataFrame:
        """Read the source with the columns and types of `schema`, a DDL string."""
        reader = (
            (spark.readStream if streaming else spark.read)
            .format(self.format)
            .options(**self.options)
        )
        if self.format not in _FORMATS_WITH_OWN_SCHEMA:
            return reader.schema(schema).load()
        df = (
            normalize_kafka_records(reader.load())
            if self.format == KAFKA
            else reader.load()
        )
        return df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(schema)
            )
        )

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the warehouse's topic schema. `msg_seq` is unique and preserves per-partition order."""
    return records.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("msg_seq"),
        F.unix_millis("timestamp").alias("append_ms"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("device_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def require_single_partition(messages: DataFrame) -> DataFrame:
    """Fail on any Kafka message outside partition 0, because Kafka doesn't guarantee ordering across partitions."""
    partition_error = F.raise_error(
        "this job goes by arrival order, which only a Kafka topic of one partition has"
    )
    return messages.filter(
        F.when(F.col("msg_seq") % _MAX_PARTITIONS == 0, True).otherwise(partition_error)
    )


def to_kafka_records(
    df: DataFrame,
    keys: Sequence[str] = (),
    topic_column: str | None = None,
    value_column: str | None = None,
) -> DataFrame:
    """Serialize rows for the Kafka sink as JSON, with `keys` as the key and the row or `value_column` as the value.

    A row marked `deleted` becomes a tombstone (null value), which removes its key from a compacted topic. If
    `topic_column` is set, each row is routed to the topic named in that column.
    """
    if value_column is None:
        value = F.to_json(F.struct(*df.drop("deleted").columns))
    elif df.schema[value_column].dataType == StringType():
        value = F.col(value_column)
    else:
        value = F.to_json(value_column)

    record = {
        "value": (
            F.when(F.isnull("deleted"), value) if "deleted" in df.columns else value
        )
    }
    if keys:
        record["key"] = F.to_json(F.struct(*keys))
    if topic_column:
        record["topic"] = F.col(topic_column)
    return df.select(*(column.alias(name) for name, column in record.items()))
