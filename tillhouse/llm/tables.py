"""Corpus table schemas and DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import byte_lengths, slice_by_size

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Takes batches of non-null texts and yields, for each batch, one array per output field.
TextFunction = Callable[[Iterator[pa.Array]], Iterator[Sequence]]


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read `<table_name>.parquet` from `source_dir` using its predefined schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{source_dir}/{table_name}.parquet"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().int}"


def sanitize_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum `value_column` for each id.

    Checks for duplicate ids first, to avoid shuffling full rows when the ids are already unique.
    """
    df = df.where(F.isnotnull(id_column))
    if df.groupBy(id_column).count().where("count > 1").isEmpty():
        return df
    row = F.struct("*")
    sort_key = F.struct(value_column, F.xxhash64(row.cast("string")))
    packed_df = df.select(
        F.col(id_column).alias("id"), row.alias("row"), sort_key.alias("order")
    )
    return (
        packed_df.groupBy("id")
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns of the same name."""
    temp_column = temp_column_name()
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def with_text_fields(
    df: DataFrame, func: TextFunction, schema_ddl: str, *, batch_bytes: int = 2**20
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `func` to each row's text, in batches of about `batch_bytes`.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sub_batches = (
            texts[batch_slice]
            for texts in batches
            for batch_slice in slice_by_size(byte_lengths(texts), batch_bytes)
        )
        for columns in func(sub_batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimiser doesn't evaluate it again for a filter on one of its fields.
    return with_struct_fields(
        df, F.arrow_udf(compute_fields, schema).asNondeterministic()(sanitize_text())
    )
