"""Bulk operations on a dimension store: purge, export and denormalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.folds import keep_latest_change
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.dimensions.loader import ROW_KEYS, load_dimensions
from tillhouse.sources.changes import parse_changes, filter_by_database, primary_key
from tillhouse.sources.dimensions import build_sku_catalogue
from tillhouse.sources.rules import build_routing_prefilter
from tillhouse.sources.tables import read_table, read_topic
from tillhouse.sources.warehouse import Warehouse


def dim_bulk_delete(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the store without the rows deleted in the source database, and return per-table counts."""
    store = read_table(spark, source, "dim_store")
    source_tables = store.select(
        F.expr("substring(dim_table, length('dim_') + 1)").alias("source_table")
    )
    changes = filter_by_database(
        parse_changes(
            read_topic(spark, source, "topic_db").filter(
                build_routing_prefilter(source_tables)
            )
        )
    )
    keyed_changes = changes.select(
        F.concat(F.lit("dim_"), "source_table").alias("dim_table"),
        primary_key().alias("row_key"),
        "op",
        "position",
    )
    deletes = keep_latest_change(keyed_changes, ROW_KEYS).filter("op = 'd'")
    purged_store = Warehouse(spark, output).replace(
        "dim_store_purged", store.join(deletes, ROW_KEYS, "left_anti")
    )

    row_count = F.count_distinct("row_key")
    counts_before = store.groupBy("dim_table").agg(row_count.alias("rows_before"))
    counts_after = purged_store.groupBy("dim_table").agg(
        row_count.alias("rows_after"), F.count("*").alias("cells_after")
    )
    counts = counts_before.join(counts_after, "dim_table", "left").fillna(0)
    return counts.selectExpr(
        "dim_table",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
        "cells_after",
    )


def hashed_key(row_key: Column | str) -> Column:
    """Return the hex MD5 of a row key, which avoids hotspotting on sequential keys in key-value stores."""
    return F.md5(row_key)


def dim_hashed_key_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each current dimension row as JSON with its hashed key, partitioned by table."""
    warehouse = Warehouse(spark, output)
    dim_rows = load_dimensions(warehouse, source).tables.read()
    export = dim_rows.select(
        *ROW_KEYS,
        hashed_key("row_key").alias("hashed_key"),
        F.size("cells").cast("bigint").alias("cell_count"),
        F.to_json(F.map_from_entries(F.sort_array(F.map_entries("cells")))).alias(
            "row_json"
        ),
    )
    return warehouse.replace("dim_hashed_export", export, partition_by="dim_table")


def join_exported_cell(
    facts: DataFrame,
    export: DataFrame,
    table: str,
    key: str,
    qualifier: str,
    default: str = "N/A",
) -> DataFrame:
    """Left join one exported cell to `facts` on the hash of the `key` column, filling nulls with `default`."""
    cell = F.from_json("row_json", "MAP<STRING, STRING>")[qualifier].alias(qualifier)
    lookup = export.filter(F.col("dim_table") == table).select("hashed_key", cell)
    joined = join_lookup(
        facts.withColumn("hashed_key", hashed_key(key)), lookup, ["hashed_key"], "left"
    )
    return joined.drop("hashed_key").fillna({qualifier: default})


def sku_dim_snowflake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Denormalize each current SKU with its product, trademark and three category levels."""
    return build_sku_catalogue(
        load_dimensions(Warehouse(spark, output), source).result()
    )
