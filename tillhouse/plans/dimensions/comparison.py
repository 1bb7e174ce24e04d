"""Compare the dimension tables loaded from two source databases."""

from __future__ import annotations

import logging
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json_text import may_contain_words
from tillhouse.plans.dimensions.loader import ROW_KEYS, load_dimensions
from tillhouse.session import run_concurrently
from tillhouse.sources.changes import SHOP_DB, parse_changes, filter_by_database
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def diff_dimension_stores(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the cells that exist in only one of two dimension stores, or whose values differ."""
    join_keys = [*ROW_KEYS, "qualifier"]
    joined = left.selectExpr(
        *join_keys, "cell_text AS left_text", "true AS in_left"
    ).join(
        right.selectExpr(*join_keys, "cell_text AS right_text", "true AS in_right"),
        join_keys,
        "full",
    )
    diff_type = (
        F.when(F.isnull("in_right"), "left_only")
        .when(F.isnull("in_left"), "right_only")
        .when(~F.col("left_text").eqNullSafe(F.col("right_text")), "changed")
    )
    return joined.select(
        *join_keys, diff_type.alias("difference"), "left_text", "right_text"
    ).dropna(subset="difference")


def dim_source_database_diff(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    left_db: str = SHOP_DB,
    right_db: str = "shop_trial",
) -> DataFrame:
    """Load the dimensions from two source databases and return their cell-level differences.

    Each database is loaded into its own store, in the subdirectory `database-<name>`. A warning is logged for a
    database with no change events, which may indicate a misspelt name.
    """
    warehouse = Warehouse(spark, output)

    def load_store(database: str) -> DataFrame:
        candidates = read_table(spark, source, "topic_db").filter(
            may_contain_words(F.col("payload"), [database])
        )
        if filter_by_database(parse_changes(candidates), database).isEmpty():
            _log.warning("the database %r has no changes", database)
        db_warehouse = Warehouse(
            spark, warehouse.path(f"database-{quote(database, safe='')}")
        )
        return load_dimensions(db_warehouse, source, database=database).result()

    databases = sorted({left_db, right_db})
    stores = dict(
        zip(
            databases,
            run_concurrently(spark, *(partial(load_store, name) for name in databases)),
            strict=True,
        )
    )
    return diff_dimension_stores(stores[left_db], stores[right_db])
