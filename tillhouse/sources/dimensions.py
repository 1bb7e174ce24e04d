"""Lookups against the dimension store, which has one row per cell: dim_table, row_key, qualifier, cell_text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import money
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.tables import read_table

# Streaming jobs call the loader on every micro-batch, so they pick up table updates without a restart.
Loader = Callable[[], DataFrame]

SKU_ATTRIBUTES = [
    "spu_id",
    "spu_name",
    "trademark_id",
    "trademark_name",
    "category3_id",
    "category3_name",
    "category2_id",
    "category2_name",
    "category1_id",
    "category1_name",
]


def make_table_loader(spark: SparkSession, source: str, name: str) -> Loader:
    """Return a loader that re-reads the input table on every call."""
    return lambda: read_table(spark, source, name)


def read_dimension(
    dim_store: DataFrame, table: str, key: str, **qualifiers: str
) -> DataFrame:
    """Pivot `table` to one row per row key (renamed to `key`), with a column for each `column=qualifier` argument."""
    cells = dim_store.filter(F.col("dim_table") == table).withColumnRenamed(
        "row_key", key
    )
    if not qualifiers:
        return cells.select(key).distinct()
    return cells.groupBy(key).agg(
        *(
            F.max(F.when(F.col("qualifier") == qualifier, F.col("cell_text"))).alias(
                column
            )
            for column, qualifier in qualifiers.items()
        )
    )


def join_dimension(
    facts: DataFrame, dim_store: DataFrame, table: str, key: str, **qualifiers: str
) -> DataFrame:
    """Left join the requested dimension columns to `facts` on `key`, keeping unmatched facts."""
    return join_lookup(
        facts, read_dimension(dim_store, table, key, **qualifiers), [key], "left"
    )


def inner_join_code_name(
    facts: DataFrame, dim_store: DataFrame, code_column: str, name_column: str
) -> DataFrame:
    """Look up `code_column` in `dim_base_dic` and add its name as `name_column`, dropping unmatched facts."""
    return join_lookup(
        facts,
        read_dimension(
            dim_store, "dim_base_dic", code_column, **{name_column: "dic_name"}
        ),
        [code_column],
        "inner",
    )


def left_join_code_name(
    facts: DataFrame, dim_store: DataFrame, code_column: str, name_column: str
) -> DataFrame:
    """Look up `code_column` in `dim_base_dic` and add its name as `name_column`, defaulting to 'N/A'."""
    return join_dimension(
        facts, dim_store, "dim_base_dic", code_column, **{name_column: "dic_name"}
    ).fillna({name_column: "N/A"})


def with_province_name(facts: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Add `province_name`, defaulting to '' for an unknown province."""
    enriched = join_dimension(
        facts, dim_store, "dim_base_province", "province_id", province_name="name"
    )
    return enriched.fillna({"province_name": ""})


def build_sku_catalogue(dim_store: DataFrame) -> DataFrame:
    """Return each SKU with its product, trademark and three category levels; unmatched lookups yield nulls.

    The dimensions are denormalized up front, so facts need one join instead of six.
    """
    skus = read_dimension(
        dim_store,
        "dim_sku_info",
        "sku_id",
        sku_name="sku_name",
        price="price",
        spu_id="spu_id",
        trademark_id="tm_id",
        category3_id="category3_id",
    )
    lookups = [
        ("dim_spu_info", "spu_id", {"spu_name": "spu_name"}),
        ("dim_base_trademark", "trademark_id", {"trademark_name": "tm_name"}),
        (
            "dim_base_category3",
            "category3_id",
            {"category3_name": "name", "category2_id": "category2_id"},
        ),
        (
            "dim_base_category2",
            "category2_id",
            {"category2_name": "name", "category1_id": "category1_id"},
        ),
        ("dim_base_category1", "category1_id", {"category1_name": "name"}),
    ]
    for table, key, qualifiers in lookups:
        skus = join_dimension(skus, dim_store, table, key, **qualifiers)
    return skus.select(
        "sku_id", "sku_name", money("price").alias("price"), *SKU_ATTRIBUTES
    )
