"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.session import ScratchSpace, materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest node in its component.

    Paths shrink geometrically, so few iterations are needed. Each one uses only min aggregations and joins, which
    spread high-degree nodes across tasks, and is checkpointed to a table so that it survives executor loss.
    """
    node_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    ).filter("high != low")
    with ScratchSpace(edge_list.sparkSession, "components") as scratch:
        edges = scratch.store(edges.distinct())
        while True:
            edges = scratch.store(_small_star(_large_star(edges.select("high", "low"))))
            if edges.filter("moved").isEmpty():
                return materialize(
                    edges.select(
                        F.col("high").alias("node"), F.col("low").alias("root")
                    ),
                    "roots",
                )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_min_edge = F.col("low") == F.col("least")
    return (
        join_lookup(edges, _min_neighbours(edges), ["high"], "inner")
        .groupBy(
            F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | ~is_min_edge).alias("moved"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
