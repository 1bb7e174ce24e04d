"""Frequent items in bounded space, using the mergeable Misra-Gries summary (Agarwal et al., PODS 2012).

A summary has the columns `item` and `count`. It holds at most `capacity` counters, plus a row with a null item
for the exact total count. Counters never overestimate, and underestimate by at most total / (capacity + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarise(
    items: DataFrame, capacity: int, previous_summary: DataFrame | None = None
) -> DataFrame:
    """Build a summary of the single-column DataFrame `items`, merged with `previous_summary` if given."""
    occurrences = items.toDF("item").dropna()
    counts = occurrences.selectExpr("explode(array(item, NULL)) AS item", "1L AS count")
    if previous_summary is not None:
        counts = counts.unionByName(previous_summary)
    # Take the total, the retained counters and the largest evicted counter, whose count is subtracted from the others.
    row_limit = capacity + 2
    top_counts = (
        counts.groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "item")
        .limit(row_limit)
    )
    collected = top_counts.agg(
        F.collect_list(F.struct("item", "count")).alias("counters"),
        F.when(F.count("*") == row_limit, F.min("count")).otherwise(0).alias("cut"),
    )
    decremented = collected.select(F.inline("counters"), "cut").selectExpr(
        "item", "if(item IS NULL, count, count - cut) AS count"
    )
    return decremented.filter("count > 0")


def find_frequent_items(
    summary: DataFrame, min_support: float, capacity: int
) -> DataFrame:
    """Return `item`, `count` and `total` for every item whose relative frequency may be at least `min_support`."""
    counters = summary.filter("item IS NOT NULL").withColumn(
        "total", summary.agg(F.max("count")).scalar()
    )
    return counters.filter(
        F.col("count") >= F.col("total") * (min_support - 1 / (capacity + 1))
    )
