"""Lookup, as-of and interval joins.

None of these uses a broadcast hint. Spark broadcasts a side that is below the configured size threshold, and
otherwise shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import window_start
from tillhouse.operators.ordered import (
    running_last,
    sliced_by_time,
    with_running_aggregates,
)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join facts to a lookup table that has one or a few rows per key. Null keys never match.

    AQE skew join handling applies only if both sides come directly from a shuffle, but a lookup already
    grouped by the join key would skip its shuffle. Adding the keys' hash as a join key forces that shuffle.
    """
    hash_column = "_key_hash"
    existing_columns = {column.lower() for column in facts.columns}
    while hash_column in existing_columns:
        hash_column += "_"
    hashed_facts = facts.withColumn(hash_column, F.hash(*keys))
    return hashed_facts.join(
        lookup.withColumn(hash_column, F.hash(*keys)), [*keys, hash_column], how
    ).drop(hash_column)


def null_safe_semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` that match a row of `right` on all of `right`'s columns, using null-safe equality."""
    aliases = {column: f"_wanted_{column}" for column in right.columns}
    conditions = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    return left.join(
        right.distinct().withColumnsRenamed(aliases), conditions, "left_semi"
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    version_time: str,
    output_column: str,
) -> DataFrame:
    """Add the struct `output_column` with the key's latest version at or before each fact, or null if there is none.

    `versions` must have at most one row per key and time. The two sides are unioned in time order and versions
    are forward-filled, so the cost is linear regardless of how many facts and versions share a key.
    """
    attributes = [column for column in versions.columns if column not in keys]
    version_rows = versions.dropna(subset=[*keys, version_time]).select(
        *keys,
        F.col(version_time).alias("_time"),
        F.lit(False).alias("_is_fact"),
        F.struct(*attributes).alias("_version"),
    )
    fact_rows = facts.withColumns({"_time": F.col(fact_time), "_is_fact": F.lit(True)})
    timeline = sliced_by_time(
        fact_rows.unionByName(version_rows, allowMissingColumns=True), "_time"
    )
    forward_filled = with_running_aggregates(
        timeline,
        keys,
        ["_time", "_is_fact"],
        {output_column: running_last("_version")},
        keep=F.col("_is_fact"),
    )
    return forward_filled.select(*facts.columns, output_column)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    before_ms: int,
    after_ms: int,
) -> DataFrame:
    """Join on `keys` where `right_time` is between `left_time - before_ms` and `left_time + after_ms`, inclusive.

    Time is split into bins as wide as the interval, and the bin is added to the join key. Each left row is then
    compared with at most two bins rather than the key's full history, and a hot key is spread across its bins.
    """
    bin_width = before_ms + after_ms + 1
    if bin_width <= 0:
        raise ValueError("the interval ends before it starts")
    earliest = F.col(left_time) - before_ms
    latest = F.col(left_time) + after_ms
    bins = F.array_distinct(
        F.array(window_start(earliest, bin_width), window_start(latest, bin_width))
    )
    binned_left = left.withColumn("_band", F.explode(bins))
    binned_right = right.withColumn("_band", window_start(right_time, bin_width))
    pairs = binned_left.join(binned_right, [*keys, "_band"])
    return pairs.filter(F.col(right_time).between(earliest, latest)).drop("_band")
