"""Skew-safe lag and running aggregates over each key's ordered rows.

A window partitioned only by key sends all rows of a hot key to one task. Here each key's rows are split into
consecutive *slices*, such as minutes. Windows run within each slice, and only the boundary rows are shuffled to
one task to carry values between slices. The input is read once and no join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import MINUTE_MS, window_start

SLICE_COLUMN = "_slice"
_SLICES_PER_CORE = 16


class RunningAggregate(NamedTuple):
    """A running aggregate of `column`: `aggregate` reduces many values and `combine` merges two partial results."""

    column: str
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.max, F.greatest)


def running_sum(column: str) -> RunningAggregate:
    """Return a cumulative sum that starts at 0."""
    return RunningAggregate(
        column,
        F.sum,
        lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def running_last(column: str) -> RunningAggregate:
    """Return an aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        column,
        lambda value: F.last(value, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def sliced_by_time(rows: DataFrame, time: str, length_ms: int = MINUTE_MS) -> DataFrame:
    """Slice rows into tumbling windows on `time` (epoch ms). The time range, not row count, bounds the slice count."""
    return rows.withColumn(SLICE_COLUMN, window_start(time, length_ms))


def sliced_evenly(
    rows: DataFrame, position: str, like: DataFrame | None = None
) -> DataFrame:
    """Slice rows at quantiles of the unique numeric column `position`. Pass `like` to use a cheaper quantile source."""
    num_slices = rows.sparkSession.sparkContext.defaultParallelism * _SLICES_PER_CORE
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = (rows if like is None else like).approxQuantile(
        position, probabilities, 0.5 / num_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(
        splits=splits, inputCol=position, outputCol=SLICE_COLUMN
    ).transform(rows)


def with_previous(
    sliced_df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add `previous`: the value of `column` in the key's preceding row, or null for its first row."""
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    flagged_df = sliced_df.withColumns(
        {
            "previous": F.lag(column).over(slice_window),
            "_opens": F.lag(SLICE_COLUMN).over(slice_window).isNull(),
            "_closes": F.lead(SLICE_COLUMN).over(slice_window).isNull(),
        }
    )
    boundary_window = Window.partitionBy(
        *keys, lane(F.col("_opens") | F.col("_closes"))
    ).orderBy(*order)
    previous = F.when(F.col("_opens"), F.lag(column).over(boundary_window)).otherwise(
        F.col("previous")
    )
    return flagged_df.withColumn("previous", previous).drop(
        SLICE_COLUMN, "_opens", "_closes"
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    keep: Column | None = None,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed over the key's preceding rows, excluding the current row.

    All rows contribute, but only those that satisfy `keep` are returned; the rest are filtered out early.
    """
    keep = F.lit(True) if keep is None else keep
    is_slice_end = F.col("_closes")
    slice_partition = Window.partitionBy(*keys, SLICE_COLUMN)
    slice_window = slice_partition.orderBy(*order)
    preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*keys, lane(is_slice_end))
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    partial_exprs = {"_closes": F.lead(SLICE_COLUMN).over(slice_window).isNull()}
    carry_exprs = {}
    final_exprs = {}
    for name, (column, aggregate, combine) in aggregates.items():
        carry_column = f"_carry_{name}"
        partial_exprs[name] = aggregate(F.col(column)).over(preceding_rows)
        slice_total = combine(F.col(name), F.col(column))
        carry_exprs[carry_column] = F.when(
            is_slice_end, aggregate(slice_total).over(preceding_slices)
        )
        final_exprs[name] = combine(
            F.first(carry_column, ignorenulls=True).over(slice_partition), F.col(name)
        )

    aggregated_df = (
        sliced_df.withColumns(partial_exprs)
        .filter(keep | is_slice_end)
        .withColumns(carry_exprs)
        .withColumns(final_exprs)
    )
    return aggregated_df.filter(keep).drop(SLICE_COLUMN, "_closes", *carry_exprs)


def lane(is_boundary: Column) -> Column:
    """Return a partition key that groups a key's boundary rows together and leaves the rest partitioned by slice."""
    return F.when(~is_boundary, F.col(SLICE_COLUMN))
