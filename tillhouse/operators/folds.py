"""Reducers that deduplicate or aggregate a DataFrame to one row per key.

A *reducer* preserves its input columns and is idempotent. This lets Spark partially aggregate a hot key
before the shuffle, and lets a streaming job reduce each micro-batch independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]
Aggregate = Callable[[str], Column]


def keep_last_by(*order: str, **aggregates: Aggregate) -> Reducer:
    """Return a reducer that keeps the last row by `order`. Columns in `aggregates` are aggregated instead."""
    return _make_row_reducer(F.max_by, order, aggregates)


def keep_first_by(*order: str, **aggregates: Aggregate) -> Reducer:
    """Return a reducer that keeps the first row by `order`. Columns in `aggregates` are aggregated instead."""
    return _make_row_reducer(F.min_by, order, aggregates)


def aggregate_columns(**aggregates: Aggregate) -> Reducer:
    """Return a reducer that applies an aggregate function to each column, such as `ts=F.min`."""

    def reduce_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(*_build_aggregate_exprs(aggregates))

    return reduce_by_key


def _make_row_reducer(
    selector: Callable[..., Column],
    order: Sequence[str],
    aggregates: dict[str, Aggregate],
) -> Reducer:
    def reduce_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        value_columns = [
            column
            for column in df.columns
            if column not in keys and column not in aggregates
        ]
        selected_row = selector(F.struct(*value_columns), F.struct(*order)).alias(
            "_picked"
        )
        return (
            df.groupBy(*keys)
            .agg(selected_row, *_build_aggregate_exprs(aggregates))
            .select(*keys, "_picked.*", *aggregates)
        )

    return reduce_by_key


def _build_aggregate_exprs(aggregates: dict[str, Aggregate]) -> list[Column]:
    return [aggregate(column).alias(column) for column, aggregate in aggregates.items()]


keep_latest_change = keep_last_by("position")
