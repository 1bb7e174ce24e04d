"""An exact median that, unlike Spark's built-in, doesn't collect all distinct values in one task."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import (
    running_sum,
    sliced_evenly,
    with_running_aggregates,
)
from tillhouse.session import cached


def upper_median(df: DataFrame, column: str) -> Any:
    """Return the median of a numeric column, taking the upper middle value for an even count, or None if empty.

    A value in the column is below the true median if and only if it is below the upper median.
    """
    with cached(df.dropna(subset=[column]).groupBy(column).count()) as counts:
        ranked = with_running_aggregates(
            sliced_evenly(counts, column),
            [],
            [column],
            {"smaller": running_sum("count")},
        )
        total_count = counts.agg(F.sum("count")).scalar()
        return (
            ranked.filter(2 * F.col("smaller") <= total_count)
            .agg(F.max(column))
            .first()[0]
        )
