"""Null-safe parsing of raw message strings into typed columns. Invalid values become null and never fail a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(16,2)"
MONEY_TOTAL_TYPE = "decimal(26,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type` if it fully matches `pattern`, otherwise return null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def whole_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer, returning null if it is malformed or overflows `data_type`."""
    return cast_if_matches(text, r"-?\d+", data_type)


def epoch_ms(text: Column | str) -> Column:
    """Parse a Unix timestamp in milliseconds with 1 to 13 digits."""
    return cast_if_matches(text, r"\d{1,13}", "bigint")


def money(text: Column | str) -> Column:
    """Parse a monetary amount as a decimal, rounded half up to two decimal places."""
    return cast_if_matches(text, r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d{1,3})?", MONEY_TYPE)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts as exact decimals, returning 0 if there are no non-null values."""
    return total(amount, MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, since a long chain can be too deep for the query planner."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )
