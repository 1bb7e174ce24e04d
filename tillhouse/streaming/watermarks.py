"""Watermark-based streaming operators that drop late rows to keep state bounded.

A watermark trails the maximum event time by a configured delay. Once it passes the end of a window, Spark evicts
the window from the state store and drops any late rows for it. A single far-future timestamp could therefore close
all windows permanently, so rows whose event time is more than a minute after their ingestion time are filtered out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import MINUTE_MS, SHOP_OFFSET_HOURS, window_columns
from tillhouse.operators.folds import Reducer
from tillhouse.operators.joins import interval_join

EVENT_TIME = "event_time"


def exceeds_clock_skew(time_col: str) -> Column:
    """Return whether `time_col` (epoch ms) is more than a minute ahead of the ingestion time, `append_ms`."""
    return (F.col(time_col) > F.col("append_ms") + MINUTE_MS).eqNullSafe(True)


def with_event_time_watermark(
    stream_df: DataFrame, time_col: str, delay_ms: int, output_col: str = EVENT_TIME
) -> DataFrame:
    """Add `time_col` (epoch ms) as the timestamp `output_col`, watermarked by `delay_ms`, and drop `append_ms`."""
    valid_df = stream_df.dropna(subset=[time_col]).filter(~exceeds_clock_skew(time_col))
    timestamped_df = valid_df.withColumn(output_col, F.timestamp_millis(time_col)).drop(
        "append_ms"
    )
    return timestamped_df.withWatermark(output_col, f"{delay_ms} milliseconds")


def aggregate_tumbling_windows(
    stream_df: DataFrame,
    window_ms: int,
    group_cols: Sequence[str],
    *,
    held_windows: int = 0,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate a watermarked stream over tumbling windows, labelled with `stt`, `edt` and `cur_date`.

    `held_windows` is the number of windows by which an upstream operator has shifted the event time forward.
    """
    grouped = stream_df.groupBy(
        F.window(EVENT_TIME, f"{window_ms} milliseconds"), *group_cols
    )
    aggregated_df = grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    window_cols = window_columns(
        F.unix_millis("window.start") - held_windows * window_ms, window_ms
    )
    return aggregated_df.withColumns(window_cols).select(
        *window_cols, *group_cols, *aggregates
    )


def debounce_by_key(
    stream_df: DataFrame, gap_ms: int, keys: Sequence[str], reducer: Reducer
) -> DataFrame:
    """Reduce each key's rows to one per session, where consecutive rows are at most `gap_ms` apart.

    The result is emitted when the session closes, with an event time `gap_ms` after that of the last row.
    """
    session = F.session_window(EVENT_TIME, f"{gap_ms * 1000 + 1} microseconds")
    reduced_df = reducer(
        stream_df.withColumn("session", session).drop(EVENT_TIME), ["session", *keys]
    )
    return reduced_df.withColumn(EVENT_TIME, F.window_time("session")).drop("session")


def deduplicate_daily(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once per shop-local day, with the earliest `ts` from its first batch. Use in update mode.

    Unlike `dropDuplicates`, an aggregation reduces hot keys before the shuffle and picks the row deterministically.
    """
    day_window = F.window(EVENT_TIME, "1 day", startTime=f"{-SHOP_OFFSET_HOURS} hours")
    first_seen_df = (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(day_window, *keys)
        .agg(
            F.min(F.struct("batch_time", F.unix_millis(EVENT_TIME).alias("ts"))).alias(
                "first"
            ),
            F.max("batch_time").alias("last_batch_time"),
        )
    )
    return first_seen_df.filter("first.batch_time = last_batch_time").select(
        *keys, "first.ts"
    )


def interval_join_streams(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    within_ms: int,
    delay_ms: int,
) -> DataFrame:
    """Join rows with equal keys at most `within_ms` apart. A row stays in state only while it can still match."""
    joined_df = interval_join(
        with_event_time_watermark(left_df, left_time_col, delay_ms, "_left_at"),
        with_event_time_watermark(right_df, right_time_col, delay_ms, "_right_at"),
        keys,
        left_time_col,
        right_time_col,
        within_ms,
        within_ms,
    )
    # This filter removes no rows. Spark needs a range condition on the two event times to know when to evict state.
    interval = f"INTERVAL {within_ms} MILLISECONDS"
    bounded_df = joined_df.filter(
        f"_right_at >= _left_at - {interval} AND _right_at <= _left_at + {interval}"
    )
    return bounded_df.drop("_left_at", "_right_at")
