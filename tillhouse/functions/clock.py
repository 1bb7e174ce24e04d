"""Shop-local time (UTC+8) and tumbling window expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import as_column, epoch_ms, cast_if_matches

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SHOP_OFFSET_HOURS = 8
_EPOCH_IN_SHOP_TIME = f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL {SHOP_OFFSET_HOURS} HOURS"


def to_shop_date(ts_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a shop-local date."""
    return F.date_from_unix_date(
        F.floor((as_column(ts_ms) + SHOP_OFFSET_HOURS * HOUR_MS) / DAY_MS)
    )


def format_shop_date(ts_ms: Column | str) -> Column:
    """Format epoch milliseconds as yyyy-MM-dd in shop-local time."""
    return to_shop_date(ts_ms).cast("string")


def format_partition_date(ts_ms: Column | str) -> Column:
    """Format epoch milliseconds as yyyyMMdd in shop-local time."""
    return F.replace(format_shop_date(ts_ms), F.lit("-"))


def format_shop_time(ts_ms: Column | str) -> Column:
    """Format epoch milliseconds as yyyy-MM-dd HH:mm:ss in shop-local time."""
    elapsed = F.expr("INTERVAL 1 SECOND") * F.floor(as_column(ts_ms) / SECOND_MS)
    return (F.expr(_EPOCH_IN_SHOP_TIME) + elapsed).cast("string")


def to_epoch_ms(shop_timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in shop-local time to epoch milliseconds."""
    seconds = (as_column(shop_timestamp) - F.expr(_EPOCH_IN_SHOP_TIME)).cast(
        "decimal(20,6)"
    )
    return F.floor(seconds * SECOND_MS).cast("bigint")


def time_field(text: Column | str) -> Column:
    """Parse a database timestamp, sent as epoch ms or shop-local yyyy-MM-dd HH:mm:ss, into epoch milliseconds."""
    shop_timestamp = cast_if_matches(
        text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "timestamp_ntz"
    )
    return F.coalesce(epoch_ms(text), to_epoch_ms(shop_timestamp))


def window_start(ts_ms: Column | str, length_ms: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `ts_ms`."""
    ts_ms = as_column(ts_ms)
    return ts_ms - F.pmod(ts_ms, F.lit(length_ms))


def window_columns(start_ms: Column | str, length_ms: int) -> dict[str, Column]:
    """Return the window columns used by summary tables: `stt` (start), `edt` (end) and `cur_date` (date)."""
    start_ms = as_column(start_ms)
    return {
        "stt": format_shop_time(start_ms),
        "edt": format_shop_time(start_ms + length_ms),
        "cur_date": format_shop_date(start_ms),
    }
