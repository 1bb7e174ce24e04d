"""Parse events from the app log.

An *event* is a JSON object with a device ID (`common.mid`) and a timestamp (`ts`). It is an app start if it has a
`start` object, and a *page view* otherwise. Events are ordered by event time, then arrival order. Only the
columns that the caller requests are parsed. All functions support batch and streaming DataFrames.
Functions that select page views also accept a stream of the page fact table in place of the raw log.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_text import may_contain_words, with_parsed_object
from tillhouse.functions.values import epoch_ms, null_if_empty, whole_number

EVENT_ORDER = ("ts", "msg_seq")

# Maps each output column to its (section, field) path in the event JSON.
_FIELD_PATHS = {
    "mid": ("common", "mid"),
    "uid": ("common", "uid"),
    "is_new": ("common", "is_new"),
    "vc": ("common", "vc"),
    "ch": ("common", "ch"),
    "ar": ("common", "ar"),
    "page_id": ("page", "page_id"),
    "last_page_id": ("page", "last_page_id"),
    "item": ("page", "item"),
    "item_type": ("page", "item_type"),
    "during_time": ("page", "during_time"),
    "entry": ("start", "entry"),
    "loading_time": ("start", "loading_time"),
    "open_ad_id": ("start", "open_ad_id"),
    "error_code": ("err", "error_code"),
    "error_msg": ("err", "msg"),
}
_DURATION_FIELDS = ("during_time", "loading_time")
# Flags for whether a section is present. Each maps to one field, so that the section is included in the schema.
_SECTION_FLAGS = {
    "is_start": _FIELD_PATHS["entry"],
    "has_error": _FIELD_PATHS["error_code"],
}
# Array elements are kept as raw JSON strings, so one malformed element doesn't invalidate the others.
_ARRAY_FIELDS = ("displays", "actions")


def validate_events(log: DataFrame, *columns: str) -> DataFrame:
    """Parse every non-null message into msg_seq, mid, ts, `columns` and a rejection `reason` (null if valid)."""
    parsed = with_parsed_object(
        log.filter("payload IS NOT NULL"),
        F.col("payload"),
        _schema(columns),
        "event",
        partial(_has_fraction, columns),
    )
    ts = epoch_ms("event.ts")
    reason = (
        F.when(F.isnull("event"), "not_object")
        .when(null_if_empty("event.common.mid").isNull(), "no_device")
        .when(ts.isNull(), "no_time")
    )
    return parsed.select(
        "msg_seq",
        _event_column("mid"),
        ts.alias("ts"),
        *map(_event_column, columns),
        reason.alias("reason"),
    )


def events(log: DataFrame, *columns: str) -> DataFrame:
    """Return the valid events with msg_seq, mid, ts and `columns`, which may include columns of the topic."""
    return validate_events(log, *columns).filter("reason IS NULL").drop("reason")


def is_page_fact(log: DataFrame) -> bool:
    return "is_correction" in log.columns


def page_views(log: DataFrame, *columns: str) -> DataFrame:
    """Return the events that aren't app starts, excluding the correction rows of the page fact table."""
    if is_page_fact(log):
        return log.filter("NOT is_correction").select("msg_seq", "mid", "ts", *columns)
    return events(log, "is_start", *columns).filter("NOT is_start").drop("is_start")


def get_page_views(
    log: DataFrame, *page_ids: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the views of the given pages, including their `page_id`."""
    return page_views(
        prefilter_by_keywords(log, *page_ids), "page_id", *columns
    ).filter(F.col("page_id").isin(*page_ids))


def get_search_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return the views of search result pages, with the search query in `item`."""
    views = page_views(
        prefilter_by_keywords(log, "keyword"),
        "last_page_id",
        "item_type",
        "item",
        *columns,
    )
    searches = views.filter(
        "last_page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL"
    )
    return searches.drop("last_page_id", "item_type")


def get_login_events(log: DataFrame) -> DataFrame:
    """Return the page views that count as logins: those with a `uid` that follow the login page or start a session."""
    views = page_views(prefilter_by_keywords(log, "uid"), "uid", "last_page_id")
    return views.filter(
        "uid != '' AND (last_page_id IS NULL OR last_page_id IN ('', 'login'))"
    ).drop("last_page_id")


def prefilter_by_keywords(log: DataFrame, *keywords: str) -> DataFrame:
    """Drop the raw messages that can't contain any of `keywords`, without parsing them."""
    return (
        log
        if is_page_fact(log)
        else log.filter(may_contain_words(F.col("payload"), keywords))
    )


def is_entry() -> Column:
    """Check whether a page view has no previous page."""
    return null_if_empty("last_page_id").isNull()


def _schema(columns: tuple[str, ...]) -> str:
    sections = defaultdict(set)
    for column in ("mid", *columns):
        if path := _FIELD_PATHS.get(column) or _SECTION_FLAGS.get(column):
            sections[path[0]].add(f"{path[1]} STRING")
    structs = [
        f"{section} STRUCT<{', '.join(sorted(fields))}>"
        for section, fields in sections.items()
    ]
    arrays = [
        f"{column} ARRAY<STRING>" for column in columns if column in _ARRAY_FIELDS
    ]
    return ", ".join(["ts STRING", *structs, *arrays])


def _has_fraction(columns: tuple[str, ...], event: Column) -> Column:
    """Check whether any requested value may have been sent as a JSON number with a fraction or an exponent."""
    values = [
        event[section][name]
        for section, name in filter(None, map(_FIELD_PATHS.get, ("mid", *columns)))
    ]
    conditions = [
        value.contains(".") & value.rlike(r"\A-?\d+\.\d+(E-?\d+)?\z")
        for value in values
    ]
    conditions += [
        F.exists(event[name], lambda element: element.contains("."))
        for name in columns
        if name in _ARRAY_FIELDS
    ]
    return reduce(or_, conditions)


def _event_column(name: str) -> Column:
    if name in _SECTION_FLAGS:
        return F.expr(f"event.{_SECTION_FLAGS[name][0]} IS NOT NULL AS {name}")
    if name in _FIELD_PATHS:
        path = "event.{}.{}".format(*_FIELD_PATHS[name])
        return (
            whole_number(path).alias(name)
            if name in _DURATION_FIELDS
            else F.expr(f"{path} AS {name}")
        )
    return F.col(f"event.{name}" if name in _ARRAY_FIELDS else name)
