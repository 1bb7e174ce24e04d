"""Split the app log into fact tables: pages, starts, errors, displays and actions.

The branches overlap: an event with an error is also a start or a page view. Redelivered messages are not
deduplicated. In all tables `is_new` is repaired as described in `new_visitors`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date
from tillhouse.functions.values import epoch_ms
from tillhouse.plans.traffic.new_visitors import (
    NewVisitorRepair,
    first_events,
    repair_new_visitor_flag,
)
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.events import events, prefilter_by_keywords, validate_events
from tillhouse.sources.tables import read_topic, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import AppendTable, UpsertTable, open_table

VISITOR_COLUMNS = ("uid", "is_new", "vc", "ch", "ar")
_PAGE_COLUMNS = ("page_id", "last_page_id", "item", "item_type", "during_time")
_START_COLUMNS = ("entry", "loading_time", "open_ad_id")
_ERROR_COLUMNS = ("page_id", "entry", "error_code", "error_msg")
_RAW_MESSAGE_COLUMNS = ("append_ms", "device_key", "payload")


@dataclass(frozen=True)
class Branch:
    """Defines a fact table with one row per event matching `condition`, or per element of its `array` column.

    `needs` lists the required event columns, and `details` returns the output columns added to the visitor columns.
    When streamed, the table also carries the event columns in `for_followers` for downstream jobs, and is sorted
    by `filter_on`, the columns that its readers filter on.
    """

    name: str
    condition: str
    needs: Sequence[str]
    details: Callable[[], Sequence[Column | str]]
    array: str | None = None
    for_followers: Sequence[str] = ()
    filter_on: Sequence[str] = ()

    @property
    def table(self) -> str:
        return f"dwd_traffic_{self.name}"

    @property
    def keys(self) -> list[str]:
        return ["msg_seq", "element_no"] if self.array else ["msg_seq"]

    def rows(self, repaired_events: DataFrame, *extra_columns: str) -> DataFrame:
        df = repaired_events.filter(self.condition)
        if self.array:
            df = df.select("*", F.posexplode(self.array).alias("element_no", "element"))
            df = df.withColumn("element", F.from_json("element", "MAP<STRING, STRING>"))
        return df.select(
            *self.keys, "mid", *VISITOR_COLUMNS, *self.details(), "ts", *extra_columns
        )


PAGES = Branch(
    "page",
    "NOT is_start",
    ("is_start", *_PAGE_COLUMNS),
    lambda: _PAGE_COLUMNS,
    for_followers=("append_ms", "is_correction"),
    filter_on=("page_id", "last_page_id"),
)
STARTS = Branch(
    "start", "is_start", ("is_start", *_START_COLUMNS), lambda: _START_COLUMNS
)
ERRORS = Branch(
    "err", "has_error", ("has_error", *_ERROR_COLUMNS), lambda: _ERROR_COLUMNS
)
DISPLAYS = Branch(
    "display",
    "NOT is_start",
    ("is_start", "page_id", "item", "displays"),
    lambda: [
        "page_id",
        F.col("item").alias("page_item"),
        "element.item",
        "element.item_type",
        "element.pos_id",
    ],
    array="displays",
)
ACTIONS = Branch(
    "action",
    "NOT is_start",
    ("is_start", "page_id", "actions"),
    lambda: [
        "page_id",
        "element.action_id",
        "element.item",
        "element.item_type",
        epoch_ms("element.ts").alias("action_ts"),
    ],
    array="actions",
)
BRANCHES = (PAGES, STARTS, ERRORS, DISPLAYS, ACTIONS)


def add_event_date(df: DataFrame) -> DataFrame:
    """Add the event date as `cur_date`, the partition column of the fact tables."""
    return df.withColumn("cur_date", format_shop_date("ts"))


def parse_log_for_split(log: DataFrame) -> DataFrame:
    """Parse non-null messages into the columns the branches require. Only invalid messages keep their raw payload."""
    required_columns = dict.fromkeys(
        column for branch in BRANCHES for column in branch.needs
    )
    parsed = validate_events(
        log, *VISITOR_COLUMNS, *required_columns, *_RAW_MESSAGE_COLUMNS
    )
    return parsed.withColumn("payload", F.when(F.isnotnull("reason"), F.col("payload")))


def get_valid_events(parsed: DataFrame) -> DataFrame:
    return add_event_date(
        parsed.filter("reason IS NULL").drop("reason", "device_key", "payload")
    )


def get_invalid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select(
        "msg_seq", "append_ms", "device_key", "reason", "payload"
    )


class LogSplitter(StreamJob):
    """Parses the log once and writes all five fact tables, plus the invalid messages with their raw payload."""

    name = "dwd_traffic"
    reuses_batch = True

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._repair = NewVisitorRepair(self)
        self.dirty = AppendTable(self.spark, f"{self.output_path()}/dirty")
        self.facts = {
            branch: UpsertTable(
                self.spark,
                f"{self.output_path()}/{branch.name}",
                ["cur_date", *branch.keys],
                partition_by="cur_date",
                sort_by=branch.filter_on,
                internal=branch.for_followers,
            )
            for branch in BRANCHES
        }

    def decode(self, stream: DataFrame) -> DataFrame:
        return parse_log_for_split(stream)

    def process(self, batch: DataFrame, version: int) -> None:
        with self._repair.applied(version, get_valid_events(batch)) as repaired:
            run_concurrently(
                self.spark,
                partial(self.dirty.append, version, get_invalid_messages(batch)),
                *(
                    partial(
                        table.upsert,
                        version,
                        add_event_date(branch.rows(repaired, *branch.for_followers)),
                    )
                    for branch, table in self.facts.items()
                ),
            )

    def result(self) -> DataFrame:
        outputs = [self.dirty.read().select(F.lit("dirty").alias("branch"), "msg_seq")]
        for branch, table in self.facts.items():
            outputs.append(
                table.read().select(
                    F.lit(branch.name).alias("branch"),
                    *branch.keys,
                    "mid",
                    "is_new",
                    "ts",
                )
            )
        records = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), outputs
        )
        return records.fillna({"element_no": 0}).select(
            "branch", "msg_seq", "element_no", "mid", "is_new", "ts"
        )


def read_page_stream(
    spark: SparkSession, source: str, pages: str | None = None
) -> DataFrame:
    """Stream the page fact table that another job maintains at the path `pages`, or the raw log if no path is given."""
    return (
        open_table(spark, pages).stream()
        if pages
        else stream_topic(spark, source, "topic_log")
    )


def dwd_base_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate, repair and split the log stream, and return one row per record across all output tables."""
    return LogSplitter(Warehouse(spark, output)).catch_up(
        stream_topic(spark, source, "topic_log")
    )


def rebuild_fact_table(branch: Branch, log: DataFrame, keyword: str) -> DataFrame:
    """Rebuild one fact table from the full log. Only messages that contain `keyword` are fully parsed."""
    candidates = events(
        prefilter_by_keywords(log, keyword), *VISITOR_COLUMNS, *branch.needs
    )
    return branch.rows(
        repair_new_visitor_flag(candidates, first_events(events(log, "is_new")))
    )


def dwd_traffic_page(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the page-view facts, overwriting the date partitions that the log covers."""
    # Nearly all events are page views, so materializing the parsed log is cheaper than a second scan for first events.
    parsed = materialize(
        events(read_topic(spark, source, "topic_log"), *VISITOR_COLUMNS, *PAGES.needs),
        "parsed-log",
    )
    pages = add_event_date(
        PAGES.rows(repair_new_visitor_flag(parsed, first_events(parsed)))
    )
    return (
        Warehouse(spark, output)
        .replace_partitions(PAGES.table, pages, "cur_date")
        .drop("cur_date")
    )


def dwd_traffic_start(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the app-start facts, with the entry point and loading time of each start."""
    return rebuild_fact_table(STARTS, read_topic(spark, source, "topic_log"), "start")


def dwd_traffic_err(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the app-error facts, with the page or app start where each error occurred."""
    return rebuild_fact_table(ERRORS, read_topic(spark, source, "topic_log"), "err")


def dwd_traffic_display(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the impression facts: one row for every item shown on a page."""
    return rebuild_fact_table(
        DISPLAYS, read_topic(spark, source, "topic_log"), "displays"
    )


def dwd_traffic_action(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the action facts: one row for every action taken on a page."""
    return rebuild_fact_table(
        ACTIONS, read_topic(spark, source, "topic_log"), "actions"
    )


def log_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """List the messages that fail validation, with the reason: 'not_object', 'no_device' or 'no_time'."""
    return get_invalid_messages(
        validate_events(read_topic(spark, source, "topic_log"), *_RAW_MESSAGE_COLUMNS)
    )
