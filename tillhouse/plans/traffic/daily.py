"""Batch job that builds the traffic warehouse layer by layer: fact tables, window summary and daily report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date
from tillhouse.functions.values import safe_divide, total
from tillhouse.plans.traffic.facts import (
    BRANCHES,
    PAGES,
    add_event_date,
    get_invalid_messages,
    parse_log_for_split,
    get_valid_events,
)
from tillhouse.plans.traffic.new_visitors import (
    FIRST_EVENT_COLUMNS,
    first_events,
    repair_new_visitor_flag,
)
from tillhouse.plans.traffic.windows import aggregate_audience_windows
from tillhouse.session import ScratchSpace, run_concurrently
from tillhouse.sources.tables import read_topic
from tillhouse.sources.warehouse import Warehouse


def build_channel_report(windows: DataFrame) -> DataFrame:
    """Roll up the window summary by day and channel."""
    daily_totals = windows.groupBy("cur_date", "ch").agg(
        total("uv_ct").alias("uv_ct"),
        total(F.when(F.col("is_new") == "1", F.col("uv_ct"))).alias("new_uv_ct"),
        *(total(name).alias(name) for name in ("sv_ct", "pv_ct", "dur_sum")),
    )
    return daily_totals.withColumn("pages_per_session", safe_divide("pv_ct", "sv_ct"))


def warehouse_traffic_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Build the traffic layers from the raw log, and return the daily report per channel.

    Each layer reads the stored output of the previous one. Only the partitions from `first_date` to `last_date`
    (yyyy-MM-dd; all by default) are overwritten, or cleared if they have no input. Identifying new devices needs
    the full log, so rows outside the range are staged with only the columns needed to find first events.
    """
    warehouse = Warehouse(spark, output)
    first_date, last_date = first_date or "0001-01-01", last_date or "9999-12-31"
    in_date_range = F.col("cur_date").between(first_date, last_date)

    def overwrite_partitions(table: str, df: DataFrame) -> DataFrame:
        return warehouse.replace_partitions(
            table,
            df.filter(in_date_range),
            "cur_date",
            covering=lambda date: first_date <= date <= last_date,
        )

    parsed = parse_log_for_split(read_topic(spark, source, "topic_log"))
    partition_ts_ms = F.when(F.isnull("reason"), F.col("ts")).otherwise(
        F.col("append_ms")
    )
    needs_details = format_shop_date(partition_ts_ms).between(first_date, last_date)
    details = {
        name: F.when(needs_details, F.col(name))
        for name in parsed.drop(*FIRST_EVENT_COLUMNS, "reason").columns
    }
    with ScratchSpace(spark, "parsed-log") as scratch:
        parsed = scratch.store(parsed.withColumns(details))
        valid_events = get_valid_events(parsed)
        repaired = repair_new_visitor_flag(
            valid_events.filter(in_date_range),
            scratch.store(first_events(valid_events)),
        )
        tables = {
            branch.table: add_event_date(branch.rows(repaired)) for branch in BRANCHES
        }
        tables["dwd_traffic_dirty"] = get_invalid_messages(parsed).withColumn(
            "cur_date", format_shop_date("append_ms")
        )
        stored = run_concurrently(
            spark,
            *(partial(overwrite_partitions, table, df) for table, df in tables.items()),
        )
    pages = dict(zip(tables, stored, strict=True))[PAGES.table]

    windows = overwrite_partitions(
        "dws_traffic_audience", aggregate_audience_windows(pages.filter(in_date_range))
    )
    return overwrite_partitions(
        "ads_traffic_daily", build_channel_report(windows.filter(in_date_range))
    )
