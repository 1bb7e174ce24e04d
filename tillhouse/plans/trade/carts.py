"""Shopping cart jobs: add-to-cart events, unique user counts, the cart state lake table, and conversion rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND_MS, format_partition_date, time_field
from tillhouse.functions.values import safe_divide, whole_number
from tillhouse.operators.folds import keep_latest_change
from tillhouse.sources.changes import parse_changes, field, fields
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.summaries import DailyDistinctCountJob, WindowSummarySpec
from tillhouse.streaming.tables import AppendTable, UpsertTable, open_table

_CART_DAY_KEYS = ["id", "ds"]
_CART_STATE_COLUMNS = (
    "is_ordered",
    "sku_num",
    "create_time",
    "user_id",
    "sku_id",
    "sku_name",
    "operate_time",
)


def is_cart_addition() -> Column:
    """Return a predicate matching cart inserts, and updates that do not decrease the quantity."""
    return (F.col("op") == "c") | (
        whole_number("after.sku_num") >= whole_number("before.sku_num")
    )


def extract_cart_additions(
    topic: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract cart additions from the CDC topic, with the quantity added as `sku_num`."""
    old_qty, new_qty = (
        whole_number(f"{image}.sku_num") for image in ("before", "after")
    )
    is_insert = F.col("op") == "c"
    changes = parse_changes(topic, "cart_info", ops="cu", keep=extra_cols).filter(
        is_cart_addition()
    )
    additions = changes.select(
        "msg_seq",
        *fields("id", "user_id", "sku_id"),
        F.when(is_insert, new_qty)
        .otherwise(F.try_subtract(new_qty, old_qty))
        .try_cast("int")
        .alias("sku_num"),
        F.col("commit_ms").alias("ts_ms"),
        "position",
        *extra_cols,
    )
    return additions.filter("id IS NOT NULL")


class CartAdditions(StreamJob):
    """Append every cart addition to a log, and upsert the latest one per cart into a keyed table."""

    name = "dwd_trade_cart_add"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.log = AppendTable(self.spark, self.output_path(), internal=["position"])
        self.latest = UpsertTable(
            self.spark, self.output_path("latest"), ["id"], internal=["position"]
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return extract_cart_additions(stream)

    def process(self, batch: DataFrame, version: int) -> None:
        self.log.append(version, batch)
        self.latest.merge(version, self.log.written_by(version), keep_latest_change)

    def result(self) -> DataFrame:
        return self.log.read()


def dwd_trade_cart_add(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Derive cart additions with the quantity added; an update that leaves the quantity unchanged yields 0."""
    return CartAdditions(Warehouse(spark, output)).catch_up(
        stream_topic(spark, source, "topic_db")
    )


def dwd_trade_cart_add_latest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest addition per cart by deduplicating the addition log on its primary key."""
    job = CartAdditions(Warehouse(spark, output))
    job.run(stream_topic(spark, source, "topic_db"))
    return job.latest.read()


class CartUserSummary(DailyDistinctCountJob):
    """Count daily unique add-to-cart users, each in the two-second window of their first addition of the day."""

    name = "dws_trade_cart_add_uu_window"
    keys = ("user_id",)
    windows = WindowSummarySpec(2 * SECOND_MS, (), {"cart_add_uu_ct": "bigint"})

    def occurrences(self, stream: DataFrame) -> DataFrame:
        """Return cart additions from either the raw CDC stream or a stream of the stored addition log."""
        additions = (
            extract_cart_additions(stream, ["append_ms"])
            if "payload" in stream.columns
            else stream
        )
        return additions.withColumnRenamed("ts_ms", "ts").dropna(
            subset=["user_id", "ts"]
        )

    def counts(self) -> dict[str, Column]:
        return {"cart_add_uu_ct": F.lit(1)}


def dws_trade_cart_add_uu_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    additions: str | None = None,
) -> DataFrame:
    """Count users making their first cart addition of the day, per two-second window."""
    stream = (
        open_table(spark, additions).stream()
        if additions
        else stream_topic(spark, source, "topic_db")
    )
    return CartUserSummary(Warehouse(spark, output)).catch_up(stream)


def extract_cart_states(topic: DataFrame) -> DataFrame:
    """Extract cart inserts and updates as partial rows. `set_at` holds the CDC position of each non-null value."""

    def int_field_or_zero(name: str, data_type: str) -> Column:
        return F.zeroifnull(whole_number(field(name), data_type)).alias(name)

    rows = parse_changes(topic, "cart_info", ops="cu").select(
        int_field_or_zero("id", "bigint"),
        format_partition_date("ts_ms").alias("ds"),
        "ts_ms",
        int_field_or_zero("is_ordered", "int"),
        int_field_or_zero("sku_num", "int"),
        int_field_or_zero("sku_id", "bigint"),
        *fields("user_id", "sku_name"),
        *(
            time_field(field(name)).alias(name)
            for name in ("create_time", "operate_time")
        ),
        "position",
    )
    set_at = F.struct(
        *(
            F.when(F.isnotnull(name), F.col("position")).alias(name)
            for name in _CART_STATE_COLUMNS
        )
    )
    return rows.select(
        *_CART_DAY_KEYS, "ts_ms", *_CART_STATE_COLUMNS, set_at.alias("set_at")
    )


def latest_known_values(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the lake table's partial rows by key, keeping the latest non-null value of each column."""
    return states.groupBy(*keys).agg(
        F.max("ts_ms").alias("ts_ms"),
        *(F.max_by(name, f"set_at.{name}").alias(name) for name in _CART_STATE_COLUMNS),
        F.struct(
            *(F.max(f"set_at.{name}").alias(name) for name in _CART_STATE_COLUMNS)
        ).alias("set_at"),
    )


class CartLake(StreamJob):
    """Maintain one row per cart and day. Out-of-order changes fill nulls but never overwrite newer values."""

    name = "dwd_trade_cart_lake"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = UpsertTable(
            self.spark,
            self.output_path(),
            _CART_DAY_KEYS,
            partition_by="ds",
            internal=["set_at"],
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return extract_cart_states(stream)

    def process(self, batch: DataFrame, version: int) -> None:
        self.table.merge(version, batch, latest_known_values)

    def result(self) -> DataFrame:
        return self.table.read()


def cart_lake_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge cart changes into a date-partitioned table, keeping the latest non-null value of each column."""
    return CartLake(Warehouse(spark, output)).catch_up(
        stream_topic(spark, source, "topic_db")
    )


def cart_conversion(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Count the carts per SKU that converted to an order on their first day, on a later day, or never."""
    daily_states = (
        open_table(spark, lake).read()
        if lake
        else cart_lake_merge(spark, source, output)
    )
    carts = daily_states.groupBy("id").agg(
        F.min_by("sku_id", "ds").alias("sku_id"),
        F.min("ds").alias("first_day"),
        F.min(F.when(F.col("is_ordered") == 1, F.col("ds"))).alias("order_day"),
    )
    return carts.groupBy("sku_id").agg(
        F.count("*").alias("cart_count"),
        F.count_if(F.expr("order_day = first_day")).alias("same_day_count"),
        F.count_if(F.expr("order_day > first_day")).alias("later_count"),
        F.count_if(F.isnull("order_day")).alias("never_count"),
        safe_divide(F.count("order_day"), F.count("*")).alias("conversion_rate"),
    )
