"""Dimension history: slowly changing dimensions (SCD Type 2) and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import money
from tillhouse.operators.folds import keep_last_by
from tillhouse.operators.joins import as_of_join, join_lookup
from tillhouse.operators.ordered import (
    running_last,
    running_sum,
    sliced_by_time,
    with_previous,
    with_running_aggregates,
)
from tillhouse.sources.changes import parse_changes, field, fields, filter_by_database
from tillhouse.sources.dimensions import read_dimension
from tillhouse.sources.extracts import ORDER_LINES
from tillhouse.sources.tables import read_table, read_topic
from tillhouse.sources.warehouse import Warehouse

# Sentinel later than any valid message timestamp.
_END_OF_TIME_MS = 10**13


def build_validity_periods(states: DataFrame, key: str) -> DataFrame:
    """Return one row per period in which a key's `state` is unchanged, with versions numbered from 1.

    A null state marks a deletion. `states` must also have ts_ms and msg_seq; among rows with the same key and
    timestamp, only the one with the highest msg_seq is kept.
    """
    # Add a sentinel deletion for every key, so that each period can be emitted from the row that closes it.
    with_sentinel = states.select(
        key,
        F.inline(
            F.expr(
                "array(struct(ts_ms, msg_seq, state), "
                f"named_struct('ts_ms', {_END_OF_TIME_MS}, 'msg_seq', 0L, 'state', NULL))"
            )
        ),
    )
    timeline = sliced_by_time(
        keep_last_by("msg_seq")(with_sentinel, [key, "ts_ms"]), "ts_ms"
    )
    transitions = with_previous(timeline, [key], ["ts_ms"], "state").filter(
        "state IS DISTINCT FROM previous"
    )
    transitions = transitions.selectExpr(
        key, "ts_ms", "struct(ts_ms, state) AS turn", "int(state IS NOT NULL) AS opens"
    )
    running_aggs = {"opened": running_last("turn"), "version_no": running_sum("opens")}
    periods = with_running_aggregates(
        sliced_by_time(transitions, "ts_ms"), [key], ["ts_ms"], running_aggs
    )
    return periods.filter("opened.state IS NOT NULL").select(
        key,
        F.col("version_no").cast("int"),
        "opened.state.*",
        F.col("opened.ts_ms").alias("valid_from_ms"),
        F.nullif("ts_ms", F.lit(_END_OF_TIME_MS)).alias("valid_to_ms"),
    )


def user_dim_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each user's nickname and level; the current version has a null `valid_to_ms`."""
    states = filter_by_database(
        parse_changes(read_topic(spark, source, "topic_db"), "user_info")
    ).select(
        field("id").alias("user_id"),
        "ts_ms",
        "msg_seq",
        F.when(F.col("op") != "d", F.struct(*fields("nick_name", "user_level"))).alias(
            "state"
        ),
    )
    periods = build_validity_periods(states.filter("user_id IS NOT NULL"), "user_id")
    return Warehouse(spark, output).replace("dim_user_history", periods)


def order_line_sku_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each order line with its SKU's name and list price as of the order time.

    `basis` records where the values come from: 'change' for the SKU's latest change up to that time, 'store' for
    the initial store if the SKU had not changed yet, or 'none' if it was deleted or is unknown.
    """
    topic = read_topic(spark, source, "topic_db")
    order_lines = ORDER_LINES.latest(topic).select(
        "id", "sku_id", "order_price", "position.ts_ms"
    )
    sku_changes = filter_by_database(parse_changes(topic, "sku_info")).select(
        field("id").alias("sku_id"),
        "ts_ms",
        "msg_seq",
        "op",
        *fields("sku_name", "price"),
    )
    sku_versions = keep_last_by("msg_seq")(sku_changes, ["sku_id", "ts_ms"])
    store = read_table(spark, source, "dim_store")
    initial_skus = read_dimension(
        store, "dim_sku_info", "sku_id", sku_name="sku_name", price="price"
    ).select("sku_id", F.struct("sku_name", "price").alias("store"))
    lines_with_change = as_of_join(
        order_lines, sku_versions, ["sku_id"], "ts_ms", "ts_ms", "change"
    )
    basis = F.expr(
        "CASE WHEN change.op != 'd' THEN 'change' WHEN change IS NULL AND store IS NOT NULL THEN 'store' "
        "ELSE 'none' END"
    )

    def resolve_sku_field(name: str) -> Column:
        return F.when(basis == "change", F.col(f"change.{name}")).when(
            basis == "store", F.col(f"store.{name}")
        )

    return join_lookup(lines_with_change, initial_skus, ["sku_id"], "left").select(
        "id",
        "sku_id",
        "order_price",
        resolve_sku_field("sku_name").alias("list_name"),
        money(resolve_sku_field("price")).alias("list_price"),
        basis.alias("basis"),
    )
