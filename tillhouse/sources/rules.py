"""Routing rules, parsed from the CDC events of two configuration tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.json_text import may_contain_words
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.changes import parse_changes, field, fields

DIMENSION_RULE_KEYS = ["source_table"]
FACT_RULE_KEYS = ["source_table", "change_type"]


def parse_dimension_rule_changes(config_df: DataFrame) -> DataFrame:
    """Parse CDC events for the rules that map source tables to dimension tables."""
    rule_columns = fields(
        "source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key"
    )
    return parse_changes(config_df, "table_process_dim").select(
        *rule_columns, "op", "position"
    )


def parse_fact_rule_changes(config_df: DataFrame) -> DataFrame:
    """Parse CDC events for the rules that map a source table and change type to a sink table."""
    rule_columns = [
        *fields("source_table", "sink_table", "sink_columns"),
        field("source_type").alias("change_type"),
    ]
    return parse_changes(config_df, "table_process_dwd").select(
        *rule_columns, "op", "position"
    )


def join_effective_rule(
    df: DataFrame, rule_changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the rule in effect at its `ts_ms` (point-in-time join), dropping unmatched rows.

    Using event time rather than arrival time keeps routing deterministic for late and replayed messages.
    The rule's `sink_columns` is split into an array.
    """
    valid_until_ms = F.lead("position.ts_ms").over(
        Window.partitionBy(*keys).orderBy("position")
    )
    rule_history_df = rule_changes_df.withColumns(
        {
            "_from_ms": F.col("position.ts_ms"),
            "_until_ms": valid_until_ms,
            "sink_columns": F.coalesce(
                F.array_distinct(F.split("sink_columns", ",")), F.array()
            ),
        }
    )
    rules_df = rule_history_df.filter("op != 'd' AND sink_table != ''").drop(
        "op", "position"
    )
    is_effective = "ts_ms >= _from_ms AND (_until_ms IS NULL OR ts_ms < _until_ms)"
    return (
        join_lookup(df, rules_df, keys, "inner")
        .filter(is_effective)
        .drop("_from_ms", "_until_ms")
    )


def build_routing_prefilter(rule_changes_df: DataFrame) -> Column:
    """Build a pre-parse filter that rejects payloads mentioning no table that has ever had a rule."""
    tables = [
        name
        for (name,) in rule_changes_df.select("source_table")
        .dropna()
        .distinct()
        .collect()
    ]
    return (
        F.lit(True)
        if any('"' in name for name in tables)
        else may_contain_words(F.col("payload"), tables)
    )


def with_rule_change_triggers(
    topic_df: DataFrame, config_stream_df: DataFrame
) -> DataFrame:
    """Add a null-payload message per rule change, so it triggers a micro-batch even without new data."""
    triggers_df = config_stream_df.select("msg_seq")
    return topic_df.select("msg_seq", "payload").unionByName(
        triggers_df, allowMissingColumns=True
    )
