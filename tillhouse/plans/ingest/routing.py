"""Rule-based routing for simple facts that need no dedicated job. Each rule defines a source, a sink and its columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.folds import keep_latest_change
from tillhouse.session import run_concurrently
from tillhouse.sources.changes import get_malformed_messages, parse_messages
from tillhouse.sources.dimensions import Loader, make_table_loader
from tillhouse.sources.rules import (
    DIMENSION_RULE_KEYS,
    FACT_RULE_KEYS,
    parse_dimension_rule_changes,
    parse_fact_rule_changes,
    build_routing_prefilter,
    join_effective_rule,
    with_rule_change_triggers,
)
from tillhouse.sources.tables import read_table, read_topic, stream_table, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import AppendTable, SnapshotTable, UpsertTable


def route_records(topic: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Return each message that matches a rule, with its `sink_table` and a `data` map of the rule's fields and `ts`."""
    messages = parse_messages(topic.filter(build_routing_prefilter(rule_changes)))
    matched = join_effective_rule(messages, rule_changes, FACT_RULE_KEYS)
    names = F.array_remove(
        F.array_intersect("sink_columns", F.coalesce(F.map_keys("data"), F.array())),
        "ts",
    )
    values = F.transform(names, lambda name: F.col("data")[name])
    data = F.map_from_arrays(
        F.array_append(names, "ts"),
        F.array_append(values, F.col("ts_ms").cast("string")),
    )
    return matched.select("msg_seq", data.alias("data"), "sink_table")


class FactRouter(StreamJob):
    """Writes each message as JSON to the sink table of the rule in effect at the message's timestamp.

    A rule may arrive after the messages it applies to. When a source table's rules change, its messages are replayed
    from `history_loader` (a batch read of the topic or its landed copy) and outdated records are retracted.
    Payloads that are not JSON objects are quarantined or, with `strict`, fail the job before it writes.
    """

    name = "dwd_base_db"

    def __init__(
        self,
        warehouse: Warehouse,
        config_loader: Loader,
        history_loader: Loader,
        strict: bool = False,
    ) -> None:
        super().__init__(warehouse)
        self._config = config_loader
        self._history = history_loader
        self._strict = strict
        self._rules = SnapshotTable(self.spark, self.state_path("rules"))
        self.outputs = UpsertTable(
            self.spark,
            self.output_path(),
            ["sink_table", "msg_seq"],
            partition_by="sink_table",
            file_format="json",
        )
        self.rejected = AppendTable(self.spark, self.output_path("rejected"))

    def process(self, batch: DataFrame, version: int) -> None:
        malformed = get_malformed_messages(batch).select("msg_seq", "payload")
        if self._strict and (example := malformed.first()):
            raise ValueError(f"message {example.msg_seq} is not a JSON object")
        run_concurrently(
            self.spark,
            partial(self._route, batch, version),
            partial(self.rejected.append, version, malformed),
        )

    def _route(self, batch: DataFrame, version: int) -> None:
        self._rules.replace(version, parse_fact_rule_changes(self._config()))
        rules = self._rules.written_by(version)
        records = route_records(batch, rules)
        retracted_keys = None
        if (
            self._rules.has_history(version)
            and not (new_rules := self._rules.added_by(version)).isEmpty()
        ):
            history = self._history().filter(build_routing_prefilter(new_rules))
            is_affected = (
                F.col("data.ts").cast("bigint")
                >= new_rules.agg(F.min("position.ts_ms")).first()[0]
            )
            records = records.union(
                route_records(history, rules).filter(is_affected)
            ).dropDuplicates(["msg_seq"])
            retracted_keys = (
                route_records(history, self._rules.read(version))
                .filter(is_affected)
                .select(self.outputs.keys)
            )
        self.outputs.upsert(version, records, replacing=retracted_keys)

    def result(self) -> DataFrame:
        entries = self.outputs.read().select(
            "*", F.explode("data").alias("field_name", "field_text")
        )
        return entries.select("msg_seq", "field_name", "sink_table", "field_text")


def dwd_base_db(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Route simple facts to each rule's sink table and return one row per routed message and field."""
    config_loader, history_loader = (
        make_table_loader(spark, source, name)
        for name in ("config_changes", "topic_db")
    )
    topic = with_rule_change_triggers(
        stream_topic(spark, source, "topic_db"),
        stream_table(spark, source, "config_changes"),
    )
    return FactRouter(
        Warehouse(spark, output), config_loader, history_loader, strict
    ).catch_up(topic)


def routing_rule_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count messages per source table and change type, joined to the current rules to identify unrouted data."""
    config = read_table(spark, source, "config_changes")
    messages = parse_messages(read_topic(spark, source, "topic_db"), with_rows=False)
    coverage = messages.groupBy(*FACT_RULE_KEYS).agg(
        F.count("*").alias("message_count")
    )
    for rule_type, rule_changes, keys in [
        ("dim", parse_dimension_rule_changes(config), DIMENSION_RULE_KEYS),
        ("fact", parse_fact_rule_changes(config), FACT_RULE_KEYS),
    ]:
        current_rules = keep_latest_change(rule_changes, keys).filter("op != 'd'")
        rules = current_rules.selectExpr(
            *keys,
            f"sink_table AS {rule_type}_sink",
            f"sink_columns AS {rule_type}_columns",
        )
        coverage = coverage.join(rules, keys, "left")
    return coverage
