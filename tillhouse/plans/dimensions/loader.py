"""Incrementally load dimension tables from the CDC stream, using routing rules that can change at runtime."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.folds import keep_latest_change
from tillhouse.operators.joins import join_lookup, null_safe_semi_join
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.changes import SHOP_DB, parse_changes, filter_by_database
from tillhouse.sources.dimensions import Loader, make_table_loader
from tillhouse.sources.rules import (
    DIMENSION_RULE_KEYS,
    parse_dimension_rule_changes,
    build_routing_prefilter,
    join_effective_rule,
    with_rule_change_triggers,
)
from tillhouse.sources.tables import stream_table, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import SnapshotTable, UpsertTable, open_table

ROW_KEYS = ["dim_table", "row_key"]

_IS_COMPLETE = "source_table != '' AND sink_table != ''"


def cell_writes(topic: DataFrame, rule_changes: DataFrame, database: str) -> DataFrame:
    """Convert each change to cell writes using the rule in effect at its timestamp.

    Empty values are skipped. A delete produces a row tombstone, which has a null qualifier.
    """
    decoded = parse_changes(topic.filter(build_routing_prefilter(rule_changes)))
    changes = filter_by_database(decoded, database).select(
        "source_table", "op", "ts_ms", "position", "image"
    )
    routed = join_effective_rule(changes, rule_changes, DIMENSION_RULE_KEYS)
    return (
        routed.filter("image[sink_row_key] != ''")
        .withColumn(
            "qualifier", F.explode(F.expr("if(op = 'd', array(NULL), sink_columns)"))
        )
        .filter("op = 'd' OR image[qualifier] != ''")
        .selectExpr(
            "sink_table AS dim_table",
            "image[sink_row_key] AS row_key",
            "qualifier",
            "image[qualifier] AS cell_text",
            "position",
        )
    )


def build_table_catalogue(rule_changes: DataFrame) -> DataFrame:
    """Return each sink table's column family, whether it is dropped, and when it was last dropped or recreated."""
    return rule_changes.groupBy(F.col("sink_table").alias("dim_table")).agg(
        F.max_by("sink_family", "position").alias("column_family"),
        (F.max_by("op", "position") == "d").alias("is_dropped"),
        F.max(F.when(F.col("op").isin("u", "d"), F.col("position.ts_ms"))).alias(
            "emptied_ms"
        ),
    )


def get_active_rows(latest_writes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return rows with a `cells` map of the values written since the last row delete and table truncation."""
    writes = join_lookup(
        latest_writes,
        catalogue.select("dim_table", "emptied_ms"),
        ["dim_table"],
        "left",
    )
    is_tombstone = F.isnull("qualifier")
    rows = (
        writes.filter("emptied_ms IS NULL OR position.ts_ms >= emptied_ms")
        .groupBy(*ROW_KEYS)
        .agg(
            F.max(F.when(is_tombstone, F.col("position"))).alias("deleted_at"),
            F.collect_list(
                F.when(~is_tombstone, F.struct("qualifier", "cell_text", "position"))
            ).alias("written"),
        )
    )
    active_cells = F.expr(
        "filter(written, cell -> deleted_at IS NULL OR cell.position > deleted_at)"
    )
    cells = F.map_from_arrays(active_cells["qualifier"], active_cells["cell_text"])
    return rows.select(*ROW_KEYS, cells.alias("cells")).filter("size(cells) > 0")


class DimensionLoader(StreamJob):
    """Applies CDC changes from `database` to the dimension tables, seeded with the cells of `initial_store`.

    Inserting a rule creates its table, updating the rule truncates the table, and deleting the rule drops it.
    The result is equivalent to applying rules and changes sequentially in event-time order. Each cell stores
    its write position, so late changes are ordered correctly. Late rules are handled by recomputing the
    affected tables from `history`, a batch read of the topic or its landed copy.
    """

    name = "dim_tables"

    def __init__(
        self,
        warehouse: Warehouse,
        config: Loader,
        initial_store: Loader,
        history: Loader,
        database: str = SHOP_DB,
    ) -> None:
        super().__init__(warehouse)
        self._config = config
        self._initial_store = initial_store
        self._history = history
        self._database = database
        self._rules = SnapshotTable(self.spark, self.state_path("rules"))
        self._writes = UpsertTable(
            self.spark, self.state_path("cell_writes"), [*ROW_KEYS, "qualifier"]
        )
        self.catalogue = SnapshotTable(self.spark, self.output_path("catalogue"))
        self.tables = UpsertTable(
            self.spark, self.output_path(), ROW_KEYS, partition_by="dim_table"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self._rules.replace(
            version, parse_dimension_rule_changes(self._config()).filter(_IS_COMPLETE)
        )
        rules = self._rules.written_by(version)
        run_concurrently(
            self.spark,
            partial(
                self._write, version, cell_writes(batch, rules, self._database), rules
            ),
            partial(self.catalogue.replace, version, build_table_catalogue(rules)),
        )

        catalogue = self.catalogue.written_by(version)
        if not self.tables.has_history(version):
            self.tables.upsert(version, get_active_rows(self._writes.read(), catalogue))
            return
        with cached(self._touched_rows(version)) as affected_keys:
            self.tables.upsert(
                version,
                get_active_rows(self._writes.lookup(affected_keys), catalogue),
                affected_keys,
            )

    def _write(self, version: int, writes: DataFrame, rules: DataFrame) -> None:
        """Upsert the latest write for each cell, replaying history for tables affected by new rules."""
        initial_writes = self._initial_store().withColumn(
            "position", F.expr("named_struct('ts_ms', -1L, 'msg_seq', -1L)")
        )
        if not self._writes.has_history(version):
            self._writes.merge(
                version, writes.unionByName(initial_writes), keep_latest_change
            )
        elif (new_rules := self._rules.added_by(version)).isEmpty():
            self._writes.merge(version, writes, keep_latest_change)
        else:
            affected_tables = null_safe_semi_join(
                rules, new_rules.select("source_table")
            ).select("sink_table")
            replay_rules = null_safe_semi_join(
                rules,
                null_safe_semi_join(rules, affected_tables).select("source_table"),
            )
            replayed = cell_writes(
                self._history(), replay_rules, self._database
            ).unionByName(initial_writes)
            existing = self._writes.lookup(affected_tables.toDF("dim_table"), version)
            # Retain writes that predate the new rules, since the history may no longer go back that far.
            retained = existing.filter(
                F.col("position.ts_ms")
                < new_rules.agg(F.min("position.ts_ms")).first()[0]
            )
            writes = writes.unionByName(retained).unionByName(
                null_safe_semi_join(replayed, affected_tables.toDF("dim_table"))
            )
            self._writes.upsert(
                version,
                keep_latest_change(writes, self._writes.keys),
                existing.select(self._writes.keys),
            )

    def _touched_rows(self, version: int) -> DataFrame:
        """Return the row keys with writes added or retracted in this batch, plus all keys of newly truncated tables."""
        truncated_tables = (
            self.catalogue.added_by(version)
            .filter("emptied_ms IS NOT NULL")
            .select("dim_table")
        )
        changed_keys = self._writes.keys_changed_by(version).select(ROW_KEYS)
        return changed_keys.union(
            self._writes.past_rows(truncated_tables).select(ROW_KEYS)
        ).distinct()

    def result(self) -> DataFrame:
        """Return the tables as a dimension store. Other jobs can use this method as a `Loader` for lookups."""
        return _explode_cells(self.tables.read())


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.select(*ROW_KEYS, F.explode("cells").alias("qualifier", "cell_text"))


def create_store_loader(
    warehouse: Warehouse, source: str, dimensions: str | None = None
) -> Loader:
    """Return a loader for the `DimensionLoader` output at the path `dimensions`, or by default the source's store."""
    if dimensions:
        return lambda: _explode_cells(open_table(warehouse.spark, dimensions).read())
    return make_table_loader(warehouse.spark, source, "dim_store")


def load_dimensions(
    warehouse: Warehouse,
    source: str,
    topic: DataFrame | None = None,
    history: Loader | None = None,
    database: str = SHOP_DB,
) -> DimensionLoader:
    """Update the dimension tables from `topic` and its `history`, both of which default to the changes in `source`."""
    spark = warehouse.spark
    config, store, raw_topic = (
        make_table_loader(spark, source, name)
        for name in ("config_changes", "dim_store", "topic_db")
    )
    loader = DimensionLoader(warehouse, config, store, history or raw_topic, database)
    topic = stream_topic(spark, source, "topic_db") if topic is None else topic
    loader.run(
        with_rule_change_triggers(topic, stream_table(spark, source, "config_changes"))
    )
    return loader


def dim_load(
    spark: SparkSession, source: str, output: str | None = None, database: str = SHOP_DB
) -> DataFrame:
    """Update the dimension tables from the CDC stream and return all stored cells."""
    return load_dimensions(Warehouse(spark, output), source, database=database).result()


def dim_table_catalogue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the dimension tables that rules have created, recreated or dropped, with their row and cell counts."""
    loader = load_dimensions(Warehouse(spark, output), source)
    table_sizes = (
        loader.tables.read()
        .groupBy("dim_table")
        .agg(
            F.count("*").alias("row_count"), F.sum(F.size("cells")).alias("cell_count")
        )
    )
    catalogue = loader.catalogue.read().join(table_sizes, "dim_table", "full")
    return catalogue.fillna({"is_dropped": False, "row_count": 0, "cell_count": 0})
