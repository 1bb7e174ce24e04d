"""Stream-stream joins that tolerate out-of-order and arbitrarily late data on either side."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.folds import keep_latest_change
from tillhouse.operators.joins import interval_join
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.extracts import CdcExtract, extract_records
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import AppendTable, FactTable, KeyedTable, StateTable


def refresh_fact(
    fact: FactTable,
    version: int,
    build_fact: Callable[..., DataFrame],
    main: KeyedTable,
    sides: Sequence[StateTable],
    changed_df: DataFrame | None = None,
) -> None:
    """Incrementally refresh `fact = build_fact(main, *sides)` after `version` is merged into its inputs.

    The fact table has at most one row per row of `main`, with the same key. Each side table joins to `main` on
    those of its key columns that `main` also has. Only rows of `main` that are in `changed_df` (by default, those
    written in `version`) or match a changed side row are rejoined. Fact rows the join no longer yields are deleted.
    """
    if not fact.has_history(version):
        fact.upsert(version, build_fact(main.read(), *(side.read() for side in sides)))
        return

    main_columns = main.read().columns
    join_keys_by_side = {
        side: [key for key in side.keys if key in main_columns] for side in sides
    }
    affected_df = (
        main.written_by(version) if changed_df is None else changed_df
    ).select(main.keys)
    for side, join_keys in join_keys_by_side.items():
        side_keys_df = side.written_by(version).select(join_keys)
        affected_df = affected_df.union(
            side_keys_df
            if join_keys == main.keys
            else main.past_rows(side_keys_df).select(main.keys)
        )

    with cached(affected_df.distinct()) as keys_df, cached(
        main.lookup(keys_df)
    ) as main_df:
        side_dfs = [
            side.lookup(main_df.select(join_keys))
            for side, join_keys in join_keys_by_side.items()
        ]
        fact.upsert(
            version, build_fact(main_df, *side_dfs), replacing=keys_df.toDF(*fact.keys)
        )


class JoinedFactJob(StreamJob):
    """A job that maintains a fact table by joining `main` with `sides`, with at most one row per key of `main`."""

    reuses_batch = True

    def __init__(
        self, warehouse: Warehouse, main: CdcExtract, *sides: CdcExtract
    ) -> None:
        super().__init__(warehouse)
        self._extracts = (main, *sides)
        self._inputs = [
            self.state(extract.name, extract.keys, keep_latest_change)
            for extract in self._extracts
        ]
        self.fact = FactTable(self.spark, self.output_path(), main.keys)

    @abstractmethod
    def assemble(self, *input_dfs: DataFrame) -> DataFrame:
        """Join the latest records of `main` and each side table into fact rows."""

    def admit(self, main_df: DataFrame) -> DataFrame:
        """Filter or enrich a batch's `main` records before they are deduplicated to the latest per key."""
        return main_df

    def decode(self, stream_df: DataFrame) -> DataFrame:
        return extract_records(stream_df, *self._extracts)

    def process(self, batch_df: DataFrame, version: int) -> None:
        main_df, *side_dfs = (extract.among(batch_df) for extract in self._extracts)
        self.merge_all(
            version,
            dict(zip(self._inputs, [self.admit(main_df), *side_dfs], strict=True)),
        )
        refresh_fact(
            self.fact, version, self.assemble, self._inputs[0], self._inputs[1:]
        )

    def result(self) -> DataFrame:
        return self.fact.read()


class IncrementalIntervalJoin:
    """An interval join that emits each matching pair once, in the micro-batch where its second row arrives."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        left_time_col: str,
        right_time_col: str,
        before_ms: int,
        after_ms: int,
    ) -> None:
        self._spark = spark
        self._left = AppendTable(spark, f"{path}/left")
        self._right = AppendTable(spark, f"{path}/right")
        self._keys = keys
        self._left_time = left_time_col
        self._right_time = right_time_col
        self._before_ms = before_ms
        self._after_ms = after_ms

    def new_pairs(
        self, version: int, left_df: DataFrame, right_df: DataFrame
    ) -> DataFrame:
        """Append both sides of a micro-batch to the join state and return the newly matched pairs."""
        run_concurrently(
            self._spark,
            partial(self._left.append, version, left_df),
            partial(self._right.append, version, right_df),
        )
        left_df = self._left.written_by(version)
        right_df = self._right.written_by(version)
        if not self._left.has_history(version):
            return self._join(left_df, right_df)
        all_right_df = self._within_reach(
            self._right.read(version + 1), self._right_time, left_df, self._left_time
        )
        old_left_df = self._within_reach(
            self._left.read(version), self._left_time, right_df, self._right_time
        )
        return self._join(left_df, all_right_df).unionByName(
            self._join(old_left_df, right_df)
        )

    def _join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return interval_join(
            left_df,
            right_df,
            self._keys,
            self._left_time,
            self._right_time,
            self._before_ms,
            self._after_ms,
        )

    def _within_reach(
        self,
        stored_df: DataFrame,
        stored_time_col: str,
        new_df: DataFrame,
        new_time_col: str,
    ) -> DataFrame:
        """Prune the scan of one side's history to the time range that can match the other side's new rows."""
        max_offset_ms = max(abs(self._before_ms), abs(self._after_ms))
        min_ms, max_ms = new_df.agg(
            F.min(new_time_col) - max_offset_ms, F.max(new_time_col) + max_offset_ms
        ).first()
        return stored_df.filter(F.col(stored_time_col).between(min_ms, max_ms))
