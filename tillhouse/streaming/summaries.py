"""Tumbling-window sums that support late data and retractions."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date, window_columns, window_start
from tillhouse.functions.values import total
from tillhouse.operators.folds import aggregate_columns
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import UpsertTable


@dataclass(frozen=True)
class WindowSummarySpec:
    """Definition of a windowed summary: window length, grouping columns, and the data type of each measure."""

    length_ms: int
    groups: Sequence[str]
    measures: Mapping[str, str]

    @property
    def keys(self) -> list[str]:
        return ["start_ms", *self.groups]

    def summarise(self, signed_df: DataFrame) -> DataFrame:
        """Aggregate signed rows into labelled windows in a single batch computation."""
        return self.labelled(self.add_up(self.terms(signed_df), self.keys))

    def terms(self, signed_df: DataFrame) -> DataFrame:
        """Compute each row's delta for the window containing its `ts`. A row with `sign` -1 is a retraction.

        `input_ct` sums to the net row count, which distinguishes an empty window from one that sums to 0.
        """
        signed_measures = [
            (F.col("sign") * F.col(name)).alias(name) for name in self.measures
        ]
        start_ms = window_start("ts", self.length_ms).alias("start_ms")
        return signed_df.select(
            start_ms, *self.groups, *signed_measures, F.col("sign").alias("input_ct")
        )

    def add_up(self, deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the deltas produced by `terms`, grouped by `keys`."""
        aggregations = {
            name: partial(total, data_type=data_type)
            for name, data_type in self.measures.items()
        }
        return aggregate_columns(**aggregations, input_ct=total)(deltas_df, keys)

    def labelled(self, sums_df: DataFrame) -> DataFrame:
        label_columns = window_columns("start_ms", self.length_ms)
        return sums_df.withColumns(label_columns).select(
            *label_columns, *self.groups, *self.measures, "input_ct"
        )


class SummaryJob(StreamJob):
    """A job that writes a summary table as JSON. Each batch upserts only the windows it changes.

    Running sums are kept in job state; the JSON output is never read back to update a window.
    """

    windows: ClassVar[WindowSummarySpec]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        keys = ["cur_date", "stt", *self.windows.groups]
        self._sums = self.state("sums", self.windows.keys, self.windows.add_up)
        self.table = UpsertTable(
            self.spark,
            self.output_path(),
            keys,
            partition_by="cur_date",
            file_format="json",
        )
        self._publishes = False

    def describe(self, windows_df: DataFrame) -> DataFrame:
        """Enrich the window rows with dimension attributes before they are written."""
        return windows_df

    def publishing(self) -> Self:
        """Also maintain `published/<name>`, a date-partitioned JSON Lines export that any tool can read directly.

        The export contains only current rows, one per line, so each batch overwrites the date partitions it affects.
        """
        self._publishes = True
        return self

    def published(self) -> DataFrame:
        """Read the published JSON lines into a `value` column."""
        return self.spark.read.text(self.warehouse.path("published", self.name)).select(
            "value"
        )

    def add(self, version: int, signed_df: DataFrame) -> None:
        """Apply signed rows to their windows, deleting any window whose net row count drops to zero."""
        deltas_df = self.windows.add_up(
            self.windows.terms(signed_df), self.windows.keys
        )
        has_nonzero_delta = " OR ".join(
            f"{name} != 0" for name in [*self.windows.measures, "input_ct"]
        )
        self._sums.merge_folded(version, deltas_df.filter(has_nonzero_delta))
        windows_df = self.describe(
            self.windows.labelled(self._sums.touched_by(version))
        )
        windows_df = windows_df.withColumn("deleted", F.col("input_ct") == 0).drop(
            "input_ct"
        )
        self.table.upsert(version, windows_df, unless=F.col("deleted"))
        if self._publishes:
            self._publish(
                self._sums.written_by(version)
                .select(format_shop_date("start_ms").alias("cur_date"))
                .distinct()
            )

    def result(self) -> DataFrame:
        return self.table.read()

    def _publish(self, dates_df: DataFrame) -> None:
        lines_df = self.table.lookup(dates_df).select(
            F.to_json(F.struct("*")).alias("value"), "cur_date"
        )
        affected_dates = {date for (date,) in dates_df.collect()}
        self.warehouse.replace_partitions(
            f"published/{self.name}",
            lines_df,
            "cur_date",
            "text",
            affected_dates.__contains__,
        )


class DailyDistinctCountJob(SummaryJob):
    """A summary job that counts each distinct value of `keys` once per day, in the window of its first occurrence."""

    keys: ClassVar[Sequence[str]]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._firsts = self.state(
            "firsts", ["cur_date", *self.keys], aggregate_columns(ts=F.min)
        )

    @abstractmethod
    def occurrences(self, stream_df: DataFrame) -> DataFrame:
        """Return the rows to count, with the `keys` columns and the event time `ts`."""

    @abstractmethod
    def counts(self) -> dict[str, Column]:
        """Return each measure's increment for a first occurrence, as an expression over `keys`."""

    def decode(self, stream_df: DataFrame) -> DataFrame:
        return self.occurrences(stream_df).select(
            format_shop_date("ts").alias("cur_date"), *self.keys, "ts"
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        self._firsts.merge(version, batch_df)
        self.add(version, self._firsts.revisions(version).withColumns(self.counts()))


def as_additions(df: DataFrame) -> DataFrame:
    """Mark rows as additions to a summary by setting `sign` to 1."""
    return df.withColumn("sign", F.lit(1))
