"""Versioned tables with exactly-once writes from `foreachBatch`, since plain Spark files do not support MERGE.

A table is a directory with one subdirectory, or *segment*, per version; each micro-batch is one version. A segment
is staged and then renamed into place, so readers never see a partial write and a replayed batch is a no-op.
Keyed tables are merge-on-read, so a batch writes only its own rows instead of rewriting the table.
Every `spark.tillhouse.snapshotEvery` versions (default 64), a keyed table is compacted into a single segment so
that reads can skip the older ones. Append-only tables are never compacted, and this module never deletes files.

Keyed segments are sorted by key and use small Parquet pages. A lookup pushes the batch's keys down to the reader,
which skips pages that contain none of them, so a small batch reads roughly one page per key per segment.

Like Spark's own streaming checkpoints, this requires a single writer and a file system with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.values import any_of
from tillhouse.operators.folds import Reducer, keep_last_by
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.sources.warehouse import (
    ORIGINAL_VALUE_COLUMN,
    cluster_for_write,
    safe_partition_value,
    with_safe_partition_value,
)

SNAPSHOT_INTERVAL_CONF = "spark.tillhouse.snapshotEvery"

_SEGMENT_COLUMN = "segment"
_METADATA_FILE = "_table.json"
_VERSION_DIGITS = 10
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "128"}
_MAX_IN_LIST_KEYS = 128


class _Segment(NamedTuple):
    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> _Segment:
        versions = name.partition("=")[2].split("-")
        return cls(int(versions[0]), int(versions[-1]))

    @property
    def name(self) -> str:
        return f"{_SEGMENT_COLUMN}=" + "-".join(
            f"{version:0{_VERSION_DIGITS}}" for version in sorted(set(self))
        )


class VersionedTable:
    """Base class for all table types. On reads, `before` is an exclusive upper bound on the version.

    The `internal` columns are for jobs that maintain or stream from the table, and are excluded from `read`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        file_format: str = "parquet",
        internal: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.internal = list(internal)
        self._partition_by = partition_by
        self._format = file_format
        self._folders = HadoopFileSystem(spark, path)
        self._known_schema: StructType | None = None

    def next_version(self) -> int:
        return max((segment.last + 1 for segment in self._segments()), default=0)

    def has_history(self, version: int) -> bool:
        """Return whether anything was committed before `version`."""
        return bool(self._live(version))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, excluding internal columns."""
        segments = self._live(before)
        return self._resolve(self._scan(segments), len(segments)).drop(*self.internal)

    def lookup(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching `lookup_df`. For a keyed table, `lookup_df` must contain only key columns."""
        segments = self._live(before)
        return self._resolve(self._search(segments, lookup_df), len(segments))

    def written_by(self, version: int) -> DataFrame:
        """Return the rows written by a single version."""
        return self._resolve(self._scan([_Segment(version, version)]), 1)

    def stream(self) -> DataFrame:
        """Stream the rows written by each version to downstream jobs, adding a `version` column."""
        reader = self.spark.readStream.schema(self._file_schema()).format(self._format)
        df = reader.option("basePath", self.path).load(
            f"{self.path}/{_SEGMENT_COLUMN}={'?' * _VERSION_DIGITS}"
        )
        return self._named(df).select(
            *self._schema().names,
            F.col(_SEGMENT_COLUMN).cast("bigint").alias("version"),
        )

    def superseded_folders(self) -> list[str]:
        """List segments no longer needed for reads or replays. They can be deleted once all streams have read them."""
        required_segments = {*self._live(), *self._live(self.next_version() - 1)}
        return [
            f"{self.path}/{segment.name}"
            for segment in sorted({*self._segments()} - required_segments)
        ]

    def _commit(self, version: int, df: DataFrame) -> None:
        if version < self.next_version():
            return
        self._publish(_Segment(version, version), df)

    def _publish(self, segment: _Segment, df: DataFrame) -> None:
        staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
        output_df = (
            with_safe_partition_value(df, self._partition_by)
            if self._has_text_folders(df.schema)
            else df
        )
        self._writer(output_df).save(
            staging_path, self._format, partitionBy=self._partition_by
        )
        metadata = {
            "kind": type(self).__name__,
            "layout": self._layout(),
            "schema": df.schema.jsonValue(),
        }
        self._folders.write_text(
            f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata)
        )
        self._folders.rename(staging_path, f"{self.path}/{segment.name}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            cluster_for_write(df, self._partition_by) if self._partition_by else df
        ).write

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        """Merge rows from multiple segments into the equivalent of a single segment."""
        return stored_df

    def _resolve(self, stored_df: DataFrame, segment_count: int) -> DataFrame:
        """Resolve stored rows into the table's logical rows. A single segment needs no merge, avoiding a shuffle."""
        return (self._fold(stored_df) if segment_count > 1 else stored_df).select(
            self._schema().names
        )

    def _search(self, segments: list[_Segment], lookup_df: DataFrame) -> DataFrame:
        """Semi-join with `lookup_df`, using its first two columns for partition pruning and page skipping."""

        def build_predicate(name: str) -> Column:
            is_string_partition = name == self._partition_by and self._has_text_folders(
                lookup_df.schema
            )
            values_df = (
                lookup_df.select(
                    (
                        safe_partition_value(name)
                        if is_string_partition
                        else F.col(name)
                    ).alias(name)
                )
                .dropna()
                .distinct()
            )
            return _build_pushdown_filter(
                F.col(name),
                [value for (value,) in values_df.orderBy(name).take(_MAX_IN_LIST_KEYS)],
            )

        predicates = run_concurrently(
            lookup_df.sparkSession,
            *(partial(build_predicate, name) for name in lookup_df.columns[:2]),
        )
        return null_safe_semi_join(self._scan(segments, *predicates), lookup_df)

    def _scan(self, segments: list[_Segment], *predicates: Column) -> DataFrame:
        reader = (
            self.spark.read.schema(self._file_schema())
            .format(self._format)
            .option("basePath", self.path)
        )
        stored_df = reader.load([f"{self.path}/{segment.name}" for segment in segments])
        for predicate in predicates:
            stored_df = stored_df.filter(predicate)
        return self._named(stored_df)

    def _has_text_folders(self, schema: StructType) -> bool:
        return (
            self._partition_by is not None
            and schema[self._partition_by].dataType == StringType()
        )

    def _named(self, stored_df: DataFrame) -> DataFrame:
        """Restore the original partition values that were unsafe to use in a directory name."""
        if ORIGINAL_VALUE_COLUMN not in stored_df.columns:
            return stored_df
        return stored_df.withColumn(
            self._partition_by, F.coalesce(ORIGINAL_VALUE_COLUMN, self._partition_by)
        ).drop(ORIGINAL_VALUE_COLUMN)

    def _segments(self) -> list[_Segment]:
        names = self._folders.names(self.path)
        return [
            _Segment.named(name)
            for name in names
            if name.startswith(f"{_SEGMENT_COLUMN}=")
        ]

    def _live(self, before: int | None = None) -> list[_Segment]:
        """Return the minimal set of segments that covers the versions, oldest first."""
        live_segments: list[_Segment] = []
        for segment in sorted(
            self._segments(), key=lambda segment: (segment.first, -segment.last)
        ):
            if (before is None or segment.last < before) and (
                not live_segments or segment.first > live_segments[-1].last
            ):
                live_segments.append(segment)
        return live_segments

    def _layout(self) -> dict[str, Any]:
        """Return the constructor arguments needed to reopen the table."""
        return {
            "partition_by": self._partition_by,
            "file_format": self._format,
            "internal": self.internal,
        }

    def _description(self) -> dict[str, Any]:
        segments = self._segments()
        if not segments:
            raise FileNotFoundError(
                f"no streaming job has written a table to {self.path}"
            )
        return json.loads(
            self._folders.read_text(
                f"{self.path}/{max(segments).name}/{_METADATA_FILE}"
            )
        )

    def _schema(self) -> StructType:
        if self._known_schema is None:
            self._known_schema = StructType.fromJson(self._description()["schema"])
        return self._known_schema

    def _file_schema(self) -> StructType:
        """Return the schema in the order Spark's readers produce it, with partition columns last."""
        data_fields = [
            field for field in self._schema() if field.name != self._partition_by
        ]
        if self._has_text_folders(self._schema()):
            data_fields.append(StructField(ORIGINAL_VALUE_COLUMN, StringType()))
        partition_fields = [
            field for field in self._schema() if field.name == self._partition_by
        ]
        return StructType(
            [
                *data_fields,
                StructField(_SEGMENT_COLUMN, StringType()),
                *partition_fields,
            ]
        )


class AppendTable(VersionedTable):
    """An append-only table containing the rows of every version."""

    def append(self, version: int, df: DataFrame) -> None:
        self._commit(version, df)


class SnapshotTable(VersionedTable):
    """A table for small state that each version fully overwrites, which allows old rows to be evicted."""

    def replace(self, version: int, df: DataFrame) -> None:
        self._commit(version, df)

    def added_by(self, version: int) -> DataFrame:
        """Return the rows of `version` that are not in the previous version."""
        return self.written_by(version).subtract(self.read(version))

    def _live(self, before: int | None = None) -> list[_Segment]:
        return super()._live(before)[-1:]


class KeyedTable(VersionedTable):
    """A table with one row per key. The partition column, if any, must be one of the keys.

    Files are sorted by `sort_by` and then by key, so filters on the `sort_by` columns benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        sort_by: Sequence[str] = (),
        **layout: Any,
    ) -> None:
        super().__init__(spark, path, **layout)
        self.keys = list(keys)
        self._file_order = [*sort_by, *keys]

    def past_rows(
        self, lookup_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return stored rows, including superseded ones, that match `lookup_df`, which may have non-key columns.

        Use this to find candidates by non-key columns, then `lookup` to get their current state.
        """
        segments = self._live(before)
        return (
            self._scan(segments)
            if lookup_df is None
            else self._search(segments, lookup_df)
        ).drop(_SEGMENT_COLUMN)

    def keys_changed_by(self, version: int) -> DataFrame:
        """Return the keys that `version` wrote or deleted."""
        return self._scan([_Segment(version, version)]).select(self.keys)

    def _layout(self) -> dict[str, Any]:
        return {**super()._layout(), "keys": self.keys}

    def _commit(self, version: int, df: DataFrame) -> None:
        if (
            version % int(self.spark.conf.get(SNAPSHOT_INTERVAL_CONF, "64")) == 0
            and len(live_segments := self._live(version)) > 1
        ):
            self._publish(
                _Segment(live_segments[0].first, live_segments[-1].last),
                self._fold(self._scan(live_segments)).drop(_SEGMENT_COLUMN),
            )
        super()._commit(version, df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._partition_by:
            sorted_df = cluster_for_write(df, self._partition_by).sortWithinPartitions(
                self._partition_by, *self._file_order
            )
        else:
            sorted_df = df.repartitionByRange(*self.keys).sortWithinPartitions(
                self._file_order
            )
        return sorted_df.write.options(**_SMALL_PAGE_OPTIONS)


class StateTable(KeyedTable):
    """A job's private keyed state, merged by `reducer` so that the result is independent of arrival order.

    Use it where Spark's state store falls short: to join against the state, or to see what a batch replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        reducer: Reducer,
        **layout: Any,
    ) -> None:
        super().__init__(spark, path, keys, **layout)
        self._combine = reducer

    def merge(self, version: int, df: DataFrame) -> None:
        self._commit(version, self._fold(df))

    def merge_folded(self, version: int, df: DataFrame) -> None:
        """Merge rows that the caller has already reduced to one per key."""
        self._commit(version, df)

    def touched_by(self, version: int) -> DataFrame:
        """Return the post-merge state of each key that `version` updated."""
        updates_df = self.written_by(version)
        return (
            self.lookup(updates_df.select(self.keys), version + 1)
            if self.has_history(version)
            else updates_df
        )

    def revisions(self, version: int, group: Sequence[str] | None = None) -> DataFrame:
        """Return the changelog for `version`: before images with `sign` -1 and after images with `sign` 1.

        If `group`, a subset of the keys, is given, the other rows of each affected group are included too.
        """
        updates_df = self.written_by(version)
        signed_updates_df = updates_df.withColumn("sign", F.lit(1))
        if not self.has_history(version):
            return signed_updates_df
        history_df = self.past_rows(updates_df.select(*(group or self.keys)), version)
        signed_history_df = history_df.withColumn(
            "sign", F.explode(F.array(F.lit(-1), F.lit(1)))
        )
        return self._combine(
            signed_history_df.unionByName(signed_updates_df), [*self.keys, "sign"]
        )

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        return self._combine(stored_df.drop(_SEGMENT_COLUMN), self.keys)


class UpsertTable(KeyedTable):
    """A keyed table with last-write-wins semantics. Its stream emits deletes as tombstones flagged `deleted`."""

    def upsert(
        self,
        version: int,
        df: DataFrame,
        replacing: DataFrame | None = None,
        unless: Column | None = None,
    ) -> None:
        """Upsert `df`, which must have one row per key. A row that satisfies `unless` deletes its key instead.

        Existing rows that match `replacing` and whose key is not in `df` are also deleted.
        """
        df = df.withColumn(
            "deleted", F.when(F.lit(False) if unless is None else unless, True)
        )
        needs_lookup = replacing is not None and self.has_history(version)
        self._commit(
            version,
            self._in_place_of(
                df, self.lookup(replacing, version) if needs_lookup else None
            ),
        )

    def merge(self, version: int, df: DataFrame, reducer: Reducer) -> None:
        """Merge `df` into the existing rows with the same keys using `reducer`."""
        if not self.has_history(version):
            self.upsert(version, reducer(df, self.keys))
            return
        with cached(df):
            stored_df = self.lookup(df.select(self.keys), version)
            self.upsert(version, reducer(df.unionByName(stored_df), self.keys))

    def _in_place_of(
        self, df: DataFrame, stored_df: DataFrame | None, *carry_over_cols: str
    ) -> DataFrame:
        """Return `df` plus tombstones for keys only in `stored_df`. Both take `carry_over_cols` from `stored_df`."""
        if stored_df is None:
            return df
        tombstones_df = stored_df.select(
            *self.keys, *carry_over_cols, F.lit(True).alias("deleted")
        )
        candidates_df = df.unionByName(
            tombstones_df, allowMissingColumns=True
        ).withColumn("_wins", F.isnull("deleted"))
        return keep_last_by("_wins", **dict.fromkeys(carry_over_cols, F.max))(
            candidates_df, self.keys
        ).select(df.columns)

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        return keep_last_by(_SEGMENT_COLUMN)(stored_df, self.keys)

    def _resolve(self, stored_df: DataFrame, segment_count: int) -> DataFrame:
        return (
            super()
            ._resolve(stored_df, segment_count)
            .filter("deleted IS NULL")
            .drop("deleted")
        )


class FactTable(UpsertTable):
    """An upsert table that stores each row's before image, so downstream consumers need no state to retract it.

    Every upsert must include all the keys it writes in `replacing`.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], **layout: Any
    ) -> None:
        super().__init__(spark, path, keys, **layout | {"internal": ["replaced"]})

    def signed_stream(self) -> DataFrame:
        """Stream the changelog: written rows with `sign` 1, and replaced or deleted rows with `sign` -1."""
        after_image = F.when(
            F.isnull("deleted"), F.struct(*self._schema()["replaced"].dataType.names)
        )
        changes = F.stack(
            F.lit(2), after_image, F.lit(1), F.col("replaced"), F.lit(-1)
        ).alias("row", "sign")
        return (
            self.stream()
            .select(changes)
            .filter("row IS NOT NULL")
            .select("row.*", "sign")
        )

    def _in_place_of(
        self, df: DataFrame, stored_df: DataFrame | None, *carry_over_cols: str
    ) -> DataFrame:
        row_struct = F.struct(*df.drop("deleted").columns)
        stored_df = (
            None if stored_df is None else stored_df.withColumn("replaced", row_struct)
        )
        return super()._in_place_of(
            df.withColumn("replaced", F.when(F.lit(False), row_struct)),
            stored_df,
            "replaced",
        )


def _build_pushdown_filter(column: Column, smallest_values: list) -> Column:
    """Match null, each of `smallest_values` and, if that list may have been truncated, all greater values.

    Spark's Parquet reader pushes down a long IN list only as a min/max range, but checks each OR branch separately.
    """
    overflow_predicates = (
        [column > smallest_values[-1]]
        if len(smallest_values) == _MAX_IN_LIST_KEYS
        else []
    )
    return any_of(
        [
            *overflow_predicates,
            column.isNull(),
            *(column == value for value in smallest_values),
        ]
    )


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open any job's output table for batch or streaming reads. The table type comes from the segment metadata."""
    metadata = VersionedTable(spark, path)._description()
    for table_cls in (AppendTable, SnapshotTable, UpsertTable, FactTable):
        if table_cls.__name__ == metadata["kind"]:
            return table_cls(spark, path, **metadata["layout"])
    raise ValueError(f"{path} is the state of a job, which only that job can read")


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the segment directories that an output table or state table no longer needs."""
    table = VersionedTable(spark, path)
    is_state_table = table._description()["kind"] == StateTable.__name__
    return (table if is_state_table else open_table(spark, path)).superseded_folders()
