"""Base class for streaming jobs."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.operators.folds import Reducer
from tillhouse.session import cached, run_concurrently, state_store_defaults
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.tables import StateTable

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into warehouse tables.

    There is no watermark, so arbitrarily late rows still update the stored results. The checkpoint and job
    state are stored in `jobs/<name>`, so a job restarted on the same warehouse resumes from the previous run.
    """

    name: ClassVar[str]
    # Set to True if `process` runs multiple actions on the batch, so that it is cached and decoded only once.
    reuses_batch: ClassVar[bool] = False
    # Set to True if `decode` aggregates. Spark keeps the groups in its state store, and each batch contains the
    # updated groups. Evaluating the batch commits the state store, so it is evaluated once, even on replay.
    aggregates_stream: ClassVar[bool] = False

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def decode(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows and columns that `process` needs."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Commit one micro-batch to the job's tables as `version`. The call is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output from its stored tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`. If omitted, process the available data and stop."""
        checkpoint_path = self.state_path("checkpoint")
        fs = HadoopFileSystem(self.spark, checkpoint_path)
        if fs.exists(self.output_path()) and not fs.exists(checkpoint_path):
            raise RuntimeError(
                f"{self.output_path()} has lost its checkpoint; start in a new warehouse folder"
            )
        writer = (
            self.decode(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        with (
            state_store_defaults(self.spark)
            if self.aggregates_stream
            else nullcontext()
        ):
            return (
                with_trigger(writer, every)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )

    def run(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run."""
        self.wait_for(self.start(stream_df))
        if not HadoopFileSystem(self.spark, self.warehouse.root).exists(
            self.output_path()
        ):
            # No input has arrived yet. Version 0 is reserved for creating the empty tables in this case.
            self.process(
                self.spark.createDataFrame([], self.decode(stream_df).schema), 0
            )

    def wait_for(self, query: StreamingQuery) -> None:
        query.awaitTermination()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the job's output."""
        self.run(stream_df)
        return self.result()

    def output_path(self, suffix: str | None = None) -> str:
        """Return the path of the job's main output, or of the side output `<name>_<suffix>`."""
        return self.warehouse.path(f"{self.name}_{suffix}" if suffix else self.name)

    def state_path(self, name: str) -> str:
        return self.warehouse.path("jobs", self.name, name)

    def state(
        self, name: str, keys: Sequence[str], reducer: Reducer, **table_options: str
    ) -> StateTable:
        """Return a keyed state table for this job."""
        return StateTable(
            self.spark, self.state_path(name), keys, reducer, **table_options
        )

    def merge_all(
        self, version: int, updates_by_table: Mapping[StateTable, DataFrame]
    ) -> None:
        """Merge updates into multiple state tables concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(table.merge, version, df)
                for table, df in updates_by_table.items()
            ),
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        start_time = time.monotonic()
        if self.reuses_batch or self.aggregates_stream:
            with cached(batch_df):
                batch_df.count()
                self.process(batch_df, version)
        else:
            self.process(batch_df, version)
        _log.info(
            "%s committed version %d in %.1f s",
            self.name,
            version,
            time.monotonic() - start_time,
        )


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger of `every` (e.g. '10 seconds'), or an available-now trigger if it is None."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
