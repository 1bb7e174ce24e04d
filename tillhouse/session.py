"""Spark session setup, shared scratch space, and helpers for running multiple actions on the same input."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import HadoopFileSystem

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Share one class loader across all streams, so generated code is reused instead of recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For sessions that write to local disk. Without its native library, Hadoop forks a process for every file,
# checksum file and rename; these settings avoid the forks for checksum files and renames.
LOCAL_DISK_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results don't depend on them or on its time zone."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Default streams started in this context to a RocksDB state store with one partition per core.

    Explicit session settings take precedence. Spark's own default is on-heap state in 200 partitions, and the
    partition count can't be changed later.
    """
    defaults = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with _settings_lock, _temporary_conf_defaults(spark, defaults):
        yield


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path inside the shared folder that the cluster names in `spark.checkpoint.dir`."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of `rows` by writing it to the checkpoint directory, where it survives executor loss."""
    return _written(rows, new_scratch_path(rows.sparkSession, prefix))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores a job's intermediate tables in a checkpoint subdirectory and deletes it on exit.

    Each step's shuffle files are cleaned up as soon as its output is stored, so a multi-step job only needs enough
    disk for its largest step. Use `materialize` instead for data that must outlive the context.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        HadoopFileSystem(self._spark, self._folder).remove(self._folder)

    def store(self, rows: DataFrame) -> DataFrame:
        """Truncate the lineage of `rows` by writing it to a scratch table that survives executor loss."""
        with _temporary_conf_defaults(rows.sparkSession, _SHUFFLE_CLEANUP):
            return _written(rows, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
