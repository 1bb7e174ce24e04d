"""The warehouse directory where jobs write their tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import new_scratch_path
from tillhouse.sources.folders import HadoopFileSystem

# Stores the original partition value in the data files when it can't be used as a directory name.
ORIGINAL_VALUE_COLUMN = "_whole_name"


class Warehouse:
    """Tables stored as subdirectories of `root`, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite table `name` with `df` and return the stored table."""
        return self._write(name, df, file_format, partition_by, "static")

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        file_format: str = "parquet",
        covering: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Overwrite only the partitions of table `name` present in `df` and return the stored table.

        `covering` selects the partition values for which `df` is complete. Matching partitions absent from `df`
        are truncated.
        """
        fs = HadoopFileSystem(self.spark, self.root)
        table_path = self.path(name)
        prefix = f"{partition_by}="
        partition_dirs = (
            [entry for entry in fs.names(table_path) if entry.startswith(prefix)]
            if covering
            else []
        )
        covered_paths = [
            f"{table_path}/{entry}"
            for entry in partition_dirs
            if covering(entry.removeprefix(prefix))
        ]
        files_before = {path: fs.names(path) for path in covered_paths}
        stored_df = self._write(name, df, file_format, partition_by, "dynamic")
        stale_paths = [
            path
            for path, files in files_before.items()
            if set(files) & set(fs.names(path))
        ]
        for path in stale_paths:
            df.drop(partition_by).limit(0).write.save(path, file_format, "overwrite")
        return self._read(name, df, file_format) if stale_paths else stored_df

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: str | None,
        overwrite_mode: str,
    ) -> DataFrame:
        writer = (
            cluster_for_write(df, partition_by).write.partitionBy(partition_by)
            if partition_by
            else df.write
        )
        writer.save(
            self.path(name),
            file_format,
            "overwrite",
            partitionOverwriteMode=overwrite_mode,
        )
        return self._read(name, df, file_format)

    def _read(self, name: str, template_df: DataFrame, file_format: str) -> DataFrame:
        return self.spark.read.load(
            self.path(name), file_format, template_df.schema
        ).select(template_df.columns)


def cluster_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows for a partitioned write, coalescing small partitions and splitting large ones."""
    return df.hint("rebalance", *columns)


def safe_partition_value(column: str) -> Column:
    """Return the value unchanged if it is a short, safe directory name, otherwise its SHA-256 hash prefixed by `~`."""
    is_safe = F.col(column).rlike(r"\A(?!__HIVE_)[\w.-]{1,100}\z")
    return F.when(is_safe, F.col(column)).otherwise(
        F.concat(F.lit("~"), F.sha2(column, 256))
    )


def with_safe_partition_value(df: DataFrame, column: str) -> DataFrame:
    """Sanitize a string partition column, preserving the original of any hashed value in `ORIGINAL_VALUE_COLUMN`."""
    return df.withColumns(
        {
            column: safe_partition_value(column),
            ORIGINAL_VALUE_COLUMN: F.nullif(column, safe_partition_value(column)),
        }
    )
