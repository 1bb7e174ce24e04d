"""File system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system (HDFS, object store or local disk) that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the names of a directory's entries, or return an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        ]

    def rename(self, path: str, new_path: str) -> None:
        """Rename a directory, raising OSError if `new_path` already exists or the rename fails."""
        if self.exists(new_path) or not self._files.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"could not rename {path} to {new_path}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Intended only for scratch directories that the caller has just created."""
        self._files.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
