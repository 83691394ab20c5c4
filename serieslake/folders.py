"""Directory and scratch space utilities for any file system that Spark supports."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from serieslake.session import is_local

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SUCCESS_MARKER = "/_SUCCESS"


class Folder:
    """A directory that may not exist yet. `uri` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        # PySpark has no file system API of its own, so use Hadoop's.
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, name: str) -> Iterator[Folder]:
        """Create a scratch directory and delete it when the context exits."""
        folder = cls(spark, make_scratch_path(spark, name))
        folder._files.mkdirs(folder._path)
        try:
            yield folder
        finally:
            folder._files.delete(folder._path, True)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.uri}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append the DataFrame as Parquet files, then write the `_SUCCESS` marker."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.uri, mode="append", partitionBy=list(partition_by))

    def mark_complete(self) -> None:
        """Create the `_SUCCESS` marker for a directory that was not populated by `write`."""
        self._files.createNewFile(self._path.suffix(_SUCCESS_MARKER))

    def is_complete(self) -> bool:
        """Return whether the directory has a `_SUCCESS` marker."""
        return self._files.exists(self._path.suffix(_SUCCESS_MARKER))

    def move_to(self, target: Folder) -> None:
        """Move the directory to `target`, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the shared folder named by `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return path or _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="serieslake-")
