"""Checkpointing of intermediate results to shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from serieslake.folders import Folder, make_scratch_path

CheckpointFn = Callable[[DataFrame], DataFrame]


def checkpoint(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` to shared storage and return a DataFrame that reads them back.

    Unlike a cache, this survives executor loss, so requests are not resent and nondeterministic
    results stay fixed. It also truncates the lineage. In a join, Spark knows the actual size of a
    checkpointed side and can split the other side's hot keys, which it cannot do directly after an
    aggregation.
    """
    return checkpoint_to(
        rows, Folder(rows.sparkSession, make_scratch_path(rows.sparkSession, name))
    )


@contextmanager
def staged(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Checkpoint `rows` to a temporary folder that is deleted when the context exits."""
    with Folder.temporary(rows.sparkSession, name) as folder:
        yield checkpoint_to(rows, folder)


@contextmanager
def staging_area(spark: SparkSession, name: str) -> Iterator[CheckpointFn]:
    """Yield a function that creates temporary checkpoints, all deleted when the context exits."""
    with Folder.temporary(spark, name) as staging_dir:
        yield lambda rows: checkpoint_to(rows, staging_dir / uuid.uuid4().hex)


def checkpoint_to(rows: DataFrame, folder: Folder) -> DataFrame:
    """Checkpoint `rows` to an empty folder supplied by the caller."""
    folder.write(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
