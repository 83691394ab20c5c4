"""Output tables in plain Parquet that remain readable during writes.

Each write creates a commit: a new numbered directory that becomes visible once Spark marks it
complete. A `full` commit contains the whole table. A `change` commit contains one batch, so update
cost scales with batch size rather than table size. An interrupted write leaves the table
unchanged. Each table supports one writer at a time. This module never deletes data:
`superseded` lists the commits that a retention job may expire.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serieslake.folders import Folder
from serieslake.operators.ranking import get_latest_per_group

_log = logging.getLogger(__name__)

# Number of change commits that triggers compaction into one full commit. Higher values make
# writes cheaper and reads more expensive.
MAX_CHANGES = 16

_COMMIT_NAME = re.compile(r"(\d{10})-(full|change)(?:-([\w.-]+))?")


class _Commit(NamedTuple):
    name: str
    number: int
    kind: str
    batch: str | None


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.overwrite(df, partition_by)
    return table.read()


class Table:
    """An overwrite-only table. A schema is only required to read it while it is empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Check whether the table has a completed commit, even an empty one."""
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commits = self._live_commits()
        if not commits and self._schema is None:
            raise FileNotFoundError(f"No table has been written at {self._folder.uri}")
        return self._read(commits)

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace all rows."""
        self._write(self._next_commit("full"), df, partition_by)

    def superseded(self) -> list[str]:
        """List the commit directories that new readers no longer need."""
        oldest_live = min((commit.number for commit in self._live_commits()), default=0)
        obsolete_commits = [
            commit for commit in self._commits() if commit.number < oldest_live
        ]
        return [(self._folder / commit.name).uri for commit in obsolete_commits]

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        df = self._scan(commits[:1], self._schema)
        if len(commits) > 1:
            df = self._with_changes(df, commits[1:])
        return df.select(self._schema.names) if self._schema else df

    def _with_changes(self, base: DataFrame, changes: Sequence[_Commit]) -> DataFrame:
        raise ValueError(
            f"{self._folder.uri} has changes; read it as the table that wrote it."
        )

    def _write(
        self, commit: _Commit, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        folder = self._folder / commit.name
        folder.write(df, partition_by)
        _log.info("Committed %s", folder.uri)

    def _scan(
        self, commits: Sequence[_Commit], schema: StructType | None, subfolder: str = ""
    ) -> DataFrame:
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        paths = [f"{self._folder.uri}/{commit.name}/{subfolder}" for commit in commits]
        return reader.parquet(*paths)

    def _commits(self) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME.fullmatch, self._folder.names()))
        return [
            _Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        return (self._folder / commit.name).is_complete()

    def _live_commits(self) -> list[_Commit]:
        """Return the latest completed full commit, followed by later completed change commits."""
        live = []
        for commit in filter(self._is_complete, reversed(self._commits())):
            live.insert(0, commit)
            if commit.kind == "full":
                break
        return live

    def _next_commit(self, kind: str, batch_id: str | None = None) -> _Commit:
        number = max((commit.number for commit in self._commits()), default=0) + 1
        name = "-".join(filter(None, [f"{number:010d}", kind, batch_id]))
        if not _COMMIT_NAME.fullmatch(name):
            raise ValueError(
                f"A batch is named with letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        return _Commit(name, number, kind, batch_id)


class _KeyedTable(Table):
    """Base for incrementally updated tables. Change rows store their commit number in `_commit`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._keys, self._order = list(keys), list(order)

    def compact(self, min_changes: int = 1) -> None:
        """Compact the changes into one full commit that can be read without a shuffle."""
        if len(self._live_commits()) > min_changes:
            self.overwrite(self.read().sortWithinPartitions(*self._keys, *self._order))

    def _next_change(self, batch_id: str | None = None) -> _Commit:
        return self._next_commit("change" if self.exists() else "full", batch_id)

    def _write_change(self, commit: _Commit, df: DataFrame) -> None:
        is_first_commit = commit.kind == "full"
        self._write(commit, df if is_first_commit else _with_commit_number(df, commit))
        self.compact(MAX_CHANGES)

    def _change_schema(self) -> StructType:
        return StructType([*self._schema]).add("_commit", "integer")


class MergeTable(_KeyedTable):
    """A table that keeps the latest row per key, ranked by `order` and then by commit number."""

    def merge(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Upsert `df` and return the batch as stored.

        Keys must be unique if the table has no `order`. Merging is idempotent, and `df` is not
        evaluated if `batch_id` has already been committed.
        """
        batch_commits = (
            commit
            for commit in self._commits()
            if batch_id and commit.batch == batch_id
        )
        commit = next(filter(self._is_complete, batch_commits), None)
        if commit is None:
            latest = (
                get_latest_per_group(df, self._keys, self._order) if self._order else df
            )
            commit = self._next_change(batch_id)
            self._write_change(commit, latest.to(self._schema))
        return self._scan([commit], self._schema)

    def batches(self) -> set[str]:
        """Return the IDs of all successfully committed batches."""
        batch_commits = (commit for commit in self._commits() if commit.batch)
        return {commit.batch for commit in batch_commits if self._is_complete(commit)}

    def _with_changes(self, base: DataFrame, changes: Sequence[_Commit]) -> DataFrame:
        updates = self._scan(changes, self._change_schema())
        combined = base.unionByName(updates, allowMissingColumns=True)
        return get_latest_per_group(combined, self._keys, [*self._order, "_commit"])


class BucketedTable(_KeyedTable):
    """Like `MergeTable`, but hash-partitioned into buckets on the `bucket_by` key columns.

    Each commit has one subdirectory per affected bucket, and a full commit replaces only those
    buckets. Lookups and compactions therefore only read or rewrite the relevant buckets. The number
    of `buckets` must stay the same for the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        bucket_by: Sequence[str],
        buckets: int,
    ):
        super().__init__(spark, path, schema, keys, order)
        self._bucket_by = list(bucket_by)
        self._buckets = range(buckets)
        self._subfolders: dict[_Commit, list[str]] = {}

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read_buckets(self._buckets)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return rows matching `keys`, which must be checkpointed and include `bucket_by`."""
        buckets = [
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        ]
        return self._read_buckets(buckets).join(keys, keys.columns, "left_semi")

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert `df` and return the batch as stored."""
        commit = self._next_commit("change")
        self._write(
            commit,
            get_latest_per_group(df, self._keys, self._order) if self._order else df,
        )
        self.compact(MAX_CHANGES)
        return self._scan([commit], self._schema).select(self._schema.names)

    def compact(self, min_changes: int = 1) -> None:
        """Compact each bucket that has more than `min_changes` live commits."""
        to_compact = [
            bucket
            for bucket, live in self._live_parts().items()
            if len(live) > min_changes
        ]
        if to_compact:
            self._write(self._next_commit("full"), self._read_buckets(to_compact))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(len(self._buckets)))

    def _write(
        self, commit: _Commit, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        df = _with_commit_number(df.to(self._schema), commit).withColumn(
            "bucket", self._bucket()
        )
        super()._write(commit, df.hint("rebalance", "bucket"), ["bucket"])

    def _read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        live = self._live_parts()
        reader = self._spark.read.schema(self._change_schema())
        paths = [
            f"{commit.name}/bucket={bucket}"
            for bucket in buckets
            for commit in live[bucket]
        ]
        df = reader.parquet(*(f"{self._folder.uri}/{path}" for path in paths))
        return get_latest_per_group(df, self._keys, [*self._order, "_commit"]).drop(
            "_commit"
        )

    def _live_commits(self) -> list[_Commit]:
        return sorted(
            {commit for live in self._live_parts().values() for commit in live}
        )

    def _live_parts(self) -> dict[int, list[_Commit]]:
        """Map each bucket to its completed commits, starting from its latest full commit."""
        live = {bucket: [] for bucket in self._buckets}
        for commit in self._commits():
            if commit not in self._subfolders and self._is_complete(commit):
                self._subfolders[commit] = (self._folder / commit.name).names()
            for name in self._subfolders.get(commit, ()):
                if name.startswith("bucket="):
                    bucket = int(name.removeprefix("bucket="))
                    live[bucket] = (
                        [commit] if commit.kind == "full" else [*live[bucket], commit]
                    )
        return live


class GroupTable(_KeyedTable):
    """A table that replaces all rows for a key together, such as one site's report.

    This works like a partition overwrite, without creating a directory of small files per key.
    Each change commit lists the keys it replaces in its `groups` subdirectory. Files are sorted by
    the keys and then by `order`.
    """

    def matching(self, groups: DataFrame) -> DataFrame:
        """Return the rows for the keys in `groups`, which must be checkpointed.

        Skips older commits that have been superseded for all of these keys.
        """
        commits = self._live_commits()
        if len(commits) > 1:
            replaced_keys = self._scan(commits[1:], self._change_schema(), "groups")
            commit_ranges = (
                _with_commit_number(groups.select(self._keys), commits[0])
                .unionByName(replaced_keys.select(*self._keys, "_commit"))
                .groupBy(self._keys)
                .agg(F.min("_commit").alias("first"), F.max("_commit").alias("last"))
            )
            requested_ranges = commit_ranges.filter(F.col("first") == commits[0].number)
            min_commit = (
                requested_ranges.agg(F.min("last")).first()[0] or commits[-1].number
            )
            commits = [commit for commit in commits if commit.number >= min_commit]
        return self._read(commits).join(groups, self._keys, "left_semi")

    def replace(self, groups: DataFrame, df: DataFrame) -> None:
        """Overwrite only the keys in `groups`, deleting those that have no rows in `df`."""
        commit = self._next_change()
        if commit.kind == "change":
            replaced_keys = _with_commit_number(groups.select(self._keys), commit)
            (self._folder / commit.name / "groups").write(replaced_keys)
        sorted_df = df.to(self._schema).sortWithinPartitions(*self._keys, *self._order)
        self._write_change(commit, sorted_df)

    def _with_changes(self, base: DataFrame, changes: Sequence[_Commit]) -> DataFrame:
        schema = self._change_schema()
        replaced_keys = self._scan(changes, schema, "groups")
        latest = replaced_keys.groupBy(self._keys).agg(
            F.max("_commit").alias("_commit")
        )
        updates = self._scan(changes, schema).join(latest, latest.columns, "left_semi")
        return base.join(replaced_keys, self._keys, "left_anti").unionByName(
            updates.drop("_commit")
        )


def _with_commit_number(df: DataFrame, commit: _Commit) -> DataFrame:
    return df.withColumn("_commit", F.lit(commit.number))
