"""Tests for atomic writes to result tables."""

import pytest
from pyspark.sql import functions as F

from serieslake.sources import tables
from serieslake.sources.tables import (
    BucketedTable,
    GroupTable,
    MergeTable,
    Table,
    publish,
)
from tests.support.compare import assert_rows_equal

SCHEMA = "key string, version int, value string"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


def with_failing_column(df):
    return df.withColumn("value", F.raise_error("the write failed").cast("string"))


def test_publish_replaces_table_without_affecting_existing_readers(
    spark, rows, tmp_path
):
    first_df = publish(rows(("a", 1, "old")), str(tmp_path))
    publish(rows(("b", 2, "new")), str(tmp_path))
    table = Table(spark, str(tmp_path))
    assert_rows_equal(table.read(), [("b", 2, "new")])
    assert_rows_equal(first_df, [("a", 1, "old")])
    assert table.superseded() == [f"file:{tmp_path}/0000000001-full"]


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(rows(("a", 1, "old")))
    with pytest.raises(Exception, match="the write failed"):
        table.merge(with_failing_column(rows(("a", 2, "new"))), "second")
    assert_rows_equal(table.read(), [("a", 1, "old")])
    table.merge(rows(("a", 2, "new")), "second")
    assert_rows_equal(table.read(), [("a", 2, "new")])


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert_rows_equal(Table(spark, str(tmp_path), SCHEMA).read(), [])
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_merge_keeps_latest_version_per_key(spark, rows, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.merge(rows(("a", 2, None), ("b", 1, "old"), ("b", 0, "older")))
    table.merge(rows(("a", 1, "late"), ("b", 3, "new"), (None, 1, "no key")))
    assert_rows_equal(
        table.read(), [("a", 2, None), ("b", 3, "new"), (None, 1, "no key")]
    )
    with pytest.raises(ValueError, match="has changes"):
        Table(spark, str(tmp_path)).read()


def test_committed_named_batch_is_not_recomputed(spark, rows, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(rows(("a", 1, "x")), "only")
    assert_rows_equal(
        table.merge(with_failing_column(rows(("a", 1, "x"))), "only"), [("a", 1, "x")]
    )


def test_merge_compacts_commits_above_max_changes(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 2)
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    for version, key in enumerate("aba"):
        table.merge(rows((key, version, "x")))
    assert_rows_equal(
        Table(spark, str(tmp_path)).read(), [("a", 2, "x"), ("b", 1, "x")]
    )
    assert len(table.superseded()) == 3


def test_replace_overwrites_entire_groups_and_preserves_others(spark, rows, tmp_path):
    def create_groups_df(keys):
        return spark.createDataFrame([(key,) for key in keys], "key string")

    table = GroupTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        create_groups_df("abc"),
        rows(*((key, 1, value) for key in "abc" for value in "xy")),
    )
    table.replace(
        create_groups_df("ab"), rows(("a", 2, "z"), ("a", 2, "z"), ("b", 2, "z"))
    )
    table.replace(create_groups_df("b"), rows())
    expected = [("a", 2, "z"), ("a", 2, "z"), ("c", 1, "x"), ("c", 1, "y")]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(table.read(), expected)


def test_group_lookup_skips_superseded_commits(spark, rows, tmp_path):
    def create_groups_df(keys):
        return rows(*((key, 0, "") for key in keys)).select("key")

    table = GroupTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert_rows_equal(table.matching(create_groups_df("a")), [])
    for version, (replaced_keys, populated_keys) in enumerate(
        [("abcd", "abcd"), ("abc", "abc"), ("ab", "a")]
    ):
        table.replace(
            create_groups_df(replaced_keys),
            rows(*((key, version, "x") for key in populated_keys)),
        )
    versions = {"a": 2, "c": 1, "d": 0}
    for keys, expected_commits in {"ab": 1, "abc": 2, "abcd": 3, "z": 3}.items():
        matched_df = table.matching(create_groups_df(keys))
        assert_rows_equal(
            matched_df, [(key, versions[key], "x") for key in keys if key in versions]
        )
        data_files = [
            path for path in matched_df.inputFiles() if "/groups/" not in path
        ]
        assert len({path.rpartition("/")[0] for path in data_files}) == expected_commits


def test_small_batch_reads_and_compacts_only_affected_bucket(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGES", 2)
    table = BucketedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], ["key"], buckets=4
    )
    other_rows = [(f"key {i}", 1, "first") for i in range(20)]
    table.merge(rows(("a", 1, "first"), *other_rows))
    for version in (3, 2):
        merged_keys_df = table.merge(rows(("a", version, "revised"))).select("key")
        matched_df = table.matching(merged_keys_df)
        assert_rows_equal(matched_df, [("a", 3, "revised")])
        assert len({path.split("/")[-2] for path in matched_df.inputFiles()}) == 1
    assert len(list(tmp_path.glob("*-full/bucket=*"))) == 1
    assert len(table.superseded()) == 0
    with pytest.raises(Exception, match="the write failed"):
        table.merge(with_failing_column(rows(("a", 9, "lost"))))
    assert_rows_equal(table.read(), [("a", 3, "revised"), *other_rows])
