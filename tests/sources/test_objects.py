"""Tests for object store round trips and write event logging."""

import hashlib
import os

import pytest
from pyspark import TaskContext

from serieslake.folders import Folder
from serieslake.operators.staging import staging_area
from serieslake.plans.ingest.transfers import export_tree
from serieslake.sources.files import FileTree
from serieslake.sources.objects import OBJECT_KEY, ObjectStore
from tests.support.compare import assert_rows_equal
from tests.support.failures import stopping_at
from tests.support.ingestion import (
    OBJECTS_SCHEMA,
    read_logged_events,
    read_logged_keys,
    read_stored_files,
)

VALID_KEYS = ["a.txt", "A.txt", "_manifest", ".keep", "d/é ?%20#:*.gz", "n" * 255]
INVALID_KEYS = [
    "",
    "../../../up",
    "/rooted",
    "d//e",
    "d/.",
    "folder/",
    "n" * 256,
    "nul\0",
]


def create_objects_df(spark, contents):
    rows = [(1, key, content, "text/plain") for key, content in contents.items()]
    return spark.createDataFrame(rows, OBJECTS_SCHEMA)


def test_objects_round_trip_as_files_at_exact_keys(spark, store, tmp_path):
    contents = {key: b"\xff\x00\r\n" * i for i, key in enumerate(VALID_KEYS)}
    store.put(create_objects_df(spark, contents))
    assert read_stored_files(tmp_path / "store") == {
        f"1/{key}": body for key, body in contents.items()
    }
    keys_df = create_objects_df(spark, {**contents, "absent": b""}).select(*OBJECT_KEY)
    assert_rows_equal(store.read(keys_df).drop("site_id"), contents.items())


@pytest.mark.parametrize("keys", [INVALID_KEYS, ["a", "a/b"], ["a/b", "a"]])
def test_invalid_or_conflicting_keys_are_stored_under_root(tmp_path, keys):
    root = tmp_path / "deep" / "store"
    tree = FileTree(f"file:{root}")
    for key in keys:
        tree.write(1, key, key.encode(), None)
    assert [tree.read(1, key) for key in keys] == [key.encode() for key in keys]
    assert [tree.read(2, key) for key in keys] == [None] * len(keys)
    assert all(root in path.parents for path in tmp_path.rglob("*") if path.is_file())


def test_export_writes_to_exact_key_or_rejects_object(spark, store, tmp_path):
    bucket_dir = tmp_path / "store" / "objects" / "1"
    max_key_length = (
        os.pathconf(tmp_path, "PC_PATH_MAX") - len(os.fsencode(bucket_dir)) - 2
    )
    longest_key = (("d" * 199 + "/") * 30)[: max_key_length - 1] + "f"
    exported_df = export_tree(
        create_objects_df(
            spark, {longest_key: b"fits", f"e{longest_key}": b"does not"}
        ),
        store,
    )
    assert_rows_equal(
        exported_df.select("outcome", "size_bytes"),
        [("written", 4), ("rejected", None)],
    )
    assert (bucket_dir / longest_key).read_bytes() == b"fits"
    assert not (tmp_path / "store" / "escaped").exists()


def test_invalid_keys_are_reported_as_escaped(spark, store):
    store.put(create_objects_df(spark, dict.fromkeys(VALID_KEYS + INVALID_KEYS, b"x")))
    assert_rows_equal(store.escaped_keys(), [(1, key) for key in INVALID_KEYS])


def test_checksum_is_recomputed_only_when_file_metadata_changes(spark, store, tmp_path):
    path = tmp_path / "store" / "objects" / "1" / "a"

    def stored_md5_matches(content):
        keys_df = create_objects_df(spark, {"a": b""}).select(*OBJECT_KEY)
        with staging_area(spark, "described") as materialize:
            metadata = store.describe_and_remember(keys_df, materialize).first()
        return metadata.stored_md5 == hashlib.md5(content).hexdigest()

    def overwrite_preserving_mtime():
        original_stat = path.stat()
        path.write_bytes(b"???")
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    store.put(create_objects_df(spark, {"a": b"own"}))
    overwrite_preserving_mtime()
    assert stored_md5_matches(b"own")
    path.write_bytes(b"new")
    assert stored_md5_matches(b"new")
    overwrite_preserving_mtime()
    assert stored_md5_matches(b"new")


def test_unreadable_store_raises_instead_of_appearing_empty(tmp_path):
    (tmp_path / "objects").symlink_to(tmp_path / "objects")
    with pytest.raises(OSError):
        FileTree(f"file:{tmp_path}").read(1, "a")


def test_file_is_replaced_only_on_content_change_without_affecting_readers(tmp_path):
    tree = FileTree(f"file:{tmp_path}")
    path = tmp_path / "objects" / "1" / "a"
    tree.write(1, "a", b"old", None)
    os.utime(path, ns=(0, 0))
    with path.open("rb") as reader:
        assert tree.write(1, "a", b"old", None).modified_ns > 0
        assert path.stat().st_ino == os.fstat(reader.fileno()).st_ino
        tree.write(1, "a", b"new", None)
        assert (reader.read(), path.read_bytes()) == (b"old", b"new")


def test_only_remote_stores_use_multiple_threads():
    assert [
        FileTree(root).threads for root in ("file:/store", "s3a://bucket/store")
    ] == [1, 4]


def test_overwrite_logs_separate_event(spark, store, tmp_path):
    store.put(create_objects_df(spark, {"a.json": b"old"}))
    events_df = store.put(create_objects_df(spark, {"a.json": b"newer"}))
    metadata_df = events_df.select("event_name", "size_bytes", "md5", "content_type")
    md5 = hashlib.md5(b"newer").hexdigest()
    assert_rows_equal(metadata_df, [("ObjectCreated:Put", 5, md5, "text/plain")])
    assert (
        len({event["event_id"] for event in read_logged_events(tmp_path / "store")})
        == 2
    )


def test_next_run_logs_writes_from_interrupted_run_exactly_once(spark, store, tmp_path):
    with stopping_at(Folder, "move_to"):
        store.put(create_objects_df(spark, {"written": b"1"}))
    assert read_logged_keys(tmp_path / "store") == []
    with stopping_at(ObjectStore, "restore"):
        store.put(create_objects_df(spark, {"never written": b"2"}))
    store.put(create_objects_df(spark, {"later": b"3"}))
    assert read_logged_keys(tmp_path / "store") == ["later", "written"]


def test_task_retries_do_not_duplicate_files_or_events(spark, store, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    contents = {f"file-{i}": b"x" * i for i in range(10)}
    store.put(
        create_objects_df(spark, contents)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, OBJECTS_SCHEMA)
    )
    assert read_stored_files(tmp_path / "store") == {
        f"1/{key}": body for key, body in contents.items()
    }
    assert read_logged_keys(tmp_path / "store") == sorted(contents)
