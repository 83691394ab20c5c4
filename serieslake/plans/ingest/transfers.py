"""Bulk transfers: downloading URLs to a table and exporting objects to a directory tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions.content import digest_columns
from serieslake.functions.urls import INVALID_FILE_NAMES
from serieslake.operators.staging import staged
from serieslake.sources.objects import OBJECT_KEY, ObjectStore
from serieslake.sources.tables import publish
from serieslake.sources.web import Fetcher

# File name length limit on common file systems, enforced to keep exports portable.
_MAX_NAME_BYTES = 255


def download(requests: DataFrame, fetcher: Fetcher, path: str) -> DataFrame:
    """Fetch each request's `url` and store the request with its body or error and an `ok` flag."""
    return publish(
        fetcher.fetch(requests).withColumn("ok", F.col("error").isNull()), path
    )


def export_tree(objects: DataFrame, store: ObjectStore) -> DataFrame:
    """Write each object to a file at its unescaped key, then read it back and return its metadata.

    `outcome` is `written`, or `rejected` if the key is not a valid file path or the file system
    refuses it. Nothing is written for a rejected key. Write receipts are kept in the manifest.
    """
    join_keys = list(OBJECT_KEY)
    with staged(_find_directory_conflicts(objects), "folder-keys") as conflicts:
        files = objects.filter(~F.exists(_key_segments(), _is_invalid_file_name)).join(
            conflicts, join_keys, "left_anti"
        )
        receipts = store.restore(files, escape=False).select(*join_keys, "content_type")
    written = store.read(receipts).select(
        *join_keys,
        F.lit("written").alias("outcome"),
        "content_type",
        *reversed(digest_columns()),
    )
    rejected = objects.join(receipts, join_keys, "left_anti")
    rejected = rejected.select(*join_keys, F.lit("rejected").alias("outcome"))
    return written.unionByName(rejected, allowMissingColumns=True)


def _find_directory_conflicts(objects: DataFrame) -> DataFrame:
    parent_paths = F.transform(
        _key_segments(),
        lambda _, depth: F.array_join(F.slice(_key_segments(), 1, depth), "/"),
    )
    directories = objects.select(
        "site_id", F.explode(parent_paths).alias("object_key")
    ).distinct()
    return objects.select(*OBJECT_KEY).join(directories, list(OBJECT_KEY), "left_semi")


def _key_segments() -> Column:
    return F.split("object_key", "/")


def _is_invalid_file_name(segment: Column) -> Column:
    return segment.isin(*INVALID_FILE_NAMES) | (
        F.octet_length(segment) > _MAX_NAME_BYTES
    )
