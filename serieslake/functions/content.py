"""Content digests and change detection for deciding whether a file must be copied."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMPTY_MD5 = hashlib.md5(b"", usedforsecurity=False).hexdigest()


def digest_columns(content: Column | str = "content") -> list[Column]:
    """Return the `md5` and `size_bytes` columns, computed from the raw bytes."""
    return [F.md5(content).alias("md5"), size_bytes(content)]


def size_bytes(content: Column | str = "content") -> Column:
    """Return the content length in bytes as the `size_bytes` column."""
    return F.octet_length(content).cast("bigint").alias("size_bytes")


def has_changed(md5: Column, stored_md5: Column) -> Column:
    """Return whether the new and stored digests differ. A missing object is treated as empty."""
    return md5 != F.coalesce(stored_md5, F.lit(_EMPTY_MD5))
