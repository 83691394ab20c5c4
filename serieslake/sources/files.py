"""Read and write whole files at exact paths from Spark tasks, using PyArrow filesystems.

Spark's writers generate their own file names, and its readers skip empty files and names that
start with `_` or `.`, so neither is suitable for mirroring files.
"""

from __future__ import annotations

import errno
import hashlib
import io
import os
import posixpath
import stat
import uuid
from collections.abc import Callable
from functools import cached_property
from pathlib import PurePosixPath
from typing import NamedTuple, TypeVar
from urllib.parse import quote

from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Object stores have atomic writes and do not need parent directories.
_OBJECT_STORES = ("s3", "gcs", "abfs")
_REMOTE_THREADS = 4

Found = TypeVar("Found")


class ObjectVersion(NamedTuple):
    """Object metadata that is available without reading the content."""

    size_bytes: int
    modified_ns: int
    at_exact_key: bool


def read_uri(uri: str) -> bytes:
    """Read the file at a percent-encoded URI as bytes."""
    if "%2f" in uri.lower():
        raise ValueError(f"An encoded slash would lead out of the folder: {uri}")
    return _read(*_resolve_filesystem(uri))


def read_first_line(uri: str) -> str | None:
    """Return the first line that is not empty or all spaces. Supports compressed files."""
    filesystem, path = _resolve_filesystem(uri)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", "replace"
    ) as lines:
        return next((line.rstrip("\n") for line in lines if line.strip(" \n")), None)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style directory URI to an Arrow filesystem and path."""
    return _resolve_filesystem(quote(uri, safe="/:@"))


def write_atomic(
    filesystem: fs.FileSystem,
    path: str,
    content: bytes,
    drafts: str,
    content_type: str | None = None,
) -> None:
    """Create or overwrite a file atomically, so readers never see a partial write.

    On filesystems without atomic writes, write a temporary file in `drafts` and move it into place.
    """
    if filesystem.type_name in _OBJECT_STORES:
        _write(filesystem, path, content, content_type)
        return
    if filesystem.type_name == "local" and _touch_if_unchanged(path, content):
        return
    for directory in {posixpath.dirname(path), drafts}:
        filesystem.create_dir(directory)
    temp_path = f"{drafts}/.{uuid.uuid4().hex}.part"
    try:
        _write(filesystem, temp_path, content, content_type)
        filesystem.move(temp_path, path)
    except OSError:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
        raise


class FileTree:
    """Store objects as files at `<root>/objects/<site_id>/<object_key>`.

    The exact key is tried first, unless it has an empty, `.` or `..` segment and would resolve to
    a different path. The filesystem may still reject it as too long, or because of a name conflict
    between a file and a directory. Such objects are stored under the hash of their key in
    `<root>/escaped/<site_id>`, with `ObjectVersion.at_exact_key` set to False.
    """

    def __init__(self, root_uri: str):
        self._root_uri = root_uri

    @property
    def threads(self) -> int:
        """Number of I/O threads per task. Only remote storage benefits from concurrency."""
        return 1 if self._root_uri.startswith("file:") else _REMOTE_THREADS

    def read(self, site_id: int, key: str) -> bytes | None:
        """Return the object's content, or None if it is missing. Other errors propagate."""
        return self._find(site_id, key, lambda path: _read(self._root[0], path))

    def version(self, site_id: int, key: str) -> ObjectVersion | None:
        """Return the object's size and mtime, or None if it is missing. Other errors propagate."""
        return self._find(site_id, key, self._version_at)

    def write(
        self,
        site_id: int,
        key: str,
        content: bytes,
        content_type: str | None,
        escape: bool = True,
    ) -> ObjectVersion | None:
        """Create or overwrite the object. Return None for a rejected key if `escape` is False."""
        filesystem, root = self._root

        def write_to_path(path: str) -> ObjectVersion:
            write_atomic(
                filesystem, path, content, f"{root}/drafts/{site_id}", content_type
            )
            return self._version_at(path)

        if path := self._exact_path(site_id, key):
            try:
                return write_to_path(path)
            except OSError as error:
                if not self._is_refusal(error, path):
                    raise
        return write_to_path(self._escaped_path(site_id, key)) if escape else None

    @cached_property
    def _root(self) -> tuple[fs.FileSystem, str]:
        return open_folder(self._root_uri)

    def _find(
        self, site_id: int, key: str, read_fn: Callable[[str], Found]
    ) -> Found | None:
        paths = self._exact_path(site_id, key), self._escaped_path(site_id, key)
        for path in filter(None, paths):
            try:
                return read_fn(path)
            except OSError as error:
                if not (
                    isinstance(error, FileNotFoundError)
                    or self._is_refusal(error, path)
                ):
                    raise
        return None

    def _version_at(self, path: str) -> ObjectVersion:
        filesystem, root = self._root
        info = filesystem.get_file_info(path)
        if not info.is_file:
            raise FileNotFoundError(path)
        return ObjectVersion(
            info.size, info.mtime_ns, path.startswith(f"{root}/objects/")
        )

    def _exact_path(self, site_id: int, key: str) -> str | None:
        is_unsafe_key = "\0" in key or not {"", ".", ".."}.isdisjoint(key.split("/"))
        return None if is_unsafe_key else f"{self._root[1]}/objects/{site_id}/{key}"

    def _escaped_path(self, site_id: int, key: str) -> str:
        return f"{self._root[1]}/escaped/{site_id}/{hashlib.sha256(key.encode()).hexdigest()}"

    def _is_refusal(self, error: OSError, path: str) -> bool:
        if error.errno == errno.ENAMETOOLONG:
            return True
        filesystem, _ = self._root
        parents = filesystem.get_file_info(
            [str(parent) for parent in PurePosixPath(path).parents]
        )
        is_directory = filesystem.get_file_info(path).type == fs.FileType.Directory
        return is_directory or any(parent.is_file for parent in parents)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = uri.partition(":")
    if not separator:
        raise ValueError(f"Not an address with a scheme: {uri!r}")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _read(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write(
    filesystem: fs.FileSystem, path: str, content: bytes, content_type: str | None
) -> None:
    metadata = {"Content-Type": content_type} if content_type else None
    with filesystem.open_output_stream(
        path, compression=None, metadata=metadata
    ) as stream:
        stream.write(content)


def _touch_if_unchanged(path: str, content: bytes) -> bool:
    """Update a local file's mtime if it already matches `content`, and return True on success.

    This has the same result as replacing the file, but avoids creating one file and deleting
    another, which would cause disk contention across tasks.
    """
    try:
        file_stat = os.lstat(path)
        if not stat.S_ISREG(file_stat.st_mode) or file_stat.st_size != len(content):
            return False
        with open(path, "rb") as file:
            if file.read() != content:
                return False
        os.utime(path)
    except OSError:
        return False
    return True
