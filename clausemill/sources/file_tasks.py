"""Executor-side functions that list, read and write files in a folder tree, given Arrow batches of relative paths.

They use PyArrow's file systems, so the tree can be on a shared mount, HDFS, S3 or GCS. This module
imports nothing from the package and is pickled by value, so executors do not need the library installed.
"""

from __future__ import annotations

import os
import posixpath
import sys
import time
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, fetched_at timestamp"

_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 32 << 20
_FIRST_READ_BYTES = 16 << 10
_RETRY_DELAYS_SECONDS = (0.2, 1, 4)

Batches = Iterator[pa.RecordBatch]


def list_folders(root_uri: str, recursive: bool, folders: Batches) -> Batches:
    """List the entries under each folder's `path`, yielding batches that match `ENTRY_SCHEMA`."""
    filesystem, root = open_folder(root_uri)
    paths = (root + path for batch in folders for path in batch["path"].to_pylist())
    entry_iter = (
        entry for path in paths for entry in _list_entries(filesystem, path, recursive)
    )
    while entries := list(islice(entry_iter, _BATCH_ENTRIES)):
        yield pa.record_batch(
            {
                "path": pa.array(
                    [entry.path[len(root) :] for entry in entries], pa.string()
                ),
                "is_folder": pa.array(
                    [entry.type == fs.FileType.Directory for entry in entries],
                    pa.bool_(),
                ),
                "size": pa.array([entry.size or 0 for entry in entries], pa.int64()),
                "fetched_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                ),
            }
        )


def read_files(root_uri: str, files: Batches, until: Sequence[bytes] = ()) -> Batches:
    """Read each `path` and append its `content` or read `error`, yielding batches of bounded size.

    If `until` is given, stop reading a file shortly after all of its markers have been found in order.
    """
    filesystem, root = open_folder(root_uri)
    for batch in files:
        results, buffered_bytes = [], 0
        for rows_read, path in enumerate(batch["path"].to_pylist(), start=1):
            results.append(_read_file(filesystem, root + path, until))
            buffered_bytes += len(results[-1][0] or b"")
            if buffered_bytes >= _BATCH_BYTES or rows_read == batch.num_rows:
                contents, errors = zip(*results, strict=True)
                output = batch[rows_read - len(results) : rows_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                yield output.append_column("error", pa.array(errors, pa.string()))
                results, buffered_bytes = [], 0


def write_files(root_uri: str, files: Batches) -> Batches:
    """Write each row's `content` to its `target` path and yield the batches without the `content` column."""
    filesystem, root = open_folder(root_uri)
    for batch in files:
        for path, content in zip(
            batch["target"].to_pylist(), batch["content"], strict=True
        ):
            _write_file(filesystem, root, path, content.as_buffer())
        yield batch.drop_columns("content")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path (with a trailing slash) for a folder URI resolved by Spark."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        filesystem = fs.LocalFileSystem()
        root = "/" + path.lstrip("/")
        if not os.path.isdir(root):
            raise FileNotFoundError(
                f"This executor does not see {root}, which must be on a mount that all share"
            )
    else:
        filesystem, root = fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
        )
    return filesystem, root.rstrip("/") + "/"


def _list_entries(
    filesystem: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    for entry in filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
    ):
        yield entry
        if recursive and entry.type == fs.FileType.Directory:
            yield from _find_broken_symlinks(filesystem, entry.path)
    yield from _find_broken_symlinks(filesystem, folder)


def _find_broken_symlinks(filesystem: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """Find broken symlinks, which PyArrow omits from listings and which would otherwise go unreported."""
    if filesystem.type_name != "local" or not os.path.isdir(folder):
        return []
    with os.scandir(folder) as entries:
        broken = (
            entry.path
            for entry in entries
            if entry.is_symlink() and not os.path.exists(entry)
        )
        return [
            fs.FileInfo(
                path, fs.FileType.File, mtime_ns=os.lstat(path).st_mtime_ns, size=0
            )
            for path in broken
        ]


def _read_file(
    filesystem: fs.FileSystem, path: str, until: Sequence[bytes]
) -> tuple[bytes | None, str | None]:
    """Return a file's (content, error). Retry with backoff to handle throttling, unless the error is permanent."""
    retry_delays = list(_RETRY_DELAYS_SECONDS)
    while True:
        try:
            with filesystem.open_input_file(path) as file:
                return _read_until_markers(file, until) if until else file.read(), None
        except OSError as error:
            if not retry_delays or isinstance(
                error, FileNotFoundError | PermissionError
            ):
                return (
                    None,
                    f"{type(error).__name__}: {os.strerror(error.errno) if error.errno else error}",
                )
            time.sleep(retry_delays.pop(0))


def _read_until_markers(file: pa.NativeFile, markers: Sequence[bytes]) -> bytes:
    """Read until all markers are found, doubling the buffer so a file without them costs at most two full scans."""
    content, offset = b"", 0
    for marker in markers:
        while (marker_offset := content.find(marker, offset)) < 0:
            if not (chunk := file.read(max(len(content), _FIRST_READ_BYTES))):
                return content
            content += chunk
        offset = marker_offset + len(marker)
    return content


def _write_file(
    filesystem: fs.FileSystem, root: str, path: str, content: pa.Buffer
) -> None:
    # Object store writes are atomic. On other file systems, stage the file outside all firm folders
    # and then rename it, so an interrupted task leaves no partial file in a filing.
    needs_rename = filesystem.type_name in ("local", "hdfs")
    write_path = (
        f"{root}_unfinished/{uuid.uuid4().hex}" if needs_rename else root + path
    )
    if needs_rename:
        filesystem.create_dir(posixpath.dirname(write_path))
        filesystem.create_dir(posixpath.dirname(root + path))
    with filesystem.open_output_stream(write_path, compression=None) as file:
        file.write(content)
    if needs_rename:
        filesystem.move(write_path, root + path)
