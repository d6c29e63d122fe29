"""Executor-side helpers for listing, reading and writing individual files.

Spark's file sources skip names that start with ``_`` or ``.`` and fail on names with a colon, and
its writers can't control file names. These functions use Arrow's file systems instead. All
locations are fully qualified URIs, such as ``file:/data/farm`` or ``s3a://bucket/farm``.
"""

import re
import sys
import uuid
from collections.abc import Iterator
from datetime import UTC
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value, so executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_URI_PATTERN = re.compile(r"([^:/]+):(//[^/]*)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILE_ENTRY_SCHEMA = pa.schema(
    {"file_path": pa.string(), "written_at": pa.timestamp("us")}
)
_BYTES_PER_BATCH = 8 * 2**20


class _FileSystemCache:
    """A per-task cache of file system connections."""

    def __init__(self):
        self._connected = {}

    def resolve(self, uri: str) -> tuple[FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("//")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}/"
        if root not in self._connected:
            self._connected[root] = FileSystem.from_uri(root)
        file_system, prefix = self._connected[root]
        return file_system, prefix.rstrip("/") + path

    def read(self, uri: str) -> bytes:
        file_system, path = self.resolve(uri)
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def write(self, uri: str, content: bytes) -> FileInfo:
        """Write a file atomically. If it already exists, as on a retry, its content must match."""
        file_system, path = self.resolve(uri)
        if file_system.get_file_info(path).type == FileType.NotFound:
            temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
            file_system.create_dir(path.rpartition("/")[0])
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            file_system.move(temp_path, path)
        elif self.read(uri) != content:
            raise FileExistsError(f"{uri} exists and holds other records")
        return file_system.get_file_info(path)


def _entries(files: list[tuple[str, FileInfo]]) -> pa.RecordBatch:
    mtimes = [
        info.mtime and info.mtime.astimezone(UTC).replace(tzinfo=None)
        for _, info in files
    ]
    return pa.record_batch([[uri for uri, _ in files], mtimes], _FILE_ENTRY_SCHEMA)


def expand_folders(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder (a path ending in ``/``) to its children, or all its files if ``recursive``."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        paths = batch["file_path"].to_pylist()
        yield batch.filter([not path.endswith("/") for path in paths])
        for folder in (path[:-1] for path in paths if path.endswith("/")):
            file_system, path = fs_cache.resolve(folder)
            selector = FileSelector(path, allow_not_found=True, recursive=recursive)
            yield _entries(
                [
                    (
                        folder
                        + info.path.removeprefix(path)
                        + ("" if info.is_file else "/"),
                        info,
                    )
                    for info in file_system.get_file_info(selector)
                    if info.is_file or not recursive
                ]
            )


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each listed file into a new ``content`` column."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for num_read, uri in enumerate(batch["file_path"].to_pylist(), 1):
            contents.append(fs_cache.read(uri))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                yield batch[num_read - len(contents) : num_read].append_column(
                    "content", contents
                )
                contents, buffered_bytes = [], 0


def write_files(
    folder: str, max_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the ``record`` lines of consecutive rows sharing a ``name``, and yield the file entries.

    Each group is split into files of up to ``max_lines``, and ``{}`` in the name is replaced with
    the file number, starting at 1.
    """
    fs_cache = _FileSystemCache()
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in ("name", "record"))
        )
    )
    for name, group in groupby(rows, itemgetter(0)):
        for file_number in count(1):
            if not (lines := [record for _, record in islice(group, max_lines)]):
                break
            uri = f"{folder}/{name.format(file_number)}"
            yield _entries([(uri, fs_cache.write(uri, b"\n".join([*lines, b""])))])
