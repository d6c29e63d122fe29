"""File utilities for any file system that Spark supports (HDFS, object stores, local)."""

import json
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from typing import Any

from pyspark.sql import SparkSession

_OUTPUT_MARK = "_herdflow_output"
# Other entries that Spark and this library create at the top level of an output folder.
_OUTPUT_ENTRIES = (
    "part-*,partition_day=*,_SUCCESS,_temporary,_changes,.*.crc,.spark-staging-*"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, glob = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return file_system.globStatus(glob) or []


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob, or ``[]`` if the folder is missing."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under a folder that match a glob."""
    return len(_glob_status(spark, folder, pattern))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so that it resolves identically on every node."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, raising ``FileExistsError`` if the target already exists."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    file_system, target = _resolve(spark, path)
    with closing(file_system.open(target)) as stream:
        return bytes(stream.readAllBytes())


def _write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, target = _resolve(spark, path)
    with closing(file_system.create(target, False)) as stream:
        stream.write(content)


@contextmanager
def own_output(spark: SparkSession, path: str) -> Iterator[None]:
    """Check that ``path`` is safe to overwrite, and mark it as this library's output on success.

    The path must be empty or contain only a previous output, complete or partial. Anything else
    raises ``FileExistsError``, so a mistyped path cannot overwrite data such as an input table.
    """
    file_system, target = _resolve(spark, path)
    entry_count = count(spark, path, "*")
    has_unmanaged_files = entry_count and (
        not count(spark, path, f"{{{_OUTPUT_MARK},_temporary}}")
        or count(spark, path, f"{{{_OUTPUT_MARK},{_OUTPUT_ENTRIES}}}") < entry_count
    )
    if has_unmanaged_files or file_system.isFile(target):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    yield
    _write_new_file(spark, f"{path}/{_OUTPUT_MARK}", b"")


def unique_name(purpose: str) -> str:
    """Generate a unique file or folder name prefixed with ``purpose``."""
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


@cache
def _local_work_root() -> str:
    return tempfile.mkdtemp(prefix="herdflow-")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which all executors share.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_work_root()
    return f"{root.rstrip('/')}/{unique_name(purpose)}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the name of a new staging folder under ``parent`` and delete the folder on success.

    On failure the folder is kept so that a later run can recover from it.
    """
    name = unique_name("staged")
    yield name
    file_system, folder = _resolve(spark, f"{parent}/{name}")
    file_system.delete(folder, True)


def write_json_atomic(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a new JSON file atomically."""
    temp_path = f"{path}.{unique_name('draft')}"
    _write_new_file(spark, temp_path, json.dumps(note).encode())
    move(spark, temp_path, path)


def read_json_or_empty(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file, or return an empty dict if it does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else {}


class Journal:
    """An append-only log of job progress, stored as numbered, atomically written JSON entries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _path(self, number: int) -> str:
        return f"{self._folder}/notes/{number}.json"

    def _count(self) -> int:
        """Count the entries by binary search to avoid listing a long history."""

        def is_missing(number: int) -> bool:
            return not exists(self._spark, self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the journal is empty."""
        return read_json_or_empty(self._spark, self._path(self._count()))

    def append(self, note: dict[str, Any]) -> dict[str, Any]:
        """Append an entry and return it."""
        write_json_atomic(self._spark, self._path(self._count() + 1), note)
        return note
