"""Readers and writers for NDJSON datasets and folders of NDJSON batch files.

Batch files are small and can number in the millions, so their paths are only ever held in
DataFrames, and all listing, reading and writing runs on the executors.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from herdflow.operators.layout import cached, compact_partitions
from herdflow.operators.messages import LOG_ORDER
from herdflow.schemas import BATCH_SUFFIX, BINARY, LISTED_FILE_SCHEMA, build_schema
from herdflow.sources import storage, task_files
from herdflow.sources.tables import (
    AppendTable,
    overwrite_output,
    create_local_df,
    stream_parquet,
)

log = logging.getLogger(__name__)

_EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Every line repeats all field names, so datasets larger than a few hundred megabytes are gzipped.
MAX_PLAIN_LINES = 1_000_000
# Gzip is not splittable: each file is read by a single task, so cap the file size.
LINES_PER_GZIP_FILE = 100_000


def should_compress(df: DataFrame) -> bool:
    """Return whether ``df`` is too large for plain NDJSON. Runs a count, so materialize it first."""
    return df.count() > MAX_PLAIN_LINES


def write_ndjson(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write one JSON object per row, including null fields, and overwrite any previous output.

    With ``compress``, write ``.json.gz`` files, which ``read_ndjson`` also supports.
    """
    options = {"ignoreNullFields": "false", "timestampNTZFormat": _EXACT_TIME}
    if compress:
        options |= {
            "compression": "gzip",
            "zlib.compress.level": "BEST_SPEED",
            "maxRecordsPerFile": str(LINES_PER_GZIP_FILE),
        }
    overwrite_output(df, path, "json", **options)


def read_ndjson(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read NDJSON, matching fields by name. A line that doesn't match the schema fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def _repartition_by(df: DataFrame, name: str) -> DataFrame:
    """Repartition by column ``name`` across all shuffle partitions, as even tiny rows imply file I/O."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), name
    )


def write_batch_files(records: DataFrame, folder: str, max_lines: int) -> DataFrame:
    """Write each message's ``record``, in log order, to the file ``name`` under ``folder``.

    Records are split into files of up to ``max_lines``, and ``{}`` in the name is replaced with the
    file number. Writing is lazy and happens when the returned file listing is evaluated. Names and
    contents depend only on the rows, so task and job retries are idempotent. Existing files are
    never overwritten.
    """
    folder = storage.qualify_path(records.sparkSession, folder)
    sorted_df = _repartition_by(records, "name").sortWithinPartitions(
        "name", *LOG_ORDER, "record"
    )
    lines_df = sorted_df.select("name", col("record").cast("binary"))
    return lines_df.mapInArrow(
        partial(task_files.write_files, folder, max_lines), LISTED_FILE_SCHEMA
    )


def list_batch_files(spark: SparkSession, folder: str, recursive: bool) -> DataFrame:
    """List all files with the batch suffix. If the folder is missing, warn and return no rows."""
    if not storage.exists(spark, folder):
        log.warning("The folder %s does not exist", folder)
    root_df = create_local_df(
        spark, [(f"{storage.qualify_path(spark, folder)}/", None)], LISTED_FILE_SCHEMA
    )
    entries = root_df.mapInArrow(
        partial(task_files.expand_folders, False), LISTED_FILE_SCHEMA
    )
    if recursive:
        expand_recursively = partial(task_files.expand_folders, True)
        entries = _repartition_by(entries, "file_path").mapInArrow(
            expand_recursively, LISTED_FILE_SCHEMA
        )
    return entries.filter(col("file_path").endswith(BATCH_SUFFIX))


def read_batch_files(listing_df: DataFrame) -> DataFrame:
    """Return one row per listed file with its ``content``. The listing may be a stream."""
    files_df = _repartition_by(
        listing_df.select(*LISTED_FILE_SCHEMA.names), "file_path"
    )
    contents_df = files_df.mapInArrow(
        task_files.read_files, build_schema(LISTED_FILE_SCHEMA, content=BINARY)
    )
    return contents_df.withColumn("content", col("content").cast("string"))


def stream_batch_files(manifest: AppendTable) -> DataFrame:
    """Stream the files listed in an append-only manifest, delivering each file once."""
    if not storage.exists(manifest.spark, manifest.path):
        manifest.write_load("none", manifest.read())
    return read_batch_files(
        stream_parquet(manifest.spark, manifest.path, LISTED_FILE_SCHEMA)
    )


def stream_batch_folder(spark: SparkSession, folder: str, catalogue: str) -> DataFrame:
    """Add new batch files under ``folder`` to the manifest at ``catalogue``, then stream its files."""
    manifest = AppendTable(spark, catalogue, LISTED_FILE_SCHEMA)
    new_files = list_batch_files(spark, folder, recursive=True).join(
        manifest.read(), "file_path", "anti"
    )
    with cached(new_files):
        if new_files.count():
            manifest.write_load(
                storage.unique_name("listing"), compact_partitions(new_files)
            )
    return stream_batch_files(manifest)
