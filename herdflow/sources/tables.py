"""Readers and writers for Parquet tables. Reads always use an explicit schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from herdflow.schemas import INPUT_TABLE_SCHEMAS
from herdflow.sources import storage

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_TRIGGER = 256 * 2**30
FILE_STREAM_OPTIONS = {
    "maxBytesPerTrigger": str(BYTES_PER_TRIGGER),
    "recursiveFileLookup": "true",
    # By default, Spark skips files more than a week older than the newest one.
    "maxFileAge": "36500d",
}
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file or folder."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder as a stream that processes each file once."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    parent, separator, name = storage.escape_glob(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    # A streaming source needs a folder or a glob; the braces make a glob, so a single file works too.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` as a stream."""
    return stream_parquet(
        spark, f"{data_dir}/{name}.parquet", INPUT_TABLE_SCHEMAS[name]
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted parameters) whose size is known to the optimiser."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_tables(source_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending ``source_col`` with each row's source table name."""
    tagged_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return create_local_df(spark, [], schema)
    return read_parquet(spark, path, schema)


def overwrite_output(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` to ``path``, replacing a previous output but refusing to overwrite other data."""
    writer = df.write.options(partitionOverwriteMode="static", **options)
    with storage.own_output(df.sparkSession, path):
        writer.save(path, file_format, "overwrite", list(partition_by) or None)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    overwrite_output(df, path, "parquet")
    return read_parquet(df.sparkSession, path, df.schema)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This truncates the lineage: downstream jobs read the stored data, even after executor loss.
    """
    return write_parquet(df, storage.new_work_folder(df.sparkSession, purpose))


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by load ID. Retrying a load does not create duplicates."""

    spark: SparkSession
    path: str
    schema: StructType

    def write_load(self, load_id: str, df: DataFrame) -> None:
        """Write one load, overwriting its partition if it exists."""
        writer = df.select(*self.schema.names).write.option(_SUCCESS_MARKER_KEY, "true")
        writer.mode("overwrite").parquet(f"{self.path}/load={load_id}")

    def loads(self) -> list[str]:
        """Return the IDs of all completed loads."""
        markers = storage.find(self.spark, self.path, "load=*/_SUCCESS")
        return [marker.split("/")[-2].removeprefix("load=") for marker in markers]

    def read(self, load_ids: Sequence[str] = ()) -> DataFrame:
        """Read the given loads, or all loads if none are given."""
        if not load_ids:
            return read_or_empty(self.spark, self.path, self.schema)
        folders = (f"{self.path}/load={load_id}" for load_id in load_ids)
        return self.spark.read.schema(self.schema).parquet(*folders)
