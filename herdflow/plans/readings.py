"""Jobs that validate and maintain the readings table and its source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from herdflow.operators import batch_lines, readings
from herdflow.operators.layout import cached, compact_partitions
from herdflow.schemas import (
    REJECTED_LINE_SCHEMA,
    STORED_READING_SCHEMA,
    STRING,
    build_schema,
)
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.ndjson import list_batch_files, read_batch_files
from herdflow.sources.tables import AppendTable, materialize, write_parquet


def validate_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a validation result per top-level ``.ndjson`` file, or no rows for a missing folder."""
    file_listing = list_batch_files(spark, folder, recursive=False)
    return batch_lines.summarize_file_validation(read_batch_files(file_listing))


def read_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the batch files in a folder recursively.

    Raises ``FileNotFoundError`` if there are none: the path is probably mistyped, and merging it
    would mark the delivery id as applied.
    """
    file_listing = materialize(
        list_batch_files(spark, folder, recursive=True), "delivery"
    )
    if file_listing.isEmpty():
        raise FileNotFoundError(f"there are no batch files under {folder}")
    return read_batch_files(file_listing)


def merge_delivery(
    existing: DataFrame, files: DataFrame, output: str, delivery_id: str
) -> DayPartitionedTable:
    """Upsert a named delivery of batch files into ``<output>/readings``.

    The table is seeded from ``existing``. A delivery rewrites only the partitions for its readings'
    measurement days. Unparseable lines and lines without a key go to ``<output>/quarantine``.
    Merging an already applied delivery id is a no-op, so a replay can't undo later corrections.
    """
    spark = files.sparkSession
    schema = build_schema(STORED_READING_SCHEMA, origin=STRING)
    table = DayPartitionedTable(
        spark, f"{output}/readings", schema, readings.key_partition_time()
    )
    quarantine = AppendTable(spark, f"{output}/quarantine", REJECTED_LINE_SCHEMA)
    reason = coalesce("reason", when(~readings.has_reading_key(), "no_identity"))

    if table.last_change().get("state") == "applied" and not table.not_applied(
        [delivery_id]
    ):
        return table
    with cached(
        batch_lines.parse_typed_lines(files).withColumn("reason", reason)
    ) as lines:
        quarantine.write_load(
            delivery_id, compact_partitions(lines.filter(col("reason").isNotNull()))
        )
        updates = materialize(
            readings.deduplicate_lines(lines.filter(col("reason").isNull())), "winners"
        )
    initial_readings = existing.withColumn("origin", lit("stored"))
    table.apply(
        delivery_id,
        create=lambda: readings.upsert_readings(initial_readings, updates),
        revise=lambda: readings.upsert_readings(
            table.read(table.days_of(updates)), updates
        ),
    )
    return table


def deduplicate(df: DataFrame, output: str) -> DataFrame:
    """Write the latest version of each reading to ``<output>/readings`` and return that table.

    Rows without a valid key are written unchanged to ``<output>/no_identity``.
    """
    has_valid_key = readings.is_valid_field(df, "cow_id") & readings.is_valid_field(
        df, "timestamp"
    )
    write_parquet(
        compact_partitions(df.filter(~has_valid_key)), f"{output}/no_identity"
    )
    return write_parquet(readings.get_latest_versions(df), f"{output}/readings")
