"""Hourly and six-hour aggregates of a stream of readings.

Readings can arrive days late, so these jobs store averages and counts in the target table and
upsert each micro-batch into it. No late data is dropped and no state accumulates on the executors.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from herdflow.operators import aggregates
from herdflow.operators.layout import compact_partitions
from herdflow.operators.readings import filter_complete_readings, is_on_time
from herdflow.schemas import BIGINT, HOURLY_SCHEMA, STORED_READING_SCHEMA, build_schema
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.tables import AppendTable
from herdflow.streaming.runner import process_available_batches


def hourly_table(spark: SparkSession, output: str) -> DayPartitionedTable:
    """Return the table ``<output>/hourly``, which has one row per cow and hour."""
    return DayPartitionedTable(spark, f"{output}/hourly", HOURLY_SCHEMA, col("hour_ts"))


def merge_hourly_batch(
    table: DayPartitionedTable, batch_df: DataFrame, batch_id: int
) -> list[date]:
    """Upsert one micro-batch of readings into an hourly table and return the affected days."""
    return table.upsert(
        f"batch-{batch_id}", aggregates.hourly(batch_df), aggregates.combine_hourly
    )


def maintain_hourly(readings: DataFrame, output: str) -> DayPartitionedTable:
    """Incrementally maintain the hourly aggregates of all readings in ``<output>/hourly``."""
    table = hourly_table(readings.sparkSession, output)
    process_available_batches(
        readings,
        f"{output}/_checkpoint",
        lambda batch_df, batch_id: merge_hourly_batch(table, batch_df, batch_id),
    )
    return table


def maintain_six_hourly(readings: DataFrame, output: str) -> DayPartitionedTable:
    """Maintain ``<output>/six_hourly`` by re-aggregating the changed days of the hourly table."""
    spark = readings.sparkSession
    hourly = hourly_table(spark, output)
    schema = aggregates.six_hourly(hourly.read([])).schema
    six_hourly = DayPartitionedTable(
        spark, f"{output}/six_hourly", schema, col("six_hour_window")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = merge_hourly_batch(hourly, batch_df, batch_id)
        six_hourly.replace_days(aggregates.six_hourly(hourly.read(days)))

    process_available_batches(readings, f"{output}/_checkpoint", process_batch)
    return six_hourly


def maintain_hourly_with_deadline(
    readings: DataFrame, output: str
) -> DayPartitionedTable:
    """Aggregate on-time readings into ``<output>/hourly`` and route late ones to ``<output>/late``.

    Lateness depends on each reading's own load time, not on micro-batch boundaries.
    """
    spark = readings.sparkSession
    schema = build_schema(HOURLY_SCHEMA, late_count=BIGINT)
    table = DayPartitionedTable(spark, f"{output}/hourly", schema, col("hour_ts"))
    late_table = AppendTable(spark, f"{output}/late", STORED_READING_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        complete_df = filter_complete_readings(batch_df)
        late_table.write_load(
            str(batch_id), compact_partitions(complete_df.filter(~is_on_time()))
        )
        hourly_df = aggregates.hourly_on_time(complete_df)
        table.upsert(f"batch-{batch_id}", hourly_df, aggregates.combine_hourly)

    process_available_batches(readings, f"{output}/_checkpoint", process_batch)
    return table
