"""Streaming ingestion from the topic to batch files, and from batch files to a readings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from herdflow.operators import batch_lines, messages, readings
from herdflow.operators.layout import cached, compact_partitions
from herdflow.operators.message_audits import count_validation_outcomes_hourly
from herdflow.schemas import (
    ACCEPTED_MESSAGE_SCHEMA,
    LOADED_LINE_SCHEMA,
    READING_SCHEMA,
    REJECTED_LINE_SCHEMA,
    TIME,
    build_schema,
)
from herdflow.sources import landing
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.tables import AppendTable
from herdflow.streaming.runner import process_available_batches


def land_topic(topic: DataFrame, output: str) -> landing.LandingZone:
    """Land a stream of messages under ``output``: batch files, typed records and a quarantine."""
    landing_zone = landing.LandingZone(topic.sparkSession, output)

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(landing.prepare(batch_df)) as prepared_df:
            landing_zone.land(batch_id, prepared_df)

    process_available_batches(topic, f"{output}/_checkpoint", land_batch)
    return landing_zone


def load_files(files: DataFrame, output: str) -> AppendTable:
    """Append a stream of batch files to ``<output>/readings``, loading each file exactly once.

    Lines that aren't JSON objects go to ``<output>/quarantine`` with their file and line number.
    """
    readings_table = AppendTable(
        files.sparkSession, f"{output}/readings", LOADED_LINE_SCHEMA
    )
    quarantine_table = AppendTable(
        files.sparkSession, f"{output}/quarantine", REJECTED_LINE_SCHEMA
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_lines.parse_typed_lines(batch_df)) as lines_df:
            readings_table.write_load(
                str(batch_id), lines_df.filter(batch_lines.is_json_object())
            )
            quarantine_table.write_load(
                str(batch_id),
                compact_partitions(lines_df.filter(~batch_lines.is_json_object())),
            )

    process_available_batches(files, f"{output}/_checkpoint", load_batch)
    return readings_table


def count_messages(topics: DataFrame, output: str) -> DayPartitionedTable:
    """Maintain message counts by topic, hour and validation outcome in ``<output>/counters``."""
    schema = count_validation_outcomes_hourly(topics).schema
    counters_table = DayPartitionedTable(
        topics.sparkSession, f"{output}/counters", schema, col("broker_hour")
    )
    key_columns = schema.names[:2]
    count_columns = schema.names[2:]

    def sum_counts(partial_counts_df: DataFrame) -> DataFrame:
        return partial_counts_df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counters_table.upsert(
            f"batch-{batch_id}", count_validation_outcomes_hourly(batch_df), sum_counts
        )

    process_available_batches(topics, f"{output}/_checkpoint", upsert_counts)
    return counters_table


def deduplicate_topic(topic: DataFrame, output: str) -> DayPartitionedTable:
    """Deduplicate readings into ``<output>/readings``, keeping the first delivery of each.

    Deduplicating against the target table catches arbitrarily late duplicates without growing
    executor state. Accepted messages without a reading key go to ``<output>/no_identity``.
    """
    spark = topic.sparkSession
    schema = build_schema(ACCEPTED_MESSAGE_SCHEMA, broker_time=TIME)
    readings_table = DayPartitionedTable(
        spark, f"{output}/readings", schema, readings.key_partition_time()
    )
    missing_key_table = AppendTable(spark, f"{output}/no_identity", schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = messages.accepted(batch_df, READING_SCHEMA.names).select(
            *schema.names
        )
        with cached(accepted_df):
            missing_key_table.write_load(
                str(batch_id),
                compact_partitions(accepted_df.filter(~readings.has_reading_key())),
            )
            deduplicated_df = readings.first_deliveries(
                accepted_df.filter(readings.has_reading_key())
            )
            readings_table.upsert(
                f"batch-{batch_id}", deduplicated_df, readings.first_deliveries
            )

    process_available_batches(topic, f"{output}/_checkpoint", upsert_batch)
    return readings_table
