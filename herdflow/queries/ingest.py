"""Queries for ingesting, publishing and auditing broker messages."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from herdflow.operators import broker, message_audits, messages, readings
from herdflow.plans import ingest, runs
from herdflow.queries.defaults import FIRST_CALL_BEFORE
from herdflow.queries.inputs import stream_sensor_topic, read_sensor_topic
from herdflow.schemas import (
    HEALTH_TOPIC,
    OUTGOING_MESSAGE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    SENSOR_TOPIC,
)
from herdflow.sources.storage import new_work_folder
from herdflow.sources.tables import materialize, read_parquet, read_table, stream_table
from herdflow.sources.topics import TableTopic
from herdflow.streaming.ingest import count_messages, deduplicate_topic, land_topic


def _open_topic(
    spark: SparkSession, data_dir: str, name: str = SENSOR_TOPIC
) -> TableTopic:
    return TableTopic(read_table(spark, data_dir, "sensor_messages"), name)


def ingest_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor topic as NDJSON batch files and return a typed row per accepted message."""
    landing_zone = land_topic(
        stream_sensor_topic(spark, data_dir), new_work_folder(spark, "landing")
    )
    return landing_zone.accepted.read()


def ingest_run_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor topic in runs of numbered batch files and return a summary row per file."""
    work_dir = new_work_folder(spark, "runs")
    manifest_df = runs.ingest_in_runs(
        _open_topic(spark, data_dir), f"{work_dir}/state", work_dir
    )
    return manifest_df.select(*runs.BATCH_SUMMARY_SCHEMA.names)


def ingest_continued_runs(
    spark: SparkSession, data_dir: str, first_call_before: datetime = FIRST_CALL_BEFORE
) -> DataFrame:
    """Incrementally ingest a topic snapshot, then the full topic twice; return the readings."""
    topic = _open_topic(spark, data_dir)
    work_dir = new_work_folder(spark, "runs")
    for snapshot in (replace(topic, as_of=first_call_before), topic, topic):
        runs.ingest_in_runs(snapshot, f"{work_dir}/state", work_dir)
        readings_table = runs.load_runs(spark, work_dir)
    return readings_table.read().drop("loaded_at")


def ingest_resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = "batch-writer"
) -> DataFrame:
    """Resume ingestion from a consumer group's committed offsets; return progress per partition."""
    commits_df = read_table(spark, data_dir, "consumer_commits")
    work_dir = new_work_folder(spark, "rest")
    return ingest.resume_from_commits(
        _open_topic(spark, data_dir), commits_df, work_dir, group
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected sensor messages for replay and return each with its rejection reason."""
    rejected_df = messages.validate_messages(read_sensor_topic(spark, data_dir)).filter(
        ~messages.is_accepted()
    )
    return materialize(
        rejected_df.select(*REJECTED_MESSAGE_SCHEMA.names), "quarantine"
    ).select(
        "partition_id",
        "msg_offset",
        "broker_time",
        "reason",
        messages.payload_bytes().alias("payload_bytes"),
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored readings to an outbox table and return each message with its parsed fields."""
    outbox_dir = new_work_folder(spark, "outbox")
    ingest.publish(read_table(spark, data_dir, "readings"), outbox_dir)
    return readings.parse_wire_messages(
        read_parquet(spark, outbox_dir, OUTGOING_MESSAGE_SCHEMA)
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages from all topics and report each payload's type, key count and size."""
    return messages.describe_payloads(read_table(spark, data_dir, "sensor_messages"))


def peek_topic(
    spark: SparkSession, data_dir: str, topic: str = HEALTH_TOPIC, limit: int = 10
) -> DataFrame:
    """Preview the first ``limit`` messages of a topic."""
    return messages.peek(_open_topic(spark, data_dir, topic).first(limit))


def temperature_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperatures after unit conversion, grouped by source unit."""
    return message_audits.temperatures_by_unit(read_sensor_topic(spark, data_dir))


def hour_stamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted messages with a missing, malformed or mismatched ``hour_ts``."""
    return message_audits.find_hour_stamp_mismatches(read_sensor_topic(spark, data_dir))


def message_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and their JSON types for each topic."""
    return message_audits.profile_fields(read_table(spark, data_dir, "sensor_messages"))


def configured_sensor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per cow for each enabled sensor."""
    sensor_types_df = read_table(spark, data_dir, "sensor_types")
    return message_audits.aggregate_enabled_sensors_hourly(
        read_sensor_topic(spark, data_dir), sensor_types_df
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput per topic, partition and hour."""
    return broker.throughput(read_table(spark, data_dir, "sensor_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's offset lag at each commit."""
    commits_df = read_table(spark, data_dir, "consumer_commits")
    return broker.lag_at_commits(
        read_table(spark, data_dir, "sensor_messages"), commits_df
    )


def stream_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of accepted, converted and rejected messages for each topic."""
    messages_df = stream_table(spark, data_dir, "sensor_messages")
    return count_messages(messages_df, new_work_folder(spark, "counters")).read()


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sensor topic, keeping the first delivery of each reading."""
    table = deduplicate_topic(
        stream_sensor_topic(spark, data_dir), new_work_folder(spark, "firsts")
    )
    return table.read().drop("broker_time")
