"""Batch jobs that consume a topic from committed offsets or publish to it."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_add,
    zeroifnull,
)

from herdflow.functions.times import time_literal, utc_now
from herdflow.operators import broker, messages
from herdflow.operators.layout import cached, spread
from herdflow.operators.readings import to_wire_messages
from herdflow.schemas import (
    BOOLEAN,
    COMMIT_SCHEMA,
    OFFSET_RANGE_SCHEMA,
    SENSOR_TOPIC,
    TIME,
    build_schema,
)
from herdflow.sources import landing, topics
from herdflow.sources.tables import AppendTable, union_tables

log = logging.getLogger(__name__)

_POSITIONS_SCHEMA = build_schema(
    OFFSET_RANGE_SCHEMA, had_commit=BOOLEAN, committed_at=TIME
)


def resume_from_commits(
    topic: topics.Topic, commits: DataFrame, output: str, consumer_group: str
) -> DataFrame:
    """Land a consumer group's unread messages, then commit its new offsets.

    New commits are written to ``<output>/commits`` and combined with ``commits`` on the next run.
    Each run saves its offset ranges before reading; after an interruption, the next call processes
    only those ranges. Returns a summary of the run per partition.
    """
    landing_zone = landing.LandingZone(topic.spark, output)
    runs_table = AppendTable(topic.spark, f"{output}/runs", _POSITIONS_SCHEMA)
    commits_table = AppendTable(topic.spark, f"{output}/commits", COMMIT_SCHEMA)

    run_id = str(len(commits_table.loads()))
    if run_id not in runs_table.loads():
        topic_commits = messages.filter_by_topic(
            commits.unionByName(commits_table.read()), topic.name
        )
        group_commits = topic_commits.filter(col("consumer_group") == consumer_group)
        runs_table.write_load(
            run_id, broker.unread_offset_ranges(topic.extent(), group_commits)
        )
    offset_ranges = runs_table.read([run_id])
    with cached(landing.prepare(topic.read(offset_ranges))) as prepared:
        landing_zone.land(int(run_id), prepared)

    # The new commit must be the latest even if another committer's clock runs ahead of this one.
    min_commit_time = timestamp_add("MICROSECOND", lit(1), "committed_at")
    commit_cols = {
        "consumer_group": lit(consumer_group),
        "topic": lit(topic.name),
        "committed_offset": col("end_offset"),
        "committed_at": greatest(time_literal(utc_now()), min_commit_time),
    }
    commits_table.write_load(run_id, offset_ranges.withColumns(commit_cols))
    return _summarize_progress(offset_ranges, landing_zone, run_id)


def _summarize_progress(
    offset_ranges: DataFrame, landing_zone: landing.LandingZone, run_id: str
) -> DataFrame:
    tables = {"accepted": landing_zone.accepted, "rejected": landing_zone.quarantine}
    landed = {
        status: table.read([run_id]).select("partition_id")
        for status, table in tables.items()
    }
    by_partition = union_tables("fate", landed).groupBy("partition_id")
    counts = by_partition.agg(
        count("*").alias("consumed"),
        *(count_if(col("fate") == status).alias(status) for status in tables),
    )
    return offset_ranges.join(counts, "partition_id", "left").select(
        "partition_id",
        "had_commit",
        "start_offset",
        *(zeroifnull(name).alias(name) for name in counts.columns[1:]),
        col("end_offset").alias("next_offset"),
    )


class PublishCounts(NamedTuple):
    """Counts of readings sent and of readings skipped because ``hour_ts`` is null."""

    sent: int
    skipped: int


def publish(readings: DataFrame, sink: str, topic: str = SENSOR_TOPIC) -> PublishCounts:
    """Send readings as keyless JSON messages to ``kafka://<servers>`` or to a Parquet outbox."""
    topics.write_messages(to_wire_messages(spread(readings), topic), sink)
    sent, total = readings.agg(count("hour_ts"), count("*")).first()
    log.info("Sent %d messages to %s, skipped %d readings", sent, topic, total - sent)
    return PublishCounts(sent, total - sent)
