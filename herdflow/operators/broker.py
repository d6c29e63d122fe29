"""Broker log operations: throughput, consumer offsets, consumer lag and batching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
    window,
)

from herdflow.functions.times import epoch_micros, hour_of
from herdflow.operators.layout import broadcast_if_small, with_exchange_reuse
from herdflow.operators.messages import payload_bytes
from herdflow.operators.running import (
    compute_bucket_boundaries,
    with_preceding_count,
    with_preceding_max,
)

_PARTITION_KEYS = ("topic", "partition_id")


def throughput(messages: DataFrame) -> DataFrame:
    """Compute messages, bytes, peak messages per minute and topic share per partition and hour."""
    minute = window("broker_time", "1 minute").start
    topic_hour_window = Window.partitionBy("topic", "broker_hour")
    return (
        messages.select(
            *_PARTITION_KEYS, minute.alias("minute"), payload_bytes().alias("bytes")
        )
        .groupBy(*_PARTITION_KEYS, "minute")
        .agg(count("*").alias("messages"), F.sum("bytes").alias("bytes"))
        .withColumn("broker_hour", hour_of("minute"))
        .groupBy(*_PARTITION_KEYS, "broker_hour")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("messages").alias("peak_minute_messages"),
        )
        .withColumn(
            "topic_share", col("messages") / F.sum("messages").over(topic_hour_window)
        )
    )


def lag_at_commits(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag at each commit and flag commits that rewound the offset.

    Messages and commits are unioned into one timeline per partition, so the log end offset is a
    running maximum. This avoids a range join between commits and earlier messages.
    """
    consumer_keys = ("consumer_group", *_PARTITION_KEYS)
    event_time = col("moment")
    commits = with_exchange_reuse(
        commits.groupBy(*consumer_keys, "committed_at").agg(
            F.max("committed_offset").alias("committed_offset")
        )
    ).withColumn("moment", epoch_micros(col("committed_at")))
    events = messages.select(
        *_PARTITION_KEYS, epoch_micros(col("broker_time")).alias("moment"), "msg_offset"
    ).unionByName(
        commits.select(*_PARTITION_KEYS, event_time), allowMissingColumns=True
    )
    boundaries = compute_bucket_boundaries(events, event_time)

    timeline = events.groupBy(*_PARTITION_KEYS, event_time).agg(
        F.max("msg_offset").alias("highest"),
        bool_or(isnull("msg_offset")).alias("has_commit"),
    )
    log_end_offsets = (
        with_preceding_max(
            with_exchange_reuse(timeline),
            "earlier",
            col("highest"),
            _PARTITION_KEYS,
            event_time,
            boundaries,
        )
        .filter("has_commit")
        .select(
            *_PARTITION_KEYS,
            event_time,
            (greatest("highest", "earlier") + 1).alias("log_end_offset"),
        )
    )
    end_offset = col("log_end_offset")
    committed_offset = col("committed_offset")
    return (
        with_preceding_max(
            commits,
            "previous",
            struct(event_time, committed_offset),
            consumer_keys,
            event_time,
            boundaries,
        )
        .join(log_end_offsets, [*_PARTITION_KEYS, "moment"])
        .select(
            *consumer_keys,
            "committed_at",
            committed_offset,
            end_offset,
            when(end_offset <= committed_offset, 0)
            .otherwise(end_offset - committed_offset)
            .alias("offset_lag"),
            coalesce(
                committed_offset < col("previous.committed_offset"), lit(False)
            ).alias("rewound"),
        )
    )


def unread_offset_ranges(log_ranges: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one consumer group's unread offset range for each partition of one topic.

    Each range starts at the latest commit, even if an earlier commit had a higher offset, or at the
    log start offset if there is no commit.
    """
    latest_commits = commits.groupBy("partition_id").agg(
        F.max(struct("committed_at", "committed_offset")).alias("latest")
    )
    start_offset = coalesce("latest.committed_offset", "start_offset")
    return log_ranges.join(latest_commits, "partition_id", "left").select(
        "partition_id",
        start_offset.alias("start_offset"),
        greatest(start_offset, "end_offset").alias("end_offset"),
        col("latest").isNotNull().alias("had_commit"),
        "latest.committed_at",
    )


def next_offset_ranges(consumed_ranges: DataFrame, log_ranges: DataFrame) -> DataFrame:
    """Return the offset ranges from the end of ``consumed_ranges`` to the end of ``log_ranges``.

    A partition that has since been emptied keeps its offset as an empty range.
    """
    consumed_offsets = consumed_ranges.select(
        "partition_id", col("end_offset").alias("reached")
    )
    start_offset = coalesce("reached", "start_offset")
    return log_ranges.join(consumed_offsets, "partition_id", "full").select(
        "partition_id",
        start_offset.alias("start_offset"),
        greatest(start_offset, "end_offset").alias("end_offset"),
    )


def with_batch_numbers(records: DataFrame, run_size: int, batch_size: int) -> DataFrame:
    """Split one topic's records into runs and each run into batches, in partition and offset order.

    Adds ``position`` (0-based), ``run_no`` and ``batch_no`` (1-based). ``records`` is scanned
    several times, so it should be materialized or cached.
    """
    offset = col("msg_offset")
    position = col("position")
    partition_counts = records.groupBy(*_PARTITION_KEYS).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("topic").orderBy("partition_id")
    )
    base_positions = partition_counts.select(
        *_PARTITION_KEYS, (cumulative_count - col("count")).alias("base")
    )
    return (
        with_preceding_count(
            records,
            "position",
            _PARTITION_KEYS,
            offset,
            compute_bucket_boundaries(records, offset),
        )
        .join(broadcast_if_small(base_positions), list(_PARTITION_KEYS))
        .withColumn("position", position + col("base"))
        .withColumn("run_no", expr(f"position div {run_size} + 1"))
        .withColumn(
            "batch_no", expr(f"int(position % {run_size} div {batch_size} + 1)")
        )
        .drop("base")
    )
