"""Read and write topics as DataFrames, backed by Kafka or a Parquet copy of the broker log.

A ``kafka://<servers>`` location requires the ``spark-sql-kafka-0-10`` package on the classpath. Any
other location is treated as a Parquet table.
"""

import json
import operator
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import groupby
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros, when

from herdflow.functions.times import from_epoch_micros, time_literal
from herdflow.operators.layout import broadcast_if_small
from herdflow.operators.messages import LOG_ORDER, filter_by_topic
from herdflow.schemas import MESSAGE_SCHEMA, OFFSET_RANGE_SCHEMA
from herdflow.sources.tables import read_parquet, create_local_df, stream_parquet

KAFKA_PREFIX = "kafka://"
MESSAGES_PER_TRIGGER = 100_000_000
# Large Kafka partitions are split across tasks, each reading at most this many messages.
MESSAGES_PER_TASK = 300_000
# Maximum ranges in a pushed-down filter. Adjacent partitions' ranges are merged to stay within it.
MAX_PUSHED_RANGES = 32


class Topic(Protocol):
    """A topic that supports batch reads by offset range.

    A range is a ``partition_id`` with a ``start_offset`` and an exclusive ``end_offset``.
    """

    spark: SparkSession
    name: str

    def extent(self) -> DataFrame:
        """Return the current offset range of each non-empty partition without reading payloads."""

    def read(self, ranges: DataFrame) -> DataFrame:
        """Read the messages in the given materialized offset ranges, at most one per partition."""

    def first(self, limit: int) -> DataFrame:
        """Return the first ``limit`` messages in log order."""


def _offset_range_filter(
    first_partition: int, last_partition: int, start: int, end: int
) -> Column:
    return expr(
        f"partition_id >= {first_partition} AND partition_id <= {last_partition}"
        f" AND msg_offset >= {start} AND msg_offset < {end}"
    )


@dataclass(frozen=True)
class TableTopic:
    """A topic backed by a message table. Offset filters are pushed down to skip row groups.

    For replays, ``as_of`` ends each partition's range before its first message at or after that time.
    """

    log: DataFrame
    name: str
    as_of: datetime | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying table."""
        return self.log.sparkSession

    def extent(self) -> DataFrame:
        """See ``Topic``."""
        start = F.min("msg_offset")
        end = F.max("msg_offset") + 1
        if self.as_of:
            reached_cutoff = col("broker_time") >= time_literal(self.as_of)
            end = coalesce(F.min(when(reached_cutoff, col("msg_offset"))), end)
        ranges = (
            filter_by_topic(self.log, self.name).groupBy("partition_id").agg(start, end)
        )
        return ranges.toDF(*OFFSET_RANGE_SCHEMA.names).filter(
            "start_offset < end_offset"
        )

    def _within(self, conditions: Sequence[Column]) -> DataFrame:
        return filter_by_topic(self.log, self.name).filter(
            reduce(operator.or_, conditions, lit(False))
        )

    def read(self, ranges: DataFrame) -> DataFrame:
        """See ``Topic``."""
        range_rows = _filter_non_empty_ranges(ranges)
        group_size = len(range_rows) // MAX_PUSHED_RANGES + 1
        groups = (
            zip(*range_rows[i : i + group_size])
            for i in range(0, len(range_rows), group_size)
        )
        pushdown_filters = [
            _offset_range_filter(ids[0], ids[-1], min(starts), max(ends))
            for ids, starts, ends in groups
        ]
        exact_ranges = broadcast_if_small(
            create_local_df(self.spark, range_rows, OFFSET_RANGE_SCHEMA),
            len(range_rows),
        )
        return (
            self._within(pushdown_filters)
            .join(exact_ranges, "partition_id")
            .filter("msg_offset >= start_offset AND msg_offset < end_offset")
            .select(*MESSAGE_SCHEMA.names)
        )

    def first(self, limit: int) -> DataFrame:
        """See ``Topic``. Only the key columns are scanned to select the messages."""
        keys = (
            filter_by_topic(self.log, self.name)
            .select(*LOG_ORDER)
            .orderBy(*LOG_ORDER)
            .take(limit)
        )
        keys_by_partition = (
            list(group) for _, group in groupby(keys, operator.itemgetter(0))
        )
        return self._within(
            [
                _offset_range_filter(g[0][0], g[0][0], g[0][1], g[-1][1] + 1)
                for g in keys_by_partition
            ]
        )


def _filter_non_empty_ranges(ranges: DataFrame) -> list[tuple[int, int, int]]:
    """Collect and sort the non-empty ranges. The result is small: three integers per partition."""
    return sorted(
        ranges.filter("start_offset < end_offset")
        .select(*OFFSET_RANGE_SCHEMA.names)
        .collect()
    )


def to_message_schema(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        from_epoch_micros(unix_micros("timestamp")).alias("broker_time"),
        col("value").alias("payload"),
    )


def _bootstrap_server_options(location: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": location.removeprefix(KAFKA_PREFIX)}


def stream_options(location: str, topic: str) -> dict[str, str]:
    """Return the Kafka connector options for streaming a topic from its earliest offsets."""
    return {
        **_bootstrap_server_options(location),
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MESSAGES_PER_TRIGGER),
        "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
    }


def range_options(location: str, topic: str, ranges: Sequence[tuple]) -> dict[str, str]:
    """Return the Kafka connector options for reading only the given offset ranges."""
    partitions, starts, ends = zip(*ranges)
    return {
        **_bootstrap_server_options(location),
        "assign": json.dumps({topic: partitions}),
        "startingOffsets": json.dumps({topic: dict(zip(partitions, starts))}),
        "endingOffsets": json.dumps({topic: dict(zip(partitions, ends))}),
        "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
    }


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by a Kafka broker."""

    spark: SparkSession
    location: str
    name: str

    def extent(self) -> DataFrame:
        """See ``Topic``. Uses the Kafka client, as Spark's connector doesn't expose offset ranges."""
        kafka = self.spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        config = {"bootstrap.servers": self.location.removeprefix(KAFKA_PREFIX)}
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            partitions = [
                kafka.common.TopicPartition(self.name, partition_id)
                for partition_id in partition_ids
            ]
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
            ranges = [(tp.partition(), starts[tp], ends[tp]) for tp in partitions]
        return create_local_df(self.spark, ranges, OFFSET_RANGE_SCHEMA).filter(
            "start_offset < end_offset"
        )

    def _fetch(self, ranges: Sequence[tuple]) -> DataFrame:
        if not ranges:
            return create_local_df(self.spark, [], MESSAGE_SCHEMA)
        options = range_options(self.location, self.name, ranges)
        return to_message_schema(
            self.spark.read.format("kafka").options(**options).load()
        )

    def read(self, ranges: DataFrame) -> DataFrame:
        """See ``Topic``."""
        return self._fetch(_filter_non_empty_ranges(ranges))

    def first(self, limit: int) -> DataFrame:
        """See ``Topic``. Reads partitions one at a time until ``limit`` is reached."""
        messages = []
        for offset_range in _filter_non_empty_ranges(self.extent()):
            if len(messages) < limit:
                messages += self._fetch([offset_range]).take(limit - len(messages))
        return create_local_df(self.spark, messages, MESSAGE_SCHEMA)


def open_topic(spark: SparkSession, location: str, topic: str) -> Topic:
    """Return a Kafka-backed or table-backed topic, depending on ``location``."""
    if location.startswith(KAFKA_PREFIX):
        return KafkaTopic(spark, location, topic)
    return TableTopic(read_parquet(spark, location, MESSAGE_SCHEMA), topic)


def read_topic_stream(spark: SparkSession, location: str, topic: str) -> DataFrame:
    """Stream a topic from its earliest offset. Progress is tracked in the job's checkpoint."""
    if not location.startswith(KAFKA_PREFIX):
        return filter_by_topic(stream_parquet(spark, location, MESSAGE_SCHEMA), topic)
    reader = spark.readStream.format("kafka").options(**stream_options(location, topic))
    return to_message_schema(reader.load())


def write_messages(messages: DataFrame, location: str) -> None:
    """Append rows of ``topic`` and ``value`` to Kafka or to a Parquet outbox."""
    writer = messages.write.mode("append")
    if location.startswith(KAFKA_PREFIX):
        writer.format("kafka").options(**_bootstrap_server_options(location)).save()
    else:
        writer.parquet(location)
