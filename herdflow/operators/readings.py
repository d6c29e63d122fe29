"""Readings table operations: completeness checks, deduplication, upserts and export formats."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    struct,
    timestamp_add,
    to_json,
    when,
)

from herdflow.functions.numbers import finite_or_null, is_finite
from herdflow.functions.times import (
    event_time,
    from_epoch_seconds,
    hour_of,
    format_wire_hour,
)
from herdflow.operators.layout import broadcast_if_small
from herdflow.schemas import (
    DOUBLE,
    MEASURES,
    MODEL_INPUT_SCHEMA,
    READING_SCHEMA,
    STORED_READING_SCHEMA,
    WIRE_READING_SCHEMA,
)

# Natural key: rows that match exactly on these columns are versions of the same reading.
READING_KEY = ("cow_id", "timestamp")
# Selecting a whole row per group needs a sort, which is fastest with a high-cardinality key first.
_READING_KEY_TIME_FIRST = ("timestamp", "cow_id")
# Fields required, in addition to the measures, to include a reading in the features.
REQUIRED_CONTEXT = (
    "cow_id",
    "sensor_id_transformed",
    "timestamp",
    "hour_ts",
    "is_ruminating",
)
REQUIRED_FIELDS = (*REQUIRED_CONTEXT, *MEASURES)


def has_reading_key() -> Column:
    """Check whether both key columns are non-null."""
    return col("cow_id").isNotNull() & col("timestamp").isNotNull()


def key_partition_time() -> Column:
    """Derive a timestamp from the key so that all versions of a reading share a partition."""
    return coalesce(event_time(col("timestamp")), from_epoch_seconds(lit(0)))


def is_valid_field(readings: DataFrame, name: str) -> Column:
    """Check whether a field is non-null and, if it is a floating-point number, finite."""
    not_null = col(name).isNotNull()
    return (
        not_null & is_finite(col(name))
        if readings.schema[name].dataType == DOUBLE
        else not_null
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    double_cols = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_cols})


def filter_complete_readings(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Keep readings whose required fields are all valid, and truncate ``hour_ts`` to the hour."""
    checks = (is_valid_field(readings, name) for name in (*REQUIRED_CONTEXT, *measures))
    return readings.filter(reduce(operator.and_, checks)).withColumn(
        "hour_ts", hour_of("hour_ts")
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_ts``, the sensor's event time as a UTC timestamp."""
    return readings.withColumn("event_ts", event_time(col("timestamp")))


def is_on_time(grace_hours: int = 1) -> Column:
    """Check whether a complete reading was loaded within the grace period after its hour ended."""
    return col("loaded_at") <= timestamp_add("HOUR", lit(1 + grace_hours), "hour_ts")


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the most recently loaded row per key, with the key's row count in ``copies``.

    Ties are broken by the greatest remaining values in column order, so row order never matters.
    """
    value_cols = [name for name in READING_SCHEMA.names if name not in READING_KEY]
    return (
        nullify_non_finite(readings)
        .filter(has_reading_key())
        .groupBy(*_READING_KEY_TIME_FIRST)
        .agg(
            F.max(struct("loaded_at", *value_cols)).alias("newest"),
            count("*").alias("copies"),
        )
        .select(*READING_KEY, "newest.*", "copies")
        .select(*STORED_READING_SCHEMA.names, "copies")
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate parsed messages by reading key, keeping the first to reach the broker."""
    order_cols = ("broker_time", "partition_id", "msg_offset")
    value_cols = [
        name for name in messages.columns if name not in (*READING_KEY, *order_cols)
    ]
    return (
        messages.groupBy(*_READING_KEY_TIME_FIRST)
        .agg(F.min(struct(*order_cols, *value_cols)).alias("first"))
        .select(*READING_KEY, "first.*")
        .select(*messages.columns)
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate parsed lines by reading key, keeping the last line from the latest file."""
    order_cols = ("loaded_at", "file_path", "line_no")
    value_cols = [name for name in READING_SCHEMA.names if name not in READING_KEY]
    return (
        lines.groupBy(*_READING_KEY_TIME_FIRST)
        .agg(F.max(struct(*order_cols, *value_cols)).alias("last"))
        .select(*READING_KEY, "last.*")
        .select(*STORED_READING_SCHEMA.names)
    )


def find_existing_keys(
    target: DataFrame, source: DataFrame, source_count: int
) -> DataFrame:
    """Return the distinct reading keys in ``source`` that already exist in ``target``.

    If ``source_count`` is small, the source keys are broadcast and matched during the scan.
    Otherwise the target keys are deduplicated before the shuffle.
    """
    source_keys = broadcast_if_small(source.select(*READING_KEY), at_most=source_count)
    existing_keys = (
        target.select(*READING_KEY)
        .distinct()
        .join(source_keys, list(READING_KEY), "left_semi")
    )
    return broadcast_if_small(existing_keys, at_most=source_count)


def upsert_readings(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all target rows with a matching key.

    Unmatched target rows keep their ``origin``; source rows get 'updated' or 'inserted'.
    ``source`` must be unique by key and should be materialized, as it is read several times. A
    small source is broadcast to avoid shuffling the target rows.
    """
    join_keys = list(READING_KEY)
    source_count = source.count()
    existing_keys = find_existing_keys(target, source, source_count).withColumn(
        "origin", lit("updated")
    )
    upserts = source.join(existing_keys, join_keys, "left").fillna(
        {"origin": "inserted"}
    )
    unchanged = target.join(
        broadcast_if_small(source.select(*join_keys), at_most=source_count),
        join_keys,
        "left_anti",
    )
    return unchanged.unionByName(upserts).select(*target.columns)


def model_input(readings: DataFrame) -> DataFrame:
    """Select the nine input columns for scaling and clustering, with non-finite values as null."""
    return nullify_non_finite(readings.select(*MODEL_INPUT_SCHEMA.names))


def to_wire_messages(readings: DataFrame, topic: str) -> DataFrame:
    """Serialise readings as keyless UTF-8 JSON messages, skipping rows with a null ``hour_ts``."""
    fields = [name for name in READING_SCHEMA.names if name != "temperature_unit"]
    json_options = {"ignoreNullFields": "false"}
    message = when(
        col("temperature_unit").isNull(), to_json(struct(*fields), json_options)
    ).otherwise(to_json(struct(*READING_SCHEMA.names), json_options))
    return (
        nullify_non_finite(readings.filter(col("hour_ts").isNotNull()))
        .withColumn("hour_ts", format_wire_hour(col("hour_ts")))
        .select(lit(topic).alias("topic"), message.cast("binary").alias("value"))
    )


def parse_wire_messages(messages: DataFrame) -> DataFrame:
    """Deserialise the output of ``to_wire_messages`` into JSON text and parsed fields."""
    return (
        messages.withColumn("message", col("value").cast("string"))
        .withColumn(
            "fields", from_json("message", WIRE_READING_SCHEMA, {"mode": "FAILFAST"})
        )
        .select("topic", "message", "fields.*")
    )
