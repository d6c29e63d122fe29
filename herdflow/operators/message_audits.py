"""Audit reports on message payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    is_variant_null,
    lit,
    map_entries,
    when,
)

from herdflow.functions import strict_json
from herdflow.functions.times import (
    YEAR_10000,
    from_epoch_seconds,
    hour_of,
    format_wire_hour,
)
from herdflow.operators.layout import with_exchange_reuse, spread, with_computed_once
from herdflow.operators.messages import (
    LOG_ORDER,
    accepted,
    decode,
    validate_messages,
    is_accepted,
    is_converted,
    get_json_field,
)


def temperatures_by_unit(messages: DataFrame) -> DataFrame:
    """Summarise normalised temperatures by source unit. The ranges reveal unconverted units."""
    readings = accepted(messages).fillna({"sent_unit": "(none)"})
    return readings.groupBy("sent_unit").agg(
        count("*").alias("messages"),
        count("temperature").alias("with_temperature"),
        F.min("temperature").alias("min_temperature"),
        avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def find_hour_stamp_mismatches(messages: DataFrame) -> DataFrame:
    """Find accepted messages whose ``hour_ts`` is not the hour of their epoch ``timestamp``."""
    seconds = col("timestamp")
    raw_hour = get_json_field("hour_ts")
    derived_hour = format_wire_hour(from_epoch_seconds(floor(seconds)))
    with_hours = with_computed_once(
        accepted(messages, ["timestamp", "hour_ts"]),
        sent_hour=strict_json.as_text(raw_hour),
        expected_hour=when((seconds >= 0) & (seconds < YEAR_10000), derived_hour),
    )
    sent = col("sent_hour")
    expected = col("expected_hour")
    mismatch_reason = (
        when(raw_hour.isNull() | is_variant_null(raw_hour), "missing")
        .when(sent.isNull(), "not_text")
        .when(col("hour_ts").isNull(), "malformed")
        .when(expected.isNull(), "no_timestamp")
        .otherwise("mismatch")
    )
    return with_hours.filter(sent.isNull() | ~sent.eqNullSafe(expected)).select(
        "partition_id", "msg_offset", mismatch_reason.alias("verdict"), sent, expected
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Report frequency and first and last occurrence per topic, top-level field and JSON type."""
    objects = decode(spread(messages, *LOG_ORDER)).filter(col("outcome") == "object")
    # Append a null sentinel entry to count the objects in the same pass.
    entries = array_append(map_entries("members"), lit(None))
    counts = with_exchange_reuse(
        objects.select("topic", "broker_time", inline(entries))
        .groupBy(
            "topic",
            col("key").alias("field_name"),
            strict_json.type_of(col("value")).alias("json_type"),
        )
        .agg(
            count("key").alias("messages"),
            count_if(col("key").isNull()).alias("objects"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    totals = counts.groupBy("topic").agg(F.sum("objects").alias("topic_objects"))
    return (
        counts.filter(col("messages") > 0)
        .join(totals, "topic")
        .withColumn("share", col("messages") / col("topic_objects"))
        .select(
            "topic",
            "field_name",
            "json_type",
            "messages",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def aggregate_enabled_sensors_hourly(
    messages: DataFrame, sensor_types: DataFrame
) -> DataFrame:
    """Compute hourly statistics per cow for every enabled sensor.

    Adding a sensor only requires a new row in ``sensor_types``.
    """
    readings = accepted(messages, ["cow_id", "hour_ts"], all_members=True)
    raw_value = strict_json.as_number(col("value"))
    value = when(col("sensor_name") == "temperature", col("temperature")).otherwise(
        raw_value
    )
    return (
        readings.filter(col("cow_id").isNotNull())
        .select("cow_id", hour_of("hour_ts").alias("hour_ts"), "temperature", "members")
        .select("*", explode("members").alias("sensor_name", "value"))
        .join(sensor_types.filter("enabled"), "sensor_name", "left_semi")
        .withColumn("value", value)
        .groupBy("cow_id", "hour_ts", "sensor_name")
        .agg(
            count("value").alias("value_count"),
            avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("value_count") > 0)
    )


def count_validation_outcomes_hourly(messages: DataFrame) -> DataFrame:
    """Count messages by validation outcome per topic and broker hour. Supports streaming input."""
    reason = col("reason")
    return (
        validate_messages(messages)
        .select(
            "topic", hour_of("broker_time").alias("broker_hour"), "reason", "sent_unit"
        )
        .groupBy("topic", "broker_hour")
        .agg(
            count("*").alias("total"),
            count_if(reason == "empty").alias("empty"),
            count_if(reason == "undecodable").alias("undecodable"),
            count_if(reason == "not_object").alias("not_object"),
            count_if(reason.isin("missing_cow_id", "missing_sensor_id")).alias(
                "missing_key"
            ),
            count_if(reason == "bad_temperature").alias("bad_temperature"),
            count_if(is_accepted()).alias("accepted"),
            count_if(is_converted()).alias("converted"),
        )
    )
