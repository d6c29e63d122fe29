"""Decoding and validation of broker messages before they are ingested as readings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    size,
    translate,
    when,
    zeroifnull,
)

from herdflow.functions import strict_json
from herdflow.functions.numbers import finite_or_null
from herdflow.functions.times import parse_wire_time
from herdflow.operators.layout import spread, with_computed_once
from herdflow.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    READING_SCHEMA,
    SENSOR_TOPIC,
    STRING,
    TIME,
)

LOG_ORDER = ("partition_id", "msg_offset")

_VALIDATION_KEYS = (
    "cow_id",
    "sensor_id_transformed",
    "temperature",
    "temperature_unit",
)
_PARSERS_BY_TYPE = {
    BIGINT: strict_json.as_integer,
    DOUBLE: strict_json.as_number,
    BOOLEAN: strict_json.as_boolean,
    STRING: strict_json.as_text,
    TIME: lambda value: parse_wire_time(strict_json.as_text(value)),
}


def with_parsed_json(
    df: DataFrame, text: Column, keys: Iterable[str] | None = None
) -> DataFrame:
    """Parse ``text`` once, adding ``json_type`` (null for invalid JSON) and object ``members``.

    ``members`` is a struct of ``keys`` if given, which is cheaper, or else a map of all members.
    """
    strict_json.allow_repeated_keys(df.sparkSession)
    parsed = col("_parsed")
    members = strict_json.members(parsed)
    return with_computed_once(df, _parsed=strict_json.parse(text, keys)).select(
        *df.columns,
        strict_json.document_type(parsed).alias("json_type"),
        (strict_json.deduplicate_keys(members) if keys is None else members).alias(
            "members"
        ),
    )


def get_json_field(key: str) -> Column:
    """Return the value of a top-level key in the parsed JSON, or null if the key is missing."""
    return col("members")[key]


def get_reading_field(name: str) -> Column:
    """Return a typed reading field, or null if it is missing, non-finite or of the wrong type."""
    return _PARSERS_BY_TYPE[READING_SCHEMA[name].dataType](get_json_field(name))


def filter_by_topic(messages: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Return the messages for the given topic."""
    return messages.filter(col("topic") == topic)


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return zeroifnull(octet_length("payload")).cast("bigint")


def _payload_text() -> Column:
    return col("payload").cast("string")


def decode(messages: DataFrame, keys: Iterable[str] | None = None) -> DataFrame:
    """Decode payloads, adding ``outcome`` (empty, undecodable or the JSON type) and ``members``.

    Malformed payloads never raise an error.
    """
    outcome = when(payload_bytes() == 0, "empty").otherwise(
        coalesce("json_type", lit("undecodable"))
    )
    return with_parsed_json(messages, _payload_text(), keys).withColumn(
        "outcome", outcome
    )


def validate_messages(
    messages: DataFrame, fields: Sequence[str] = (), all_members: bool = False
) -> DataFrame:
    """Validate messages and convert Fahrenheit temperatures to Celsius.

    Adds ``reason`` (the rejection reason, or null if accepted), ``sent_unit``, the converted
    ``temperature`` and ``temperature_unit``, and any additional reading ``fields``. The two ID keys
    only need to be present: a null ID passes validation and is dropped later with the other
    incomplete readings. Only the exact unit 'F' is converted.
    """
    keys = None if all_members else dict.fromkeys((*_VALIDATION_KEYS, *fields))
    typed_cols = {
        name: get_reading_field(name)
        for name in ("temperature", "temperature_unit", *fields)
    }
    outcome = col("outcome")
    temperature = col("temperature")
    unit = col("temperature_unit")
    rejection_reason = (
        when(outcome.isin("empty", "undecodable"), outcome)
        .when(outcome != "object", "not_object")
        .when(get_json_field("cow_id").isNull(), "missing_cow_id")
        .when(get_json_field("sensor_id_transformed").isNull(), "missing_sensor_id")
    )
    is_fahrenheit = unit == "F"
    celsius = finite_or_null((temperature - 32) * 5.0 / 9.0)
    bad_temperature = when(is_fahrenheit & temperature.isNull(), "bad_temperature")
    decoded = decode(spread(messages, *LOG_ORDER), keys)
    return with_computed_once(
        decoded, reason=rejection_reason, **typed_cols
    ).withColumns(
        {
            "reason": coalesce("reason", bad_temperature),
            "sent_unit": unit,
            "temperature": when(is_fahrenheit, celsius).otherwise(temperature),
            "temperature_unit": when(is_fahrenheit, "C").otherwise(unit),
        }
    )


def is_accepted() -> Column:
    """Check whether a message passed ``validate_messages``."""
    return col("reason").isNull()


def is_converted() -> Column:
    """Check whether a message passed ``validate_messages`` and was sent in Fahrenheit."""
    return is_accepted() & col("sent_unit").eqNullSafe("F")


def accepted(
    messages: DataFrame, fields: Sequence[str] = (), all_members: bool = False
) -> DataFrame:
    """Return the messages that pass ``validate_messages``."""
    return validate_messages(messages, fields, all_members).filter(is_accepted())


def to_ndjson_line() -> Column:
    """Format an accepted message as one NDJSON line, including unknown fields.

    The original text is preserved except for a converted temperature and its unit. Line breaks
    can only occur as whitespace between tokens, so they are replaced with spaces.
    """
    raw_text = _payload_text()
    has_newlines = raw_text.contains("\n") | raw_text.contains("\r")
    single_line = when(has_newlines, translate(raw_text, "\r\n", "  ")).otherwise(
        raw_text
    )
    celsius = coalesce(col("temperature").cast("string"), lit("null"))
    converted = strict_json.replace_members(
        single_line, temperature=celsius, temperature_unit=lit('"C"')
    )
    return when(is_converted(), converted).when(is_accepted(), single_line)


def describe_payloads(messages: DataFrame) -> DataFrame:
    """Return each message's decoding outcome, distinct key count and payload size."""
    return decode(spread(messages, *LOG_ORDER)).select(
        "topic",
        "partition_id",
        "msg_offset",
        "outcome",
        when(col("outcome") == "object", size("members")).alias("key_count"),
        payload_bytes().alias("payload_bytes"),
    )


def peek(messages: DataFrame) -> DataFrame:
    """Preview a small batch of messages, numbered in log order, including skipped ones."""
    is_shown = ~col("outcome").isin("empty", "undecodable", "null")
    return decode(messages, keys=()).select(
        row_number()
        .over(Window.partitionBy("topic").orderBy(*LOG_ORDER))
        .alias("message_no"),
        *LOG_ORDER,
        when(is_shown, "shown").otherwise("skipped").alias("status"),
        when(is_shown, _payload_text()).alias("payload_text"),
    )
