"""Parsing, validation and reconciliation of NDJSON batch files, loaded as one row per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    decode,
    element_at,
    encode,
    is_valid_utf8,
    lit,
    posexplode,
    posexplode_outer,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from herdflow.operators.layout import spread, with_computed_once
from herdflow.operators.messages import (
    get_json_field,
    get_reading_field,
    with_parsed_json,
)
from herdflow.operators.readings import READING_KEY, has_reading_key, find_existing_keys
from herdflow.schemas import BATCH_SUFFIX, READING_SCHEMA

# JSON keys required on every line of a batch file. Missing keys are reported in this order.
REQUIRED_KEYS = (
    "temperature",
    "humidity",
    "timestamp",
    "activity_level",
    "heart_rate",
    "rumination_minutes",
    "location_x",
    "location_y",
    "milk_yield",
    "is_ruminating",
    "sensor_id_transformed",
)


def _split_lines(content: Column) -> Column:
    """Split content into lines, preserving invalid UTF-8 so the affected lines fail to parse."""
    # Splitting on a single character is several times faster than splitting on a regex.
    normalized = replace(replace(content, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    text = when(content.contains("\r"), normalized).otherwise(content)
    latin1_lines = split(decode(text.cast("binary"), "ISO-8859-1"), "\n")
    return when(is_valid_utf8(content), split(text, "\n")).otherwise(
        transform(latin1_lines, lambda line: encode(line, "ISO-8859-1").cast("string"))
    )


def _parse_lines(
    files: DataFrame, keys: Sequence[str], keep_empty_files: bool
) -> DataFrame:
    """Explode each ``.ndjson`` file into lines, numbered from 1, and parse the given keys.

    Lines end with LF, CRLF or CR, and a trailing newline does not add a line. With
    ``keep_empty_files``, an empty file produces one row with a null ``line_no``.
    """
    raw_lines = col("pieces")
    line_count = size(raw_lines) - (element_at(raw_lines, -1) == "").cast("int")
    explode = posexplode_outer if keep_empty_files else posexplode
    lines = (
        files.filter(col("file_path").endswith(BATCH_SUFFIX))
        .select("file_path", "written_at", _split_lines(col("content")).alias("pieces"))
        .select("file_path", "written_at", explode(F.slice(raw_lines, 1, line_count)))
        .select(
            "file_path",
            "written_at",
            (col("pos") + 1).cast("bigint").alias("line_no"),
            col("col").alias("line"),
        )
    )
    return with_parsed_json(spread(lines, "file_path", "line_no"), col("line"), keys)


def _validate_lines(files: DataFrame) -> DataFrame:
    """Return each line's failure ``reason`` (null if valid) and missing required keys."""
    missing_keys_expr = concat_ws(
        ",", *(when(get_json_field(key).isNull(), key) for key in REQUIRED_KEYS)
    )
    lines = with_computed_once(
        _parse_lines(files, REQUIRED_KEYS, keep_empty_files=True),
        missing_fields=when(col("json_type").isNotNull(), missing_keys_expr),
    )
    missing_fields = col("missing_fields")
    is_malformed = col("line_no").isNotNull() & missing_fields.isNull()
    reason = when(is_malformed, "invalid_json").when(
        missing_fields != "", "missing_field"
    )
    return lines.select("file_path", "line_no", reason.alias("reason"), missing_fields)


def find_invalid_lines(files: DataFrame) -> DataFrame:
    """Return lines with invalid JSON or missing required keys. Null values count as present."""
    return _validate_lines(files).filter(col("reason").isNotNull())


def summarize_file_validation(files: DataFrame) -> DataFrame:
    """Return each file's line count, validation status and first invalid line."""
    first_missing = substring_index("missing_fields", ",", 1).alias("missing_field")
    failure = when(
        col("reason").isNotNull(), struct("line_no", "reason", first_missing)
    )
    return (
        _validate_lines(files)
        .groupBy("file_path")
        .agg(count("line_no").alias("line_count"), F.min(failure).alias("first"))
        .select(
            "file_path",
            "line_count",
            col("first").isNull().alias("is_valid"),
            col("first.line_no").alias("first_bad_line"),
            "first.reason",
            "first.missing_field",
        )
    )


def parse_typed_lines(
    files: DataFrame,
    fields: Sequence[str] = READING_SCHEMA.names,
    keep_empty_files: bool = False,
) -> DataFrame:
    """Parse each line into a typed reading, without unit conversion.

    ``loaded_at`` is the file's write time. ``reason`` is null for any JSON object, even an empty
    one, and otherwise gives the parse failure. ``line`` holds the raw text of failed lines and of
    objects without a reading key.
    """
    json_type = col("json_type")
    reason = when(json_type.isNull(), "invalid_json").when(
        json_type != "object", "not_object"
    )
    typed_cols = {name: get_reading_field(name) for name in fields}
    lines = _parse_lines(files, fields, keep_empty_files)
    return with_computed_once(lines, reason=reason, **typed_cols).select(
        "file_path",
        "line_no",
        *fields,
        col("written_at").alias("loaded_at"),
        when(~is_json_object() | ~has_reading_key(), col("line")).alias("line"),
        "reason",
    )


def is_json_object() -> Column:
    """Return a predicate that is true when a parsed line is a JSON object."""
    return col("reason").isNull()


def count_record_keys(files: DataFrame) -> DataFrame:
    """Count lines and JSON objects per file and reading key, including null keys."""
    return (
        parse_typed_lines(files, READING_KEY, keep_empty_files=True)
        .groupBy("file_path", *READING_KEY)
        .agg(
            count("line_no").alias("lines"), count_if(is_json_object()).alias("objects")
        )
    )


def reconcile(key_counts: DataFrame, readings: DataFrame) -> DataFrame:
    """Count lines per file that are unreadable, missing a reading key, already stored or pending.

    ``key_counts`` is scanned several times, so it should be materialized.
    """
    existing_keys = find_existing_keys(readings, key_counts, key_counts.count())
    is_stored = col("is_stored").isNotNull()

    def count_objects_where(condition: Column) -> Column:
        return F.sum(when(condition, col("objects")).otherwise(0))

    return (
        key_counts.join(
            existing_keys.withColumn("is_stored", lit(True)), list(READING_KEY), "left"
        )
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(col("lines") - col("objects")).alias("unreadable"),
            count_objects_where(~has_reading_key()).alias("no_identity"),
            count_objects_where(is_stored).alias("already_stored"),
            count_objects_where(has_reading_key() & ~is_stored).alias("pending"),
        )
    )
