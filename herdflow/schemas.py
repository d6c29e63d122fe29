"""Field names and explicit schemas for all inputs and outputs.

All timestamps are ``TIMESTAMP_NTZ`` in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SENSOR_TOPIC = "sensor-data"
HEALTH_TOPIC = "cow-health-data"
BATCH_SUFFIX = ".ndjson"

# The six numeric measures used for feature engineering, scaling and clustering.
MEASURES = (
    "temperature",
    "humidity",
    "activity_level",
    "heart_rate",
    "rumination_minutes",
    "milk_yield",
)
HOURLY_MEANS = tuple(f"avg_{measure}" for measure in MEASURES)
FLAGS = (
    "temp_flag",
    "heart_rate_flag",
    "rumination_flag",
    "low_activity_flag",
    "sudden_drop_flag",
)

HEALTHY, AT_RISK, UNWELL = HEALTH_LABELS = ("healthy", "at-risk", "unwell")
NOT_FERTILE, FERTILE = FERTILITY_LABELS = ("not_fertile", "fertile")

# A single sensor reading. In messages and batch files, hour_ts is serialized as a string.
READING_SCHEMA = build_schema(
    cow_id=BIGINT,
    temperature=DOUBLE,
    humidity=DOUBLE,
    timestamp=DOUBLE,
    hour_ts=TIME,
    activity_level=DOUBLE,
    heart_rate=DOUBLE,
    rumination_minutes=DOUBLE,
    location_x=DOUBLE,
    location_y=DOUBLE,
    milk_yield=DOUBLE,
    is_ruminating=BOOLEAN,
    sensor_id_transformed=BIGINT,
    temperature_unit=STRING,
)
WIRE_READING_SCHEMA = build_schema(
    **{field.name: field.dataType for field in READING_SCHEMA} | {"hour_ts": STRING}
)
STORED_READING_SCHEMA = build_schema(READING_SCHEMA, loaded_at=TIME)

MESSAGE_SCHEMA = build_schema(
    topic=STRING,
    partition_id=BIGINT,
    msg_offset=BIGINT,
    broker_time=TIME,
    payload=BINARY,
)
ACCEPTED_MESSAGE_SCHEMA = build_schema(
    build_schema(partition_id=BIGINT, msg_offset=BIGINT), READING_SCHEMA
)
REJECTED_MESSAGE_SCHEMA = build_schema(MESSAGE_SCHEMA, reason=STRING)
OUTGOING_MESSAGE_SCHEMA = build_schema(topic=STRING, value=BINARY)
OFFSET_RANGE_SCHEMA = build_schema(
    partition_id=BIGINT, start_offset=BIGINT, end_offset=BIGINT
)
COMMIT_SCHEMA = build_schema(
    consumer_group=STRING,
    topic=STRING,
    partition_id=BIGINT,
    committed_offset=BIGINT,
    committed_at=TIME,
)

LISTED_FILE_SCHEMA = build_schema(file_path=STRING, written_at=TIME)
BATCH_FILE_SCHEMA = build_schema(LISTED_FILE_SCHEMA, content=STRING)
LOADED_LINE_SCHEMA = build_schema(
    build_schema(file_path=STRING, line_no=BIGINT), STORED_READING_SCHEMA
)
REJECTED_LINE_SCHEMA = build_schema(
    file_path=STRING, line_no=BIGINT, line=STRING, reason=STRING
)

_MEANS_SCHEMA = build_schema(**dict.fromkeys(HOURLY_MEANS, DOUBLE))
HOURLY_SCHEMA = build_schema(
    build_schema(cow_id=BIGINT, hour_ts=TIME),
    _MEANS_SCHEMA,
    ruminating_count=BIGINT,
    records_count=BIGINT,
)
FEATURE_MEANS_SCHEMA = build_schema(
    build_schema(cow_id=BIGINT, feature_hour=TIME), _MEANS_SCHEMA
)
FEATURES_SCHEMA = build_schema(
    FEATURE_MEANS_SCHEMA, **dict.fromkeys(FLAGS, BOOLEAN), health_status=STRING
)

# Input and output of scaling, and input of clustering.
MODEL_INPUT_SCHEMA = build_schema(
    **dict.fromkeys(MEASURES, DOUBLE),
    is_ruminating=BOOLEAN,
    cow_id=BIGINT,
    hour_ts=TIME,
)
PREDICTION_SCHEMA = build_schema(
    cow_id=BIGINT,
    feature_hour=TIME,
    predicted_label=STRING,
    predicted_value=DOUBLE,
    prediction_time=TIME,
)
LOGGED_PREDICTION_SCHEMA = build_schema(
    build_schema(model_name=STRING), PREDICTION_SCHEMA
)
FERTILITY_CHECK_SCHEMA = build_schema(
    check_id=BIGINT,
    cow_id=BIGINT,
    checked_at=TIME,
    fertility_status=STRING,
    note=STRING,
)
SENSOR_TYPE_SCHEMA = build_schema(
    sensor_name=STRING, unit=STRING, min_valid=DOUBLE, max_valid=DOUBLE, enabled=BOOLEAN
)

INPUT_TABLE_SCHEMAS = {
    "readings": STORED_READING_SCHEMA,
    "sensor_messages": MESSAGE_SCHEMA,
    "consumer_commits": COMMIT_SCHEMA,
    "batch_files": BATCH_FILE_SCHEMA,
    "prediction_log": LOGGED_PREDICTION_SCHEMA,
    "fertility_checks": FERTILITY_CHECK_SCHEMA,
    "sensor_types": SENSOR_TYPE_SCHEMA,
    "readings_archive": STORED_READING_SCHEMA,
    "fertility_checks_archive": FERTILITY_CHECK_SCHEMA,
}
