"""DuckDB SQL for the broker message queries."""

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_JSON_TOKEN_PATTERN = r"[][{}:, \t\r\n]|true|false|null|NaN|-?Infinity|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _json_type_sql(value: str) -> str:
    return f"""CASE json_type({value})
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type({value})) END"""


def parse_json_sql(source: str) -> str:
    """Build SQL that parses the JSON ``text`` column into ``kind``, ``keys`` and ``vals``.

    Keys and values are in reverse order, so lookups find the last occurrence of a duplicate key.
    Tokens are also validated because DuckDB accepts trailing commas and extra spellings of NaN.
    """
    return rf"""
SELECT *, {_json_type_sql("document")} AS kind,
    if(kind = 'object', list_reverse(json_keys(document)), []) AS keys,
    if(kind = 'object', list_reverse(json_extract(document, '$.*')), []) AS vals
FROM (
    SELECT *, regexp_replace(text, '{_JSON_STRING_PATTERN}', '0', 'g') AS skeleton,
        if(json_valid(text) AND regexp_full_match(skeleton, '(?:{_JSON_TOKEN_PATTERN})*')
            AND NOT regexp_matches(skeleton, ',\s*[]}}]'), text, NULL)::JSON AS document
    FROM ({source})
)"""


def _json_value_sql(key: str) -> str:
    return f"vals[list_position(keys, '{key}')]"


def _parse_number_sql(value: str) -> str:
    number_expr = f"TRY_CAST({value}::VARCHAR AS DOUBLE)"
    return f"if(isfinite({number_expr}), {number_expr}, NULL)"


def _parse_integer_sql(value: str) -> str:
    return f"TRY_CAST(regexp_extract({value}::VARCHAR, '^-?[0-9]+$') AS BIGINT)"


def _text(value: str) -> str:
    return (
        f"if(json_type({value}) = 'VARCHAR', json_extract_string({value}, '$'), NULL)"
    )


def _parse_timestamp_sql(text: str) -> str:
    timestamp_expr = f"TRY_CAST({text} AS TIMESTAMP)"
    matches_format = f"length({text}) = 19 AND strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S') = {text}"
    return (
        f"if({matches_format} AND year({timestamp_expr}) > 0, {timestamp_expr}, NULL)"
    )


READING_FIELDS = f"""
    {_parse_integer_sql(_json_value_sql("cow_id"))} AS cow_id,
    {_parse_number_sql(_json_value_sql("temperature"))} AS temperature,
    {_parse_number_sql(_json_value_sql("humidity"))} AS humidity,
    {_parse_number_sql(_json_value_sql("timestamp"))} AS "timestamp",
    {_parse_timestamp_sql(_text(_json_value_sql("hour_ts")))} AS hour_ts,
    {_parse_number_sql(_json_value_sql("activity_level"))} AS activity_level,
    {_parse_number_sql(_json_value_sql("heart_rate"))} AS heart_rate,
    {_parse_number_sql(_json_value_sql("rumination_minutes"))} AS rumination_minutes,
    {_parse_number_sql(_json_value_sql("location_x"))} AS location_x,
    {_parse_number_sql(_json_value_sql("location_y"))} AS location_y,
    {_parse_number_sql(_json_value_sql("milk_yield"))} AS milk_yield,
    CASE {_json_value_sql("is_ruminating")}::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS is_ruminating,
    {_parse_integer_sql(_json_value_sql("sensor_id_transformed"))} AS sensor_id_transformed,
    {_text(_json_value_sql("temperature_unit"))} AS temperature_unit"""

_PARSED_MESSAGES = parse_json_sql("""
SELECT *, try(decode(payload)) AS text, coalesce(octet_length(payload), 0)::BIGINT AS payload_bytes
FROM sensor_messages""")

_VALIDATED_MESSAGES = f"""
SELECT *, CASE
    WHEN payload_bytes = 0 THEN 'empty'
    WHEN kind IS NULL THEN 'undecodable'
    WHEN kind <> 'object' THEN 'not_object'
    WHEN NOT list_contains(keys, 'cow_id') THEN 'missing_cow_id'
    WHEN NOT list_contains(keys, 'sensor_id_transformed') THEN 'missing_sensor_id'
    WHEN temperature_unit = 'F' AND temperature IS NULL THEN 'bad_temperature'
    END AS reason
FROM (SELECT *, {READING_FIELDS} FROM ({_PARSED_MESSAGES}))"""

_ACCEPTED_MESSAGES = f"""
SELECT temperature_unit AS sent_unit, * REPLACE (
    if(temperature_unit = 'F', (temperature - 32) * 5 / 9, temperature) AS temperature,
    if(temperature_unit = 'F', 'C', temperature_unit) AS temperature_unit)
FROM ({_VALIDATED_MESSAGES}) WHERE topic = 'sensor-data' AND reason IS NULL"""

_ACCEPTED_COLUMNS = """partition_id, msg_offset, cow_id, temperature, humidity, "timestamp",
    hour_ts, activity_level, heart_rate, rumination_minutes, location_x, location_y, milk_yield,
    is_ruminating, sensor_id_transformed, temperature_unit"""

INGEST_SENSOR_STREAM = f"SELECT {_ACCEPTED_COLUMNS} FROM ({_ACCEPTED_MESSAGES})"

INGEST_RUN_BATCHES = f"""
WITH numbered AS (
    SELECT partition_id, msg_offset, row_number() OVER (ORDER BY partition_id, msg_offset) - 1 AS n
    FROM ({_ACCEPTED_MESSAGES})
)
SELECT n // 30000 + 1 AS run_no, (n % 30000 // 3000 + 1)::INT AS batch_no,
    'batch_' || batch_no || '.ndjson' AS batch_name, count(*) AS record_count,
    arg_min(partition_id, n) AS first_partition_id, arg_min(msg_offset, n) AS first_offset,
    arg_max(partition_id, n) AS last_partition_id, arg_max(msg_offset, n) AS last_offset
FROM numbered GROUP BY run_no, batch_no"""

INGEST_CONTINUED_RUNS = f"""
WITH cuts AS (
    SELECT partition_id, min(msg_offset) AS cut FROM sensor_messages
    WHERE topic = 'sensor-data' AND broker_time >= TIMESTAMP '2025-04-04' GROUP BY ALL
), numbered AS (
    SELECT if(msg_offset >= cut, 2, 1) AS call_no, * EXCLUDE (partition_id, msg_offset, cut),
        row_number() OVER (PARTITION BY call_no ORDER BY partition_id, msg_offset) - 1 AS n
    FROM ({INGEST_SENSOR_STREAM}) LEFT JOIN cuts USING (partition_id)
)
SELECT call_no, dense_rank() OVER (ORDER BY call_no, n // 30000) AS run_no,
    (n % 30000 // 3000 + 1)::INT AS batch_no, n % 3000 + 1 AS line_no, * EXCLUDE (call_no, n)
FROM numbered"""

INGEST_RESUME_FROM_COMMITS = f"""
WITH latest AS (
    SELECT partition_id, committed_offset FROM consumer_commits
    WHERE consumer_group = 'batch-writer' AND topic = 'sensor-data'
    QUALIFY row_number() OVER (
        PARTITION BY partition_id ORDER BY committed_at DESC, committed_offset DESC) = 1
), placed AS (
    SELECT partition_id, msg_offset, reason, committed_offset IS NOT NULL AS had_commit,
        coalesce(committed_offset, min(msg_offset) OVER (PARTITION BY partition_id)) AS start_offset
    FROM ({_VALIDATED_MESSAGES}) LEFT JOIN latest USING (partition_id) WHERE topic = 'sensor-data'
)
SELECT partition_id, had_commit, start_offset,
    count(*) FILTER (msg_offset >= start_offset) AS consumed,
    count(*) FILTER (msg_offset >= start_offset AND reason IS NULL) AS accepted,
    count(reason) FILTER (msg_offset >= start_offset) AS rejected,
    greatest(max(msg_offset) + 1, start_offset) AS next_offset
FROM placed GROUP BY partition_id, had_commit, start_offset"""

INGEST_QUARANTINE = f"""
SELECT partition_id, msg_offset, broker_time, reason, payload_bytes
FROM ({_VALIDATED_MESSAGES}) WHERE topic = 'sensor-data' AND reason IS NOT NULL"""

DECODE_MESSAGES = f"""
SELECT topic, partition_id, msg_offset,
    if(payload_bytes = 0, 'empty', coalesce(kind, 'undecodable')) AS outcome,
    if(kind = 'object', list_unique(keys), NULL)::INT AS key_count, payload_bytes
FROM ({_PARSED_MESSAGES})"""

PEEK_TOPIC = f"""
SELECT row_number() OVER (ORDER BY partition_id, msg_offset)::INT AS message_no,
    partition_id, msg_offset, if(kind <> 'null', 'shown', 'skipped') AS status,
    if(kind <> 'null', text, NULL) AS payload_text
FROM ({_PARSED_MESSAGES}) WHERE topic = 'cow-health-data' QUALIFY message_no <= 10"""

TEMPERATURE_UNIT_AUDIT = f"""
SELECT coalesce(sent_unit, '(none)') AS sent_unit, count(*) AS messages,
    count(temperature) AS with_temperature, min(temperature) AS min_temperature,
    avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM ({_ACCEPTED_MESSAGES}) GROUP BY 1"""

HOUR_STAMP_CHECK = f"""
WITH stamps AS (
    SELECT partition_id, msg_offset, hour_ts, json_type({_json_value_sql("hour_ts")}) AS stamp_type,
        {_text(_json_value_sql("hour_ts"))} AS sent_hour,
        CASE WHEN "timestamp" >= 0 AND "timestamp" < 253402300800 THEN
            strftime(make_timestamp(floor("timestamp")::BIGINT * 1000000), '%Y-%m-%d %H:00:00')
        END AS expected_hour
    FROM ({_ACCEPTED_MESSAGES})
)
SELECT partition_id, msg_offset, CASE
    WHEN coalesce(stamp_type, 'NULL') = 'NULL' THEN 'missing'
    WHEN sent_hour IS NULL THEN 'not_text'
    WHEN hour_ts IS NULL THEN 'malformed'
    WHEN expected_hour IS NULL THEN 'no_timestamp'
    ELSE 'mismatch' END AS verdict, sent_hour, expected_hour
FROM stamps WHERE (sent_hour = expected_hour) IS NOT TRUE"""

MESSAGE_SCHEMA_CENSUS = f"""
WITH objects AS (
    SELECT topic, broker_time, keys, vals, count(*) OVER (PARTITION BY topic) AS total
    FROM ({_PARSED_MESSAGES}) WHERE kind = 'object'
), fields AS (SELECT *, unnest(list_distinct(keys)) AS field_name FROM objects)
SELECT topic, field_name, {_json_type_sql("vals[list_position(keys, field_name)]")} AS json_type,
    count(*) AS messages, count(*) / max(total) AS share,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM fields GROUP BY 1, 2, 3"""

CONFIGURED_SENSOR_HOURLY = f"""
WITH fields AS (
    SELECT cow_id, hour_ts, temperature, keys, vals, unnest(list_distinct(keys)) AS sensor_name
    FROM ({_ACCEPTED_MESSAGES}) WHERE cow_id IS NOT NULL AND hour_ts IS NOT NULL
), sensed AS (
    SELECT cow_id, date_trunc('hour', hour_ts) AS hour_ts, sensor_name,
        if(sensor_name = 'temperature', temperature,
            {_parse_number_sql("vals[list_position(keys, sensor_name)]")}) AS value
    FROM fields JOIN sensor_types USING (sensor_name) WHERE enabled
)
SELECT cow_id, hour_ts, sensor_name, count(*) AS value_count, avg(value) AS avg_value,
    min(value) AS min_value, max(value) AS max_value
FROM sensed WHERE value IS NOT NULL GROUP BY ALL"""

STREAM_INGEST_COUNTERS = f"""
SELECT topic, date_trunc('hour', broker_time) AS broker_hour, count(*) AS total,
    count(*) FILTER (reason = 'empty') AS empty,
    count(*) FILTER (reason = 'undecodable') AS undecodable,
    count(*) FILTER (reason = 'not_object') AS not_object,
    count(*) FILTER (reason LIKE 'missing%') AS missing_key,
    count(*) FILTER (reason = 'bad_temperature') AS bad_temperature,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason IS NULL AND temperature_unit = 'F') AS converted
FROM ({_VALIDATED_MESSAGES}) GROUP BY ALL"""

STREAM_DEDUPLICATE_MESSAGES = f"""
SELECT {_ACCEPTED_COLUMNS} FROM ({_ACCEPTED_MESSAGES}) WHERE cow_id IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cow_id, "timestamp" ORDER BY broker_time, partition_id, msg_offset) = 1"""

TOPIC_THROUGHPUT = """
WITH minutes AS (
    SELECT topic, partition_id, date_trunc('minute', broker_time) AS minute, count(*) AS n,
        sum(coalesce(octet_length(payload), 0)) AS bytes
    FROM sensor_messages GROUP BY ALL
), hours AS (
    SELECT topic, partition_id, date_trunc('hour', minute) AS broker_hour,
        sum(n)::BIGINT AS messages,
        sum(bytes)::BIGINT AS payload_bytes, max(n) AS peak_minute_messages
    FROM minutes GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic, broker_hour) AS topic_share
FROM hours"""

CONSUMER_LAG = """
WITH commits AS (
    SELECT consumer_group, topic, partition_id, committed_at, max(committed_offset) committed_offset
    FROM consumer_commits GROUP BY ALL
), ends AS (
    SELECT DISTINCT topic, partition_id, broker_time,
        1 + max(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY broker_time) AS log_end
    FROM sensor_messages
)
SELECT c.*, log_end AS log_end_offset,
    if(log_end IS NULL, NULL, greatest(log_end - committed_offset, 0)) AS offset_lag,
    coalesce(committed_offset < lag(committed_offset) OVER (
        PARTITION BY consumer_group, c.topic, c.partition_id ORDER BY committed_at
    ), false) AS rewound
FROM commits c ASOF LEFT JOIN ends e
    ON c.topic = e.topic AND c.partition_id = e.partition_id AND c.committed_at >= e.broker_time"""
