"""DuckDB SQL for the queries on batch files and the readings table."""

from herdflow.queries.ingest_sql import READING_FIELDS, parse_json_sql

_REQUIRED_KEYS = """['temperature', 'humidity', 'timestamp', 'activity_level', 'heart_rate',
    'rumination_minutes', 'location_x', 'location_y', 'milk_yield', 'is_ruminating',
    'sensor_id_transformed']"""

_STORED_COLUMNS = """cow_id, temperature, humidity, "timestamp", hour_ts, activity_level,
    heart_rate, rumination_minutes, location_x, location_y, milk_yield, is_ruminating,
    sensor_id_transformed, temperature_unit, loaded_at"""

_FILES = "SELECT * FROM batch_files WHERE suffix(file_path, '.ndjson')"

_LINES = parse_json_sql(rf"""
SELECT file_path, written_at, generate_subscripts(lines, 1)::BIGINT AS line_no,
    unnest(lines) AS text
FROM (
    SELECT *,
        regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') lines
    FROM ({_FILES}) WHERE content <> ''
)""")

BATCH_LINE_FAILURES = f"""
SELECT file_path, line_no, if(kind IS NULL, 'invalid_json', 'missing_field') AS reason,
    if(kind IS NULL, NULL, array_to_string(absent, ',')) AS missing_fields
FROM (
    SELECT *, list_filter({_REQUIRED_KEYS}, lambda k: NOT list_contains(keys, k)) AS absent
    FROM ({_LINES})
)
WHERE len(absent) > 0"""

VALIDATE_BATCH_FILES = f"""
WITH sizes AS (SELECT file_path, count(*) AS line_count FROM ({_LINES}) GROUP BY ALL),
firsts AS (
    SELECT * FROM ({BATCH_LINE_FAILURES})
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
)
SELECT file_path, coalesce(line_count, 0) AS line_count, line_no IS NULL AS is_valid,
    line_no AS first_bad_line, reason, string_split(missing_fields, ',')[1] AS missing_field
FROM ({_FILES}) LEFT JOIN sizes USING (file_path) LEFT JOIN firsts USING (file_path)"""

LOAD_BATCHES_TO_READINGS = f"""
SELECT file_path, line_no, {READING_FIELDS}, written_at AS loaded_at
FROM ({_LINES}) WHERE kind = 'object'"""

MERGE_BATCHES_INTO_READINGS = f"""
WITH winners AS (
    SELECT {_STORED_COLUMNS} FROM ({LOAD_BATCHES_TO_READINGS})
    WHERE cow_id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cow_id, "timestamp" ORDER BY loaded_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT {_STORED_COLUMNS}, 'stored' AS origin
FROM readings ANTI JOIN winners USING (cow_id, "timestamp")
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN readings USING (cow_id, "timestamp")
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN readings USING (cow_id, "timestamp")"""

RECONCILE_BATCHES_WITH_READINGS = f"""
WITH lines AS (
    SELECT file_path, CASE
        WHEN kind IS DISTINCT FROM 'object' THEN 'unreadable'
        WHEN cow_id IS NULL OR "timestamp" IS NULL THEN 'no_identity'
        WHEN EXISTS (FROM readings r WHERE r.cow_id = l.cow_id AND r."timestamp" = l."timestamp")
            THEN 'already_stored'
        ELSE 'pending' END AS fate
    FROM (SELECT file_path, kind, {READING_FIELDS} FROM ({_LINES})) l
)
SELECT file_path, count(fate) AS line_count,
    count(*) FILTER (fate = 'unreadable') AS unreadable,
    count(*) FILTER (fate = 'no_identity') AS no_identity,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'pending') AS pending
FROM ({_FILES}) LEFT JOIN lines USING (file_path) GROUP BY ALL"""


def complete_rows_sql(source: str) -> str:
    """Build SQL that selects complete readings, with ``hour_ts`` truncated to the hour."""
    return f"""
SELECT * REPLACE (date_trunc('hour', hour_ts) AS hour_ts) FROM {source}
WHERE cow_id IS NOT NULL AND sensor_id_transformed IS NOT NULL AND hour_ts IS NOT NULL
    AND is_ruminating IS NOT NULL AND isfinite("timestamp") AND isfinite(temperature)
    AND isfinite(humidity) AND isfinite(activity_level) AND isfinite(heart_rate)
    AND isfinite(rumination_minutes) AND isfinite(milk_yield)"""


COMPLETE_READINGS = f"""
SELECT cow_id,
    CASE WHEN round("timestamp") BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(round("timestamp")::BIGINT * 1000000) END AS event_ts,
    hour_ts, temperature, humidity, activity_level, heart_rate, rumination_minutes, milk_yield,
    is_ruminating, sensor_id_transformed
FROM ({complete_rows_sql("readings")})"""

FINITE_READINGS = """
SELECT * REPLACE (
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(humidity), humidity, NULL) AS humidity,
    if(isfinite(activity_level), activity_level, NULL) AS activity_level,
    if(isfinite(heart_rate), heart_rate, NULL) AS heart_rate,
    if(isfinite(rumination_minutes), rumination_minutes, NULL) AS rumination_minutes,
    if(isfinite(location_x), location_x, NULL) AS location_x,
    if(isfinite(location_y), location_y, NULL) AS location_y,
    if(isfinite(milk_yield), milk_yield, NULL) AS milk_yield)
FROM readings"""

DEDUPLICATE_READINGS = f"""
SELECT {_STORED_COLUMNS}, count(*) OVER (PARTITION BY cow_id, "timestamp") AS copies
FROM ({FINITE_READINGS}) WHERE cow_id IS NOT NULL AND isfinite("timestamp")
QUALIFY row_number() OVER (PARTITION BY cow_id, "timestamp" ORDER BY loaded_at DESC,
    temperature DESC, humidity DESC, hour_ts DESC, activity_level DESC, heart_rate DESC,
    rumination_minutes DESC, location_x DESC, location_y DESC, milk_yield DESC, is_ruminating DESC,
    sensor_id_transformed DESC, temperature_unit DESC) = 1"""

READINGS_NULL_PROFILE = """
WITH numbers AS (
    SELECT loaded_at::DATE AS load_day,
        [cow_id, sensor_id_transformed, "timestamp", epoch(hour_ts), is_ruminating::INT,
         temperature, humidity, activity_level, heart_rate, rumination_minutes, milk_yield
        ]::DOUBLE[] AS fields
    FROM readings
), cells AS (
    SELECT load_day, unnest(fields) AS value,
        unnest(['cow_id', 'sensor_id_transformed', 'timestamp', 'hour_ts', 'is_ruminating',
            'temperature', 'humidity', 'activity_level', 'heart_rate', 'rumination_minutes',
            'milk_yield']) AS field_name,
        11 - len(list_filter(fields, lambda v: isfinite(v))) AS faults
    FROM numbers
)
SELECT load_day, field_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(*) FILTER (faults = 1 AND isfinite(value) IS NOT TRUE) AS sole_cause_count,
    count(*) FILTER (faults > 0) AS dropped_rows
FROM cells GROUP BY ALL"""

SENSOR_RANGE_VIOLATIONS = f"""
WITH cells AS (
    SELECT loaded_at::DATE AS load_day, cow_id, sensor_name, value,
        value < min_valid AND NOT isnan(min_valid) AS too_low,
        value > max_valid AND NOT isnan(max_valid) AS too_high
    FROM ({FINITE_READINGS}) UNPIVOT INCLUDE NULLS (value FOR sensor_name IN (temperature, humidity,
        activity_level, heart_rate, rumination_minutes, milk_yield, location_x, location_y))
    JOIN sensor_types USING (sensor_name)
)
SELECT load_day, sensor_name, count(value) AS checked, count(*) FILTER (too_low) AS below_min,
    count(*) FILTER (too_high) AS above_max,
    count(DISTINCT cow_id) FILTER (too_low OR too_high) AS cows_affected
FROM cells GROUP BY ALL"""

SENSOR_ASSIGNMENTS = """
WITH pairs AS (
    SELECT sensor_id_transformed, cow_id, count(*) AS readings,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM readings WHERE sensor_id_transformed IS NOT NULL AND cow_id IS NOT NULL GROUP BY ALL
)
SELECT *, readings / sum(readings) OVER sensor AS share_of_sensor,
    row_number() OVER (sensor ORDER BY readings DESC, cow_id) = 1 AS is_wearer
FROM pairs WINDOW sensor AS (PARTITION BY sensor_id_transformed)"""

FAULTY_SENSOR_CLOCKS = """
WITH timed AS (
    SELECT sensor_id_transformed, CASE
        WHEN "timestamp" > 1e11 THEN 1
        WHEN "timestamp" < 1e9 THEN 2
        WHEN "timestamp" > floor(epoch(loaded_at)) + 300 THEN 3
        WHEN floor("timestamp" / 3600) * 3600 <> epoch(date_trunc('hour', hour_ts)) THEN 4
        END AS fault
    FROM readings WHERE sensor_id_transformed IS NOT NULL AND isfinite("timestamp")
)
SELECT sensor_id_transformed, count(*) AS readings, count(*) FILTER (fault = 1) AS in_milliseconds,
    count(*) FILTER (fault = 2) AS never_set, count(*) FILTER (fault = 3) AS ahead_of_loading,
    count(*) FILTER (fault = 4) AS outside_stamped_hour, count(fault) / count(*) AS faulty_share
FROM timed GROUP BY ALL HAVING faulty_share > 0"""
