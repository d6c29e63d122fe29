"""DuckDB SQL for aggregates, health features and health reports."""

from herdflow.queries.ingest_sql import INGEST_SENSOR_STREAM
from herdflow.queries.readings_sql import LOAD_BATCHES_TO_READINGS, complete_rows_sql

_ON_TIME_CONDITION = "loaded_at <= date_trunc('hour', hour_ts) + INTERVAL 2 HOUR"


def hourly_means_sql(source: str) -> str:
    """Build SQL that aggregates a readings relation by cow and hour."""
    return rf"""
SELECT cow_id, hour_ts,
    avg(COLUMNS('^(temperature|humidity|activity_level|heart_rate|rumination_minutes|milk_yield)$'))
        AS 'avg_\1',
    count(*) FILTER (is_ruminating) AS ruminating_count, count(*) AS records_count
FROM ({complete_rows_sql(source)}) GROUP BY cow_id, hour_ts"""


def _features_sql(source: str) -> str:
    return f"""
SELECT cow_id, hour_ts AS feature_hour, COLUMNS('^avg_'),
    avg_temperature - avg(avg_temperature) OVER herd > 1 + 1e-9 AS temp_flag,
    avg_heart_rate NOT BETWEEN 55 - 1e-9 AND 90 + 1e-9 AS heart_rate_flag,
    0.8 * avg(avg_rumination_minutes) OVER herd - avg_rumination_minutes > 1e-9 AS rumination_flag,
    0.7 * avg(avg_activity_level) OVER herd - avg_activity_level > 1e-9 AS low_activity_flag,
    (lag(avg_heart_rate) OVER cow - avg_heart_rate > 15 + 1e-9
        OR lag(avg_rumination_minutes) OVER cow - avg_rumination_minutes > 30 + 1e-9) IS TRUE
        AS sudden_drop_flag,
    if(temp_flag OR heart_rate_flag, 'at-risk', if(rumination_flag, 'unwell', 'healthy'))
        AS health_status
FROM ({hourly_means_sql(source)})
WINDOW herd AS (PARTITION BY hour_ts), cow AS (PARTITION BY cow_id ORDER BY hour_ts)"""


def _rollup_sql(prefix: str, period_expr: str, hourly_sql: str) -> str:
    return f"""
SELECT cow_id, {period_expr}, avg(avg_temperature) AS {prefix}_avg_temp,
    avg(avg_humidity) AS {prefix}_avg_humidity, avg(avg_activity_level) AS {prefix}_avg_activity,
    avg(avg_heart_rate) AS {prefix}_avg_heart_rate,
    avg(avg_rumination_minutes) AS {prefix}_avg_rumination,
    avg(avg_milk_yield) AS {prefix}_avg_milk_yield,
    sum(ruminating_count)::BIGINT AS {prefix}_ruminating_count,
    sum(records_count)::BIGINT AS {prefix}_record_count
FROM ({hourly_sql}) GROUP BY ALL"""


HOURLY_COW_AGGREGATES = hourly_means_sql("readings")
STREAM_HOURLY_AGGREGATES = HOURLY_COW_AGGREGATES

_SIX_HOUR_WINDOW = "make_timestamp(epoch_us(hour_ts) - epoch_us(hour_ts) % 21600000000) six_hour_window"
SIX_HOUR_COW_ROLLUP = _rollup_sql("six_hour", _SIX_HOUR_WINDOW, HOURLY_COW_AGGREGATES)
STREAM_SIX_HOUR_ROLLUP = SIX_HOUR_COW_ROLLUP
DAILY_COW_ROLLUP = _rollup_sql("daily", "hour_ts::DATE AS day", HOURLY_COW_AGGREGATES)

HERD_HOURLY_BENCHMARKS = rf"""
SELECT hour_ts, avg(COLUMNS('^(avg_.*?)(_minutes)?$')) AS 'herd_\1', count(*) AS cow_count
FROM ({HOURLY_COW_AGGREGATES}) GROUP BY hour_ts"""

COW_VS_HERD = f"""
SELECT * EXCLUDE (ruminating_count, records_count)
FROM ({HOURLY_COW_AGGREGATES}) JOIN ({HERD_HOURLY_BENCHMARKS}) USING (hour_ts)"""

HOURLY_VITAL_CHANGES = f"""
SELECT cow_id, hour_ts, avg_heart_rate, avg_rumination_minutes, previous_hour,
    if(abs(heart) < 1e-9, 0, heart) AS heart_rate_change,
    if(abs(rumination) < 1e-9, 0, rumination) AS rumination_change
FROM (
    SELECT *, lag(hour_ts) OVER cow AS previous_hour,
        avg_heart_rate - lag(avg_heart_rate) OVER cow AS heart,
        avg_rumination_minutes - lag(avg_rumination_minutes) OVER cow AS rumination
    FROM ({HOURLY_COW_AGGREGATES}) WINDOW cow AS (PARTITION BY cow_id ORDER BY hour_ts)
)"""

STREAM_SUDDEN_DROP_ALERTS = f"""
SELECT cow_id, hour_ts, previous_hour, heart_rate_change, rumination_change
FROM ({HOURLY_VITAL_CHANGES})
WHERE heart_rate_change < -15 - 1e-9 OR rumination_change < -30 - 1e-9"""

HEALTH_FEATURES = _features_sql("readings")
TOPIC_TO_HEALTH_FEATURES = _features_sql(f"({INGEST_SENSOR_STREAM})")
STREAM_HEALTH_FEATURES = _features_sql(
    f"(SELECT * FROM readings UNION ALL BY NAME {LOAD_BATCHES_TO_READINGS})"
)

MULTI_GRAIN_FEATURES = f"""
SELECT f.*, s.* EXCLUDE (cow_id, six_hour_window), d.* EXCLUDE (cow_id, day)
FROM ({HEALTH_FEATURES}) f
JOIN ({SIX_HOUR_COW_ROLLUP}) s ON s.cow_id = f.cow_id
    AND epoch_us(six_hour_window) = epoch_us(feature_hour) - epoch_us(feature_hour) % 21600000000
JOIN ({DAILY_COW_ROLLUP}) d ON d.cow_id = f.cow_id AND d.day = feature_hour::DATE"""

HEALTH_FEATURES_INCREMENTAL = f"""
WITH earlier AS ({_features_sql("(FROM readings WHERE loaded_at < TIMESTAMP '2025-03-24')")}),
gained AS ({hourly_means_sql("(FROM readings WHERE loaded_at >= TIMESTAMP '2025-03-24')")})
SELECT f.*, CASE
    WHEN e.cow_id IS NULL THEN 'inserted'
    WHEN g.cow_id IS NOT NULL OR f.temp_flag <> e.temp_flag
        OR f.heart_rate_flag <> e.heart_rate_flag OR f.rumination_flag <> e.rumination_flag
        OR f.low_activity_flag <> e.low_activity_flag
        OR f.sudden_drop_flag <> e.sudden_drop_flag THEN 'updated'
    ELSE 'unchanged' END AS change
FROM ({HEALTH_FEATURES}) f
LEFT JOIN earlier e ON e.cow_id = f.cow_id AND e.feature_hour = f.feature_hour
LEFT JOIN gained g ON g.cow_id = f.cow_id AND g.hour_ts = f.feature_hour"""

DAILY_HEALTH_SUMMARY = rf"""
SELECT feature_hour::DATE AS day, count(DISTINCT cow_id) AS cows, count(*) AS cow_hours,
    count(*) FILTER (health_status = 'healthy') AS healthy_hours,
    count(*) FILTER (health_status = 'at-risk') AS at_risk_hours,
    count(*) FILTER (health_status = 'unwell') AS unwell_hours,
    count_if(COLUMNS('^(.*_flag)$'))::BIGINT AS '\1_hours',
    count(DISTINCT cow_id) FILTER (health_status <> 'healthy') AS cows_not_healthy
FROM ({HEALTH_FEATURES}) GROUP BY day"""

CURRENT_COW_STATUS = f"""
WITH features AS ({HEALTH_FEATURES}),
latest AS (
    SELECT * FROM features QUALIFY feature_hour = max(feature_hour) OVER (PARTITION BY cow_id)
), breaks AS (
    SELECT cow_id, max(f.feature_hour) FILTER (f.health_status <> l.health_status) AS last_other
    FROM features f JOIN latest l USING (cow_id) GROUP BY cow_id
), runs AS (
    SELECT cow_id, min(feature_hour) AS status_since FROM features JOIN breaks USING (cow_id)
    WHERE last_other IS NULL OR feature_hour > last_other GROUP BY cow_id
)
SELECT *, date_diff('hour', feature_hour, max(feature_hour) OVER ()) AS hours_behind
FROM latest JOIN runs USING (cow_id)"""

HEALTH_EPISODES = f"""
WITH numbered AS (
    SELECT *, lead(feature_hour) OVER cow AS next_hour,
        count(*) FILTER (health_status = 'healthy') OVER cow AS episode
    FROM ({HEALTH_FEATURES}) WINDOW cow AS (PARTITION BY cow_id ORDER BY feature_hour)
)
SELECT cow_id, min(feature_hour) AS first_hour, max(feature_hour) AS last_hour,
    count(*) AS observed_hours, count(*) FILTER (health_status = 'at-risk') AS at_risk_hours,
    max(avg_temperature) AS peak_temperature, last(next_hour ORDER BY feature_hour) AS recovered_at
FROM numbered WHERE health_status <> 'healthy' GROUP BY cow_id, episode"""

DAILY_WATCHLIST = f"""
WITH days AS (
    SELECT feature_hour::DATE AS day, cow_id,
        count(*) FILTER (health_status = 'at-risk') AS at_risk_hours,
        count(*) FILTER (health_status = 'unwell') AS unwell_hours,
        count(*) FILTER (sudden_drop_flag) AS sudden_drops, count(*) AS observed_hours
    FROM ({HEALTH_FEATURES}) GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day
        ORDER BY at_risk_hours DESC, unwell_hours DESC, sudden_drops DESC, cow_id)::INT AS position,
    cow_id, at_risk_hours, unwell_hours, sudden_drops, observed_hours
FROM days WHERE at_risk_hours + unwell_hours + sudden_drops > 0 QUALIFY position <= 20"""

COW_REPORTING_GAPS = f"""
WITH seen AS (
    SELECT cow_id, hour_ts AS last_seen, max(hour_ts) OVER () + INTERVAL 1 HOUR AS horizon,
        lead(hour_ts) OVER (PARTITION BY cow_id ORDER BY hour_ts) AS seen_again
    FROM ({HOURLY_COW_AGGREGATES})
)
SELECT cow_id, last_seen,
    date_diff('hour', last_seen, coalesce(seen_again, horizon)) - 1 AS silent_hours, seen_again
FROM seen WHERE silent_hours >= 6"""

LATE_DATA_LABEL_CHANGES = f"""
SELECT f.cow_id, f.feature_hour, o.health_status AS on_time_status, f.health_status AS final_status,
    coalesce(records_count, 0) AS late_readings
FROM ({HEALTH_FEATURES}) f
LEFT JOIN ({_features_sql(f"(FROM readings WHERE {_ON_TIME_CONDITION})")}) o
    ON o.cow_id = f.cow_id AND o.feature_hour = f.feature_hour
LEFT JOIN ({hourly_means_sql(f"(FROM readings WHERE NOT ({_ON_TIME_CONDITION}))")}) l
    ON l.cow_id = f.cow_id AND l.hour_ts = f.feature_hour
WHERE o.health_status IS DISTINCT FROM f.health_status"""

_CURRENT_HOURS = hourly_means_sql(
    f"(FROM readings WHERE {_ON_TIME_CONDITION} AND date_trunc('hour', hour_ts) <= loaded_at)"
)
_LATEST_LOAD_TIME = "(SELECT max(loaded_at) FROM readings)"
STREAM_CLOSED_HOURS = f"""
SELECT * FROM ({_CURRENT_HOURS}) WHERE hour_ts + INTERVAL 2 HOUR < {_LATEST_LOAD_TIME}"""
STREAM_CLOSED_SIX_HOURS = f"""
SELECT * FROM ({_rollup_sql("six_hour", _SIX_HOUR_WINDOW, _CURRENT_HOURS)})
WHERE six_hour_window + INTERVAL 7 HOUR < {_LATEST_LOAD_TIME}"""

STREAM_HOURLY_WITH_DEADLINE = f"""
SELECT cow_id, hour_ts, COLUMNS('^avg_'), coalesce(ruminating_count, 0) AS ruminating_count,
    coalesce(o.records_count, 0) AS records_count,
    total - coalesce(o.records_count, 0) AS late_count
FROM (SELECT cow_id, hour_ts, records_count AS total FROM ({HOURLY_COW_AGGREGATES}))
LEFT JOIN ({hourly_means_sql(f"(FROM readings WHERE {_ON_TIME_CONDITION})")}) o USING (cow_id, hour_ts)"""

MILK_LOSS_ON_SICK_DAYS = f"""
WITH hours AS MATERIALIZED (SELECT *, feature_hour::DATE AS day FROM ({HEALTH_FEATURES})),
sick AS (
    SELECT cow_id, day, count(*) FILTER (health_status <> 'healthy') AS sick_hours,
        avg(avg_milk_yield) AS milk_yield
    FROM hours GROUP BY ALL HAVING sick_hours > 0
)
SELECT s.cow_id, s.day, sick_hours, milk_yield, avg(h.avg_milk_yield) AS usual_milk_yield,
    avg(h.avg_milk_yield - milk_yield) AS litres_lost
FROM sick s LEFT JOIN hours h
    ON h.cow_id = s.cow_id AND h.day BETWEEN s.day - 7 AND s.day - 1 AND h.health_status = 'healthy'
GROUP BY ALL"""
