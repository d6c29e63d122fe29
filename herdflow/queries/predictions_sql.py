"""DuckDB SQL for the training sets, the stored predictions and the daily pipeline's row counts."""

from herdflow.queries.features_sql import DAILY_COW_ROLLUP, hourly_means_sql
from herdflow.queries.ingest_sql import INGEST_QUARANTINE, INGEST_SENSOR_STREAM

NEXT_DAY_MILK_EXAMPLES = f"""
WITH days AS ({DAILY_COW_ROLLUP})
SELECT d.cow_id, d.day, d.daily_avg_rumination, d.daily_avg_temp,
    n.daily_avg_milk_yield AS next_day_milk_yield
FROM days d JOIN days n ON n.cow_id = d.cow_id AND n.day = d.day + 1"""

VALID_FERTILITY_CHECKS = """
SELECT check_id, cow_id, checked_at, checked_at::DATE AS day,
    lower(trim(fertility_status, ' ')) AS label
FROM fertility_checks
WHERE cow_id IS NOT NULL AND checked_at IS NOT NULL AND label IN ('fertile', 'not_fertile')"""

FERTILITY_EXAMPLES = f"""
SELECT check_id, cow_id, day, label, daily_avg_activity, daily_avg_temp, daily_avg_rumination
FROM ({VALID_FERTILITY_CHECKS}) JOIN ({DAILY_COW_ROLLUP}) USING (cow_id, day)"""

UPSERT_PREDICTIONS = """
SELECT * FROM (
    SELECT model_name, cow_id, feature_hour, predicted_label,
        if(isfinite(predicted_value), predicted_value, NULL) AS predicted_value, prediction_time
    FROM prediction_log
)
WHERE predicted_label IS NOT NULL OR predicted_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, cow_id, feature_hour
    ORDER BY prediction_time DESC, predicted_label DESC, predicted_value DESC) = 1"""

EXPORT_PREDICTIONS_NDJSON = f"""
SELECT model_name, 'cow_' || cow_id AS cow_id,
    strftime(feature_hour, '%Y-%m-%dT%H:%M:%SZ') AS feature_hour, predicted_label,
    strftime(prediction_time, '%Y-%m-%dT%H:%M:%SZ') AS prediction_time
FROM ({UPSERT_PREDICTIONS})
WHERE model_name IN ('health', 'fertility') AND predicted_label IS NOT NULL"""

EXPORT_MILK_FORECASTS_NDJSON = f"""
SELECT 'cow_' || cow_id AS cow_id, strftime(feature_hour, '%Y-%m-%dT%H:%M:%SZ') AS feature_hour,
    predicted_value, strftime(prediction_time, '%Y-%m-%dT%H:%M:%SZ') AS prediction_time
FROM ({UPSERT_PREDICTIONS}) WHERE model_name = 'milk_yield' AND predicted_value IS NOT NULL"""

DAILY_FLOW_END_TO_END = f"""
WITH accepted AS MATERIALIZED ({INGEST_SENSOR_STREAM}),
enlarged AS (FROM readings UNION ALL BY NAME FROM accepted),
hours AS MATERIALIZED ({hourly_means_sql("enlarged")}),
today AS (FROM hours WHERE hour_ts::DATE = DATE '2025-04-06')
SELECT 'accepted' AS stage, count(*) AS row_count FROM accepted
UNION ALL SELECT 'quarantined', count(*) FROM ({INGEST_QUARANTINE})
UNION ALL SELECT 'readings', count(*) FROM enlarged
UNION ALL SELECT 'features', count(*) FROM hours
UNION ALL SELECT 'health_predictions', count(*) FROM today
UNION ALL SELECT 'milk_predictions', count(DISTINCT cow_id) FROM today
UNION ALL SELECT 'fertility_predictions', count(DISTINCT cow_id) FROM today"""
