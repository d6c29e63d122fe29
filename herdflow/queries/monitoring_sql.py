"""DuckDB SQL for alerts, drift and accuracy."""

from herdflow.queries.clustering_sql import MEASURE_VALUES
from herdflow.queries.features_sql import DAILY_COW_ROLLUP, HEALTH_FEATURES
from herdflow.queries.predictions_sql import UPSERT_PREDICTIONS, VALID_FERTILITY_CHECKS

_LABELS = f"""
SELECT *, feature_hour::DATE AS day FROM ({UPSERT_PREDICTIONS}) WHERE predicted_label IS NOT NULL"""

PREDICTION_ALERTS = f"""
SELECT model_name, cow_id, feature_hour, predicted_label,
    lag(predicted_label) OVER (PARTITION BY model_name, cow_id ORDER BY feature_hour)
        AS previous_label,
    prediction_time
FROM ({_LABELS}) WHERE model_name IN ('health', 'fertility')
QUALIFY predicted_label IN ('at-risk', 'unwell', 'fertile')
    AND predicted_label IS DISTINCT FROM previous_label"""

PREDICTION_LABEL_DRIFT = f"""
WITH labels AS MATERIALIZED (
    SELECT *, day < min(day) OVER (PARTITION BY model_name) + 7 AS is_early FROM ({_LABELS})
), names AS (SELECT DISTINCT model_name, predicted_label AS name FROM labels),
baseline AS (
    SELECT model_name, name, avg((predicted_label = name)::INT) AS baseline_share
    FROM labels JOIN names USING (model_name) WHERE is_early GROUP BY ALL
), days AS (
    SELECT model_name, day, name, count(*) FILTER (predicted_label = name) AS predictions,
        avg((predicted_label = name)::INT) AS share
    FROM labels JOIN names USING (model_name) GROUP BY ALL
)
SELECT model_name, day, name AS predicted_label, predictions, share, baseline_share,
    sum(abs(share - baseline_share)) OVER (PARTITION BY model_name, day) / 2 AS drift
FROM days JOIN baseline USING (model_name, name)"""

FEATURE_DRIFT_DAILY = f"""
WITH cells AS MATERIALIZED (
    SELECT feature, value, if(hour_ts < TIMESTAMP '2025-03-10', NULL, hour_ts::DATE) AS day
    FROM ({MEASURE_VALUES}) WHERE value IS NOT NULL AND hour_ts IS NOT NULL
), sorted AS (
    SELECT feature, list(value ORDER BY value) AS xs FROM cells WHERE day IS NULL GROUP BY feature
), cuts AS (
    SELECT feature, list_transform(range(1, 10), lambda i: xs[(i * len(xs) + 9) // 10]) AS cuts
    FROM sorted
), binned AS (
    SELECT feature, day, len(list_filter(cuts, lambda cut: cut < value)) AS own_bin,
        unnest(range(10)) AS bin
    FROM cells JOIN cuts USING (feature)
), shares AS (
    SELECT feature, day, bin, count(*) AS total,
        (count(*) FILTER (own_bin = bin) + 0.5::DOUBLE) / (count(*) + 5) AS share
    FROM binned GROUP BY feature, day, bin
)
SELECT feature, p.day, p.total AS value_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q USING (feature, bin)
WHERE p.day IS NOT NULL AND q.day IS NULL GROUP BY ALL"""

HEALTH_PREDICTION_ACCURACY = f"""
SELECT *, predictions / sum(predictions) OVER (PARTITION BY day, actual_label) AS share_of_actual
FROM (
    SELECT day, coalesce(health_status, 'unknown') AS actual_label, predicted_label,
        count(*) AS predictions
    FROM ({_LABELS}) LEFT JOIN ({HEALTH_FEATURES}) USING (cow_id, feature_hour)
    WHERE model_name = 'health' GROUP BY ALL
)"""

MILK_FORECAST_ERROR = f"""
WITH errors AS (
    SELECT feature_hour::DATE + 1 AS forecast_day, predicted_value - daily_avg_milk_yield AS miss
    FROM ({UPSERT_PREDICTIONS}) p
    LEFT JOIN ({DAILY_COW_ROLLUP}) d ON d.cow_id = p.cow_id AND d.day = feature_hour::DATE + 1
    WHERE model_name = 'milk_yield' AND predicted_value IS NOT NULL
)
SELECT forecast_day, count(*) AS forecasts, count(miss) AS matched,
    if(abs(avg(miss)) < 1e-9, 0, avg(miss)) AS mean_error,
    if(avg(abs(miss)) < 1e-9, 0, avg(abs(miss))) AS mean_absolute_error,
    if(avg(miss * miss) < 1e-18, 0, sqrt(avg(miss * miss))) AS rmse
FROM errors GROUP BY forecast_day"""

FERTILITY_PREDICTION_ACCURACY = f"""
WITH matched AS (
    SELECT c.day, c.label, p.predicted_label AS answer
    FROM ({VALID_FERTILITY_CHECKS}) c
    LEFT JOIN prediction_log p ON p.cow_id = c.cow_id AND model_name = 'fertility'
        AND predicted_label IN ('fertile', 'not_fertile')
        AND prediction_time BETWEEN checked_at - INTERVAL 48 HOUR AND checked_at
    QUALIFY row_number() OVER (PARTITION BY check_id
        ORDER BY feature_hour DESC, prediction_time DESC, predicted_label DESC) = 1
)
SELECT day, count(*) AS checks, count(*) - count(answer) AS unmatched,
    count(*) FILTER (answer = 'fertile' AND label = 'fertile') AS true_positives,
    count(*) FILTER (answer = 'fertile' AND label = 'not_fertile') AS false_positives,
    count(*) FILTER (answer = 'not_fertile' AND label = 'fertile') AS false_negatives,
    count(*) FILTER (answer = 'not_fertile' AND label = 'not_fertile') AS true_negatives
FROM matched GROUP BY day"""
