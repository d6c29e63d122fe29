"""DuckDB SQL for the model input and the scaler."""

from herdflow.queries.ingest_sql import CONFIGURED_SENSOR_HOURLY
from herdflow.queries.readings_sql import FINITE_READINGS
from herdflow.schemas import MEASURES

_MEASURE_COLUMNS = ", ".join(MEASURES)

MEASURE_VALUES = f"""
SELECT * FROM ({FINITE_READINGS}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({_MEASURE_COLUMNS}))"""


def _scaler_parameters_sql(condition: str) -> str:
    return f"""
WITH cells AS (SELECT feature, value FROM ({MEASURE_VALUES}) WHERE {condition}),
medians AS (SELECT feature, median(value) AS median FROM cells GROUP BY feature)
SELECT feature, count(*) AS row_count, count(*) - count(value) AS missing_count, median,
    favg(coalesce(value, median)) AS mean, stddev_pop(coalesce(value, median)) AS std
FROM cells JOIN medians USING (feature) GROUP BY feature, median"""


def _fitted_statistic_sql(measure: str, statistic: str) -> str:
    return f"(SELECT {statistic} FROM fitted WHERE feature = '{measure}')"


def _impute_sql(measure: str) -> str:
    return f"coalesce({measure}, {_fitted_statistic_sql(measure, 'median')})"


def _scale_sql(fit_condition: str, transform_condition: str) -> str:
    scaled_columns = ", ".join(
        f"({_impute_sql(m)} - {_fitted_statistic_sql(m, 'mean')}) / {_fitted_statistic_sql(m, 'if(std = 0, 1, std)')} AS {m}"
        for m in MEASURES
    )
    thresholded_columns = ", ".join(
        f"if(abs({m}) < 1e-9, 0, {m}) AS {m}" for m in MEASURES
    )
    return f"""
WITH fitted AS MATERIALIZED ({_scaler_parameters_sql(fit_condition)})
SELECT {thresholded_columns}, is_ruminating, cow_id, hour_ts
FROM (SELECT {scaled_columns}, is_ruminating, cow_id, hour_ts FROM ({FINITE_READINGS}) WHERE {transform_condition})"""


EXPORT_MODEL_INPUT = f"SELECT {_MEASURE_COLUMNS}, is_ruminating, cow_id, hour_ts FROM ({FINITE_READINGS})"
SCALER_PARAMETERS = _scaler_parameters_sql("true")
SCALE_FEATURES = _scale_sql("true", "true")
APPLY_STORED_SCALER = _scale_sql(
    "loaded_at < TIMESTAMP '2025-03-24'", "loaded_at >= TIMESTAMP '2025-03-24'"
)

IMPUTE_MISSING_MEASURES = f"""
WITH fitted AS MATERIALIZED ({SCALER_PARAMETERS})
SELECT cow_id, "timestamp", hour_ts, {", ".join(f"{_impute_sql(m)} AS {m}" for m in MEASURES)},
    is_ruminating, (6 - list_count([{_MEASURE_COLUMNS}]))::INT AS filled_count
FROM ({FINITE_READINGS})"""

CONFIGURED_SENSOR_FEATURES = f"""
WITH hourly AS MATERIALIZED ({CONFIGURED_SENSOR_HOURLY}),
grid AS (
    SELECT cow_id, hour_ts, sensor_name, avg_value,
        coalesce(avg_value, median(avg_value) OVER (PARTITION BY sensor_name)) AS filled
    FROM (
        SELECT DISTINCT cow_id, hour_ts,
            unnest((SELECT list(DISTINCT sensor_name) FROM hourly)) AS sensor_name
        FROM hourly
    ) LEFT JOIN hourly USING (cow_id, hour_ts, sensor_name)
), scaled AS (
    SELECT *, (filled - avg(filled) OVER own) / stddev_pop(filled) OVER own AS z,
        max(filled) OVER own - min(filled) OVER own < 1e-12 AS is_constant
    FROM grid WINDOW own AS (PARTITION BY sensor_name)
)
SELECT cow_id, hour_ts, sensor_name, avg_value,
    avg(avg_value) OVER (PARTITION BY sensor_name, cow_id, hour_ts::DATE, hour(hour_ts) // 6)
        AS six_hour_avg,
    avg(avg_value) OVER (PARTITION BY sensor_name, cow_id, hour_ts::DATE) AS daily_avg,
    avg(avg_value) OVER (PARTITION BY sensor_name, hour_ts) AS herd_avg,
    if(is_constant OR abs(z) < 1e-9, 0, z) AS scaled_value
FROM scaled"""
