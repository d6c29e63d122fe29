"""Jobs driven by the sensor configuration, so that a new sensor type needs no code change."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from herdflow.ml import kmeans
from herdflow.ml.scaler import FeatureScale, Scaler
from herdflow.operators import sensor_features
from herdflow.operators.message_audits import aggregate_enabled_sensors_hourly
from herdflow.operators.sensor_features import (
    SENSOR_FEATURES_SCHEMA,
    get_sensor_columns,
)
from herdflow.plans.clustering import save_model_and_assignments
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.tables import materialize

# Floating-point summation order causes about this much relative error in means of a constant value.
_STD_RELATIVE_TOLERANCE = 1e-13


class _ScaledHours(NamedTuple):
    rows: DataFrame
    sensors: list[str]
    scaler: Scaler


def _zero_negligible_std(scale: FeatureScale) -> FeatureScale:
    return (
        scale._replace(std=0.0)
        if scale.std <= _STD_RELATIVE_TOLERANCE * abs(scale.mean)
        else scale
    )


def _scale_cow_hours(messages: DataFrame, sensor_types: DataFrame) -> _ScaledHours:
    """Return cow-hours with a scaled column per sensor, and a scaler keyed by sensor name."""
    hourly_stats = aggregate_enabled_sensors_hourly(messages, sensor_types)
    cow_hours = materialize(
        sensor_features.collect_sensor_means(hourly_stats), "sensor-hours"
    )
    sensors = sensor_features.list_reporting_sensors(cow_hours)
    if not sensors:
        return _ScaledHours(cow_hours, sensors, Scaler(()))
    pivoted = sensor_features.pivot_sensor_means(cow_hours, sensors)
    scales = tuple(
        map(
            _zero_negligible_std,
            Scaler.fit(pivoted, get_sensor_columns(sensors)).scales,
        )
    )
    named_scales = tuple(
        scale._replace(feature=sensor) for scale, sensor in zip(scales, sensors)
    )
    return _ScaledHours(
        Scaler(scales).transform(pivoted), sensors, Scaler(named_scales)
    )


def build_features(
    messages: DataFrame, sensor_types: DataFrame, output: str
) -> DayPartitionedTable:
    """Rebuild ``<output>/features`` and ``<output>/scaler`` for the enabled sensors."""
    spark = messages.sparkSession
    scaled_hours = _scale_cow_hours(messages, sensor_types)
    table = DayPartitionedTable(
        spark, f"{output}/features", SENSOR_FEATURES_SCHEMA, col("hour_ts")
    )
    table.overwrite(sensor_features.features(scaled_hours.rows, scaled_hours.sensors))
    scaled_hours.scaler.save(spark, f"{output}/scaler")
    return table


def cluster(
    messages: DataFrame, sensor_types: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Cluster the cow-hours on the enabled sensors and write the assignments as NDJSON.

    The model is saved to ``<model_path>/centres`` and ``<model_path>/scaler``. The scaler's rows
    list the sensors in coordinate order. Returns the cow-hours with their coordinates and clusters.
    """
    scaled_hours = _scale_cow_hours(messages, sensor_types)
    sensor_cols = get_sensor_columns(scaled_hours.sensors)
    best_candidate = kmeans.best(
        kmeans.sweep_k(scaled_hours.rows, coordinates=sensor_cols)
    )
    assignments = save_model_and_assignments(
        scaled_hours.rows, best_candidate, f"{model_path}/centres", output
    )
    scaled_hours.scaler.save(messages.sparkSession, f"{model_path}/scaler")
    return assignments.select(
        "cow_id",
        "hour_ts",
        lit(scaled_hours.sensors).alias("sensor_names"),
        array(*sensor_cols).alias("coordinates"),
        "cluster_id",
        "silhouette_score",
    )
