"""Rollups, herd benchmarks and scaled values for the configured sensors.

Sensor names can be arbitrary text, so columns are named by index in the sorted list of sensors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    unix_timestamp,
)

from herdflow.functions.times import SECONDS_PER_HOUR, day_of
from herdflow.schemas import BIGINT, DOUBLE, STRING, TIME, build_schema

_PER_SENSOR_SCHEMA = build_schema(
    sensor_name=STRING,
    avg_value=DOUBLE,
    six_hour_avg=DOUBLE,
    daily_avg=DOUBLE,
    herd_avg=DOUBLE,
    scaled_value=DOUBLE,
)
SENSOR_FEATURES_SCHEMA = build_schema(
    build_schema(cow_id=BIGINT, hour_ts=TIME), _PER_SENSOR_SCHEMA
)


def get_sensor_columns(sensors: Sequence[str]) -> tuple[str, ...]:
    """Return the column name for each sensor."""
    return tuple(f"sensor_{index}" for index in range(len(sensors)))


def collect_sensor_means(hourly_stats: DataFrame) -> DataFrame:
    """Aggregate hourly sensor statistics into one row per cow-hour with a ``means`` map."""
    means = map_from_entries(collect_list(struct("sensor_name", "avg_value")))
    return hourly_stats.groupBy("cow_id", "hour_ts").agg(means.alias("means"))


def list_reporting_sensors(cow_hours: DataFrame) -> list[str]:
    """Return the configured sensors that have a mean in any cow-hour, sorted in byte order."""
    names = cow_hours.select(explode(map_keys("means"))).distinct()
    return sorted(name for (name,) in names.collect())


def pivot_sensor_means(cow_hours: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add a column per sensor with its hourly mean, or null if it is missing."""
    means = (try_element_at("means", lit(sensor)) for sensor in sensors)
    return cow_hours.select(
        "*", *(m.alias(name) for name, m in zip(get_sensor_columns(sensors), means))
    )


def features(scaled_hours: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Build one feature row per cow-hour and sensor from cow-hours with scaled sensor columns."""
    six_hour_bucket = floor(unix_timestamp("hour_ts") / (6 * SECONDS_PER_HOUR))
    day = col("day")
    windows = Window.partitionBy("cow_id", day, six_hour_bucket), Window.partitionBy(
        "cow_id", day
    )
    means = [try_element_at("means", lit(sensor)) for sensor in sensors]
    herd_means = scaled_hours.groupBy("hour_ts").agg(
        array(*map(avg, means)).alias("herd")
    )
    feature_structs = (
        struct(
            lit(sensor),
            mean,
            *(avg(mean).over(window) for window in windows),
            col("herd")[index],
            column,
        ).cast(_PER_SENSOR_SCHEMA)
        for index, (sensor, mean, column) in enumerate(
            zip(sensors, means, get_sensor_columns(sensors))
        )
    )
    return (
        scaled_hours.join(herd_means, "hour_ts")
        .withColumn("day", day_of("hour_ts"))
        .repartition("cow_id", "day")
        .withColumn(
            "entries",
            array(*feature_structs).cast(f"array<{_PER_SENSOR_SCHEMA.simpleString()}>"),
        )
        .select("cow_id", "hour_ts", inline("entries"))
    )
