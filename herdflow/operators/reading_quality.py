"""Daily data-quality reports on the readings table."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from herdflow.functions.numbers import finite_or_null
from herdflow.functions.times import day_of
from herdflow.operators.readings import REQUIRED_FIELDS, is_valid_field
from herdflow.schemas import MEASURES

SENSOR_COLUMNS = (*MEASURES, "location_x", "location_y")


def profile_nulls(readings: DataFrame) -> DataFrame:
    """Count null and non-finite values per load day and required field.

    Also counts the rows in which that field is the only invalid one.
    """
    fields = list(REQUIRED_FIELDS)

    def build_bitmask(predicate: Callable[[str], Column]) -> Column:
        return sum(
            predicate(name).cast("int") * (1 << bit) for bit, name in enumerate(fields)
        )

    # Pre-aggregate by bitmask so that only the few distinct patterns are unpivoted.
    bitmask_counts = readings.groupBy(
        day_of("loaded_at").alias("load_day"),
        build_bitmask(isnull).alias("nulls"),
        build_bitmask(lambda name: ~is_valid_field(readings, name)).alias("faults"),
    ).count()
    is_null = bit_get("nulls", "bit") == 1
    is_invalid = bit_get("faults", "bit") == 1

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        bitmask_counts.select("*", posexplode(lit(fields)).alias("bit", "field_name"))
        .groupBy("load_day", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_rows_where(is_invalid & ~is_null).alias("non_finite_count"),
            count_rows_where(is_invalid & (bit_count("faults") == 1)).alias(
                "sole_cause_count"
            ),
            count_rows_where(col("faults") != 0).alias("dropped_rows"),
        )
    )


def count_range_violations(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Count out-of-range values and affected cows per load day and configured sensor."""
    # Sensor names are unique, so this collects at most one row per sensor column.
    sensor_configs = sensor_types.filter(
        col("sensor_name").isin(*SENSOR_COLUMNS)
    ).collect()
    limits = dict.fromkeys(SENSOR_COLUMNS, (-math.inf, math.inf)) | {
        row.sensor_name: (
            _limit_or_default(row.min_valid, -math.inf),
            _limit_or_default(row.max_valid, math.inf),
        )
        for row in sensor_configs
    }

    def count_violations(name: str) -> Column:
        value, (low, high) = finite_or_null(col(name)), limits[name]
        return struct(
            lit(name).alias("sensor_name"),
            count(value).alias("checked"),
            count_if(value < low).alias("below_min"),
            count_if(value > high).alias("above_max"),
        )

    is_affected = col("cow_id").isNotNull() & (col("below_min") + col("above_max") > 0)
    return (
        readings.groupBy(day_of("loaded_at").alias("load_day"), "cow_id")
        .agg(array(*map(count_violations, SENSOR_COLUMNS)).alias("sensors"))
        .select("load_day", "cow_id", inline("sensors"))
        .filter(
            col("sensor_name").isin([sensor.sensor_name for sensor in sensor_configs])
        )
        .groupBy("load_day", "sensor_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("checked", "below_min", "above_max")
            ),
            count_if(is_affected).alias("cows_affected"),
        )
    )


def _limit_or_default(limit: float | None, default: float) -> float:
    return default if limit is None or math.isnan(limit) else limit
