"""Dashboard statistics from mergeable sketches, computed in one pass with bounded memory per group."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    struct,
    when,
)

from herdflow.functions import estimates
from herdflow.functions.numbers import is_finite
from herdflow.functions.times import day_of, epoch_micros
from herdflow.operators.readings import nullify_non_finite
from herdflow.schemas import MEASURES

BAND_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
DELAY_PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# Allowed rank error of a percentile, as a fraction of the number of values.
BAND_RANK_ERROR = 0.005
DELAY_RANK_ERROR = 0.002
TRAILING_DAYS = 7


def _percentile_columns(percentiles: dict[str, float]) -> list[Column]:
    quantiles = estimates.estimate_quantiles("sketch", list(percentiles.values()))
    return [quantiles[index].alias(name) for index, name in enumerate(percentiles)]


def estimate_sensor_quantiles(readings: DataFrame) -> DataFrame:
    """Return the exact count, min and max and approximate p5, p50 and p95 per day and measure."""

    def summarize_measure(name: str) -> Column:
        return struct(
            lit(name).alias("feature"),
            count(name).alias("count"),
            F.min(name).alias("low"),
            F.max(name).alias("high"),
            estimates.quantile_sketch(name, BAND_RANK_ERROR).alias("sketch"),
        )

    return (
        nullify_non_finite(readings.filter(col("hour_ts").isNotNull()))
        .groupBy(day_of("hour_ts").alias("day"), estimates.lane())
        .agg(array(*map(summarize_measure, MEASURES)).alias("summaries"))
        .select("day", inline("summaries"))
        .filter(col("count") > 0)
        .groupBy("day", "feature")
        .agg(
            F.sum("count").alias("value_count"),
            F.min("low").alias("min_value"),
            *_percentile_columns(BAND_PERCENTILES),
            F.max("high").alias("max_value"),
        )
    )


def estimate_load_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 measurement-to-load delay in seconds for each load day."""
    sketch = estimates.quantile_sketch("delay", DELAY_RANK_ERROR)
    return (
        readings.filter(is_finite(col("timestamp")))
        .withColumn("delay", epoch_micros(col("loaded_at")) / 1e6 - col("timestamp"))
        .groupBy(day_of("loaded_at").alias("load_day"), estimates.lane())
        .agg(count("*").alias("count"), sketch.alias("sketch"))
        .groupBy("load_day")
        .agg(
            F.sum("count").alias("reading_count"),
            *_percentile_columns(DELAY_PERCENTILES),
        )
    )


def estimate_active_counts(readings: DataFrame) -> DataFrame:
    """Count readings per day, and estimate distinct cows, sensors and trailing seven-day cows.

    Each day's sketches are also exploded onto the following days, so the table is scanned once.
    """

    def current_day_only(column: str) -> Column:
        return when(col("age") == 0, col(column))

    return (
        readings.filter(col("hour_ts").isNotNull())
        .groupBy(day_of("hour_ts").alias("day"), estimates.lane())
        .agg(
            count("*").alias("count"),
            estimates.distinct_sketch("cow_id").alias("cows"),
            estimates.distinct_sketch("sensor_id_transformed").alias("sensors"),
        )
        .withColumn("age", explode(lit(list(range(TRAILING_DAYS)))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.sum(current_day_only("count")).alias("reading_count"),
            estimates.estimate_distinct_count(current_day_only("cows")).alias("cows"),
            estimates.estimate_distinct_count(current_day_only("sensors")).alias(
                "sensors"
            ),
            estimates.estimate_distinct_count(col("cows")).alias("cows_7d"),
        )
        .filter(col("reading_count").isNotNull())
    )


def find_heavy_hitter_sensors(readings: DataFrame, min_share: float) -> DataFrame:
    """Return all sensors with at least ``min_share`` of the readings, and none below 90% of that.

    The count error is at most half of that margin, and the threshold is the margin's midpoint.
    """
    sensor_col = "sensor_id_transformed"
    max_error = min_share / 20
    threshold = min_share - max_error
    sketch = estimates.frequency_sketch(sensor_col, max_error)
    top_sensors = estimates.estimate_most_frequent(
        "sketch", math.ceil(1 / (threshold - max_error))
    )
    return (
        readings.filter(col(sensor_col).isNotNull())
        .groupBy(estimates.lane())
        .agg(count("*").alias("count"), sketch.alias("sketch"))
        # Group by a constant so that empty input yields no rows instead of merging zero sketches.
        .groupBy(lit("herd"))
        .agg(top_sensors.alias("top"), F.sum("count").alias("total_readings"))
        .select(inline("top").alias(sensor_col, "estimated_readings"), "total_readings")
        .filter(col("estimated_readings") >= col("total_readings") * threshold)
    )
