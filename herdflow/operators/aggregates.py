"""Hourly means per cow, and the six-hour, daily and herd rollups derived from them.

Readings are partially aggregated before the first shuffle, so a high-volume sensor does not cause
skew. After hourly aggregation, each cow has at most one row per hour. Every coarser rollup is an
unweighted mean of hourly means, so each hour, or each cow, contributes equally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from herdflow.functions.times import day_of, hour_of, six_hour_window
from herdflow.operators.layout import broadcast_if_small, with_exchange_reuse
from herdflow.operators.readings import filter_complete_readings, is_on_time
from herdflow.schemas import MEASURES

# Abbreviated measure names used in the rollup and herd columns.
_ROLLUP_NAMES = {
    "temperature": "temp",
    "activity_level": "activity",
    "rumination_minutes": "rumination",
}
_HERD_NAMES = {"rumination_minutes": "rumination"}


def hourly_agg_exprs(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return the aggregate expressions that summarise readings per cow and hour."""
    return [
        *(avg(measure).alias(f"avg_{measure}") for measure in measures),
        count_if("is_ruminating").alias("ruminating_count"),
        count("*").alias("records_count"),
    ]


def hourly(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Aggregate complete readings into means and counts per cow and hour."""
    return (
        filter_complete_readings(readings, measures)
        .groupBy("cow_id", "hour_ts")
        .agg(*hourly_agg_exprs(measures))
    )


def hourly_on_time(complete_readings: DataFrame) -> DataFrame:
    """Aggregate on-time readings per cow and hour, counting late readings separately."""
    on_time = col("on_time")
    return (
        complete_readings.withColumn("on_time", is_on_time())
        .groupBy("cow_id", "hour_ts")
        .agg(
            *(avg(when(on_time, col(name))).alias(f"avg_{name}") for name in MEASURES),
            count_if(on_time & col("is_ruminating")).alias("ruminating_count"),
            count_if(on_time).alias("records_count"),
            count_if(~on_time).alias("late_count"),
        )
    )


def merge_agg_exprs(pieces: DataFrame) -> list[Column]:
    """Return the expressions that merge partial aggregates for the same cow and hour."""
    weight = col("records_count")
    mean_cols = [name for name in pieces.columns if name.startswith("avg_")]
    count_cols = [name for name in pieces.columns if name.endswith("_count")]
    return [
        *(
            try_divide(F.sum(col(name) * weight), F.sum(weight)).alias(name)
            for name in mean_cols
        ),
        *(F.sum(name).alias(name) for name in count_cols),
    ]


def combine_hourly(pieces: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sets of readings into one row per cow and hour."""
    return pieces.groupBy("cow_id", "hour_ts").agg(*merge_agg_exprs(pieces))


def _rollup_means(prefix: str, measures: Sequence[str]) -> dict[str, Column]:
    return {
        f"{prefix}_avg_{_ROLLUP_NAMES.get(m, m)}": avg(f"avg_{m}") for m in measures
    }


def rollup_agg_exprs(
    prefix: str, measures: Sequence[str] = MEASURES
) -> dict[str, Column]:
    """Return the aggregate expressions that roll up hourly rows, keyed by output column name."""
    return {
        **_rollup_means(prefix, measures),
        f"{prefix}_ruminating_count": F.sum("ruminating_count"),
        f"{prefix}_record_count": F.sum("records_count"),
    }


def _roll_up(
    hours: DataFrame, period: Column, agg_exprs: dict[str, Column]
) -> DataFrame:
    return hours.groupBy("cow_id", period).agg(
        *(c.alias(name) for name, c in agg_exprs.items())
    )


def six_hourly(hours: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Roll up each cow's hourly rows into six-hour windows starting at 00, 06, 12 and 18 UTC."""
    window = six_hour_window("hour_ts").alias("six_hour_window")
    return _roll_up(hours, window, rollup_agg_exprs("six_hour", measures))


def daily(hours: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Roll up each cow's hourly rows by UTC day."""
    return _roll_up(
        hours, day_of("hour_ts").alias("day"), rollup_agg_exprs("daily", measures)
    )


def daily_means(features: DataFrame) -> DataFrame:
    """Compute the daily rollup means from the feature table, which has no count columns."""
    return _roll_up(
        features, day_of("feature_hour").alias("day"), _rollup_means("daily", MEASURES)
    )


def with_rollups(hours: DataFrame) -> DataFrame:
    """Add six-hour and daily rollup columns. Input partitioned by cow needs no shuffle."""
    periods = {"six_hour": six_hour_window("hour_ts"), "daily": day_of("hour_ts")}
    return hours.withColumns(
        {
            name: agg_expr.over(Window.partitionBy("cow_id", period))
            for prefix, period in periods.items()
            for name, agg_expr in rollup_agg_exprs(prefix).items()
        }
    )


def herd_hourly(hours: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the hourly herd benchmark: the mean of the per-cow means, and the cow count."""
    return hours.groupBy("hour_ts").agg(
        *(avg(f"avg_{m}").alias(f"herd_avg_{_HERD_NAMES.get(m, m)}") for m in measures),
        count("*").alias("cow_count"),
    )


def count_distinct_hours(df: DataFrame) -> int:
    """Count the distinct hours in the readings, scanning only the ``hour_ts`` column."""
    return df.select(hour_of("hour_ts").alias("hour")).distinct().count()


def with_herd_benchmark(df: DataFrame, hours: DataFrame, hour_count: int) -> DataFrame:
    """Add the herd benchmark computed from ``hours``, which covers at most ``hour_count`` hours.

    The benchmark is aggregated and joined back, because a window partitioned by hour would put the
    whole herd into one task. Its size depends on the time range rather than the herd size, so it is
    broadcast to avoid shuffling ``df``, unless the hours span many decades.
    """
    benchmark = broadcast_if_small(herd_hourly(hours), at_most=hour_count)
    return df.join(benchmark, "hour_ts", "left").select(
        *df.columns, *benchmark.columns[1:]
    )


def hourly_with_herd_benchmark(readings: DataFrame) -> DataFrame:
    """Return each cow's hourly means with the herd benchmark for that hour."""
    hours = with_exchange_reuse(
        hourly(readings).drop("ruminating_count", "records_count")
    )
    return with_herd_benchmark(hours, hours, count_distinct_hours(readings))
