"""Health rules: five anomaly flags per cow-hour and the derived health status."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, lag, lit, when

from herdflow.functions.numbers import is_above, is_below, snap_to_zero
from herdflow.operators import aggregates
from herdflow.operators.layout import with_exchange_reuse
from herdflow.schemas import AT_RISK, FEATURES_SCHEMA, HEALTHY, UNWELL

# Anomaly flag thresholds. All comparisons are strict.
FEVER_DEGREES_ABOVE_HERD = 1.0
MIN_HEART_RATE, MAX_HEART_RATE = 55.0, 90.0
MIN_SHARE_OF_HERD_RUMINATION = 0.8
MIN_SHARE_OF_HERD_ACTIVITY = 0.7
MAX_HEART_RATE_DROP = 15.0
MAX_RUMINATION_DROP = 30.0


def cow_timeline_window(hour_col: str = "hour_ts") -> WindowSpec:
    """Return a window partitioned by cow and ordered by hour.

    With hourly rows, partition size is bounded by the time range, regardless of reading volume.
    """
    return Window.partitionBy("cow_id").orderBy(hour_col)


def with_vital_changes(hours: DataFrame) -> DataFrame:
    """Add each cow's previous observed hour, regardless of gaps, and the change in its vitals."""
    cow_window = cow_timeline_window()

    def diff_from_previous(col_name: str) -> Column:
        return snap_to_zero(col(col_name) - lag(col_name).over(cow_window))

    return hours.withColumns(
        {
            "previous_hour": lag("hour_ts").over(cow_window),
            "heart_rate_change": diff_from_previous("avg_heart_rate"),
            "rumination_change": diff_from_previous("avg_rumination_minutes"),
        }
    )


def _is_sudden_drop() -> Column:
    heart_rate_dropped = is_below(col("heart_rate_change"), -MAX_HEART_RATE_DROP)
    rumination_dropped = is_below(col("rumination_change"), -MAX_RUMINATION_DROP)
    return coalesce(heart_rate_dropped | rumination_dropped, lit(False))


def with_health_status(benchmarked: DataFrame) -> DataFrame:
    """Add the health status and the four flags that need only a cow-hour and its herd benchmark.

    Fever or an abnormal heart rate means at-risk; low rumination alone means unwell. Low activity
    and sudden drops are reported but don't change the status.
    """
    heart_rate = col("avg_heart_rate")
    flags = {
        "temp_flag": is_above(
            col("avg_temperature"),
            col("herd_avg_temperature") + FEVER_DEGREES_ABOVE_HERD,
        ),
        "heart_rate_flag": is_below(heart_rate, MIN_HEART_RATE)
        | is_above(heart_rate, MAX_HEART_RATE),
        "rumination_flag": is_below(
            col("avg_rumination_minutes"),
            col("herd_avg_rumination") * MIN_SHARE_OF_HERD_RUMINATION,
        ),
        "low_activity_flag": is_below(
            col("avg_activity_level"),
            col("herd_avg_activity_level") * MIN_SHARE_OF_HERD_ACTIVITY,
        ),
    }
    status = (
        when(col("temp_flag") | col("heart_rate_flag"), AT_RISK)
        .when(col("rumination_flag"), UNWELL)
        .otherwise(HEALTHY)
    )
    return benchmarked.withColumns(flags).withColumn("health_status", status)


def assess_health(
    hours: DataFrame, hour_count: int, **window_exprs: Column
) -> DataFrame:
    """Add the vital changes, the herd benchmark, all five flags and the status to hourly rows.

    ``hour_count`` is an upper bound on the number of distinct hours. ``window_exprs`` adds columns
    over ``cow_timeline_window`` that reuse its sort. The result is partitioned by cow.
    """
    hours = with_exchange_reuse(hours)
    changes = with_vital_changes(hours).withColumns(window_exprs)
    benchmarked = aggregates.with_herd_benchmark(changes, hours, hour_count)
    return with_health_status(benchmarked).withColumn(
        "sudden_drop_flag", _is_sudden_drop()
    )


def _assess_readings(readings: DataFrame) -> DataFrame:
    return assess_health(
        aggregates.hourly(readings), aggregates.count_distinct_hours(readings)
    )


def _as_features(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumnRenamed("hour_ts", "feature_hour").select(
        *FEATURES_SCHEMA.names, *extra_cols
    )


def features(readings: DataFrame) -> DataFrame:
    """Build the feature table: six means, five flags and the health status per cow and hour."""
    return _as_features(_assess_readings(readings))


def multi_grain_features(readings: DataFrame) -> DataFrame:
    """Build the feature table with six-hour and daily rollups added to each hourly row."""
    rollup_cols = [
        *aggregates.rollup_agg_exprs("six_hour"),
        *aggregates.rollup_agg_exprs("daily"),
    ]
    return _as_features(
        aggregates.with_rollups(_assess_readings(readings)), *rollup_cols
    )
