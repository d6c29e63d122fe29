"""Herd management reports: summaries, health episodes, watchlists and reporting gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    row_number,
    try_divide,
    unix_date,
    when,
)

from herdflow.functions.numbers import snap_to_zero
from herdflow.functions.times import day_of, hours_between
from herdflow.operators import aggregates
from herdflow.operators.health import cow_timeline_window, with_health_status
from herdflow.operators.layout import with_exchange_reuse
from herdflow.operators.readings import filter_complete_readings, is_on_time
from herdflow.schemas import AT_RISK, FEATURES_SCHEMA, FLAGS, HEALTHY, MEASURES, UNWELL


def _count_hours_with_status(status: str) -> Column:
    return count_if(col("health_status") == status)


def _aggregate_cow_days(features: DataFrame) -> DataFrame:
    """Count hours by status and by flag for each cow and day."""
    return features.groupBy(day_of("feature_hour").alias("day"), "cow_id").agg(
        count("*").alias("cow_hours"),
        _count_hours_with_status(HEALTHY).alias("healthy_hours"),
        _count_hours_with_status(AT_RISK).alias("at_risk_hours"),
        _count_hours_with_status(UNWELL).alias("unwell_hours"),
        *(count_if(flag).alias(f"{flag}_hours") for flag in FLAGS),
    )


def daily_summary(features: DataFrame) -> DataFrame:
    """Count observed cows, hours by status and flag, and unhealthy cows for each day."""
    cow_days = _aggregate_cow_days(features)
    return cow_days.groupBy("day").agg(
        count("*").alias("cows"),
        *(
            F.sum(name).alias(name)
            for name in cow_days.columns
            if name.endswith("_hours")
        ),
        count_if(col("healthy_hours") < col("cow_hours")).alias("cows_not_healthy"),
    )


def watchlist(features: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` cows that most need attention each day.

    The rank limit is pushed down, so each task keeps only its local top candidates.
    """
    rank_cols = ("at_risk_hours", "unwell_hours", "sudden_drops")
    rank_window = Window.partitionBy("day").orderBy(*map(desc, rank_cols), "cow_id")
    return (
        _aggregate_cow_days(features)
        .withColumnsRenamed(
            {"sudden_drop_flag_hours": "sudden_drops", "cow_hours": "observed_hours"}
        )
        .filter(greatest(*rank_cols) > 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("day", "position", "cow_id", *rank_cols, "observed_hours")
    )


def latest_status(features: DataFrame) -> DataFrame:
    """Return each cow's latest feature row with its status start time and staleness in hours."""
    cow_window = cow_timeline_window("feature_hour")
    hour = col("feature_hour")
    is_new_status = (
        ~lag("health_status").over(cow_window).eqNullSafe(col("health_status"))
    )
    latest_hour = features.select(F.max("feature_hour")).scalar()
    return (
        features.withColumns(
            {
                "changed_at": when(is_new_status, hour),
                "next_hour": lead(hour).over(cow_window),
            }
        )
        .withColumn("status_since", F.max("changed_at").over(cow_window))
        .filter(col("next_hour").isNull())
        .select(
            *FEATURES_SCHEMA.names,
            "status_since",
            hours_between(hour, latest_hour).alias("hours_behind"),
        )
    )


def find_health_episodes(features: DataFrame) -> DataFrame:
    """Group each cow's unhealthy hours into episodes, ended by a healthy hour but not by gaps."""
    is_healthy = col("health_status") == HEALTHY
    hour = col("feature_hour")
    desc_window = Window.partitionBy("cow_id").orderBy(hour.desc())
    # The next healthy hour uniquely identifies a cow's episode, so use it as the grouping key.
    return (
        features.withColumn(
            "recovered_at", F.min(when(is_healthy, hour)).over(desc_window)
        )
        .filter(~is_healthy)
        .groupBy("cow_id", "recovered_at")
        .agg(
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
            count("*").alias("observed_hours"),
            _count_hours_with_status(AT_RISK).alias("at_risk_hours"),
            F.max("avg_temperature").alias("peak_temperature"),
        )
        .select(
            "cow_id",
            "first_hour",
            "last_hour",
            "observed_hours",
            "at_risk_hours",
            "peak_temperature",
            "recovered_at",
        )
    )


def milk_losses(features: DataFrame, lookback_days: int) -> DataFrame:
    """Compute the milk yield loss against a baseline for cow-days with any unhealthy hour.

    The baseline is the mean yield over the cow's healthy hours in the preceding ``lookback_days``
    calendar days, or null if there are none.
    """
    is_healthy = col("health_status") == HEALTHY
    litres = col("avg_milk_yield")
    window = (
        Window.partitionBy("cow_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = try_divide(
        F.sum("healthy_litres").over(window), F.sum("healthy_hours").over(window)
    )
    return (
        features.groupBy("cow_id", day_of("feature_hour").alias("day"))
        .agg(
            count_if(~is_healthy).alias("sick_hours"),
            avg(litres).alias("milk_yield"),
            count_if(is_healthy).alias("healthy_hours"),
            F.sum(when(is_healthy, litres)).alias("healthy_litres"),
        )
        .select(
            "cow_id",
            "day",
            "sick_hours",
            "milk_yield",
            baseline.alias("usual_milk_yield"),
        )
        .filter(col("sick_hours") > 0)
        .withColumn(
            "litres_lost", snap_to_zero(col("usual_milk_yield") - col("milk_yield"))
        )
    )


def reporting_gaps(readings: DataFrame, min_gap_hours: int) -> DataFrame:
    """Find long gaps in each cow's complete readings, up to the herd's latest hour."""
    cow_hours = with_exchange_reuse(
        filter_complete_readings(readings)
        .groupBy("cow_id", col("hour_ts").alias("last_seen"))
        .count()
    )
    last_seen = col("last_seen")
    seen_again = col("seen_again")
    latest_hour = cow_hours.select(F.max(last_seen)).scalar()
    gap_hours = coalesce(
        hours_between(last_seen, seen_again) - 1, hours_between(last_seen, latest_hour)
    )
    return (
        cow_hours.withColumn(
            "seen_again", lead(last_seen).over(cow_timeline_window("last_seen"))
        )
        .select("cow_id", last_seen, gap_hours.alias("silent_hours"), seen_again)
        .filter(col("silent_hours") >= min_gap_hours)
    )


def statuses_changed_by_late_data(readings: DataFrame) -> DataFrame:
    """Find cow-hours whose status from on-time data is missing or differs from the final one."""
    on_time = col("on_time")
    hours = (
        filter_complete_readings(readings)
        .withColumn("on_time", is_on_time())
        .groupBy("cow_id", "hour_ts")
        .agg(
            *(avg(name).alias(f"final_{name}") for name in MEASURES),
            *(
                avg(when(on_time, col(name))).alias(f"on_time_{name}")
                for name in MEASURES
            ),
            count_if(~on_time).alias("late_readings"),
        )
    )
    assessed = hours = with_exchange_reuse(hours)
    hour_count = aggregates.count_distinct_hours(readings)
    for prefix in ("on_time", "final"):
        means = {f"avg_{name}": col(f"{prefix}_{name}") for name in MEASURES}
        status = when(col("avg_temperature").isNotNull(), col("health_status"))
        hourly_means = hours.withColumns(means)
        benchmarked = aggregates.with_herd_benchmark(
            assessed.withColumns(means), hourly_means, hour_count
        )
        assessed = with_health_status(benchmarked).select(
            *assessed.columns, status.alias(f"{prefix}_status")
        )
    return assessed.filter(
        ~col("on_time_status").eqNullSafe(col("final_status"))
    ).select(
        "cow_id",
        col("hour_ts").alias("feature_hour"),
        "on_time_status",
        "final_status",
        "late_readings",
    )
