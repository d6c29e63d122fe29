"""Tests for health flags, health status and rollups against hand-calculated results."""

import math

from pyspark.sql.functions import lit

from herdflow.operators import aggregates, health
from herdflow.schemas import FLAGS
from tests.helpers import make_input_df, hour, make_reading, collect_rows


def evaluate_health_rules(spark, readings: list[dict]) -> list[tuple]:
    """Return cow 1's health status and active flags for each hour, in chronological order."""
    features_df = health.features(make_input_df(spark, "readings", readings)).filter(
        "cow_id = 1"
    )
    rows = sorted(collect_rows(features_df), key=lambda row: row["feature_hour"])
    return [
        (row["health_status"], *(flag for flag in FLAGS if row[flag])) for row in rows
    ]


def test_value_at_threshold_is_not_flagged(spark):
    cases = [
        ("temperature", 39.1, 37.1, ("healthy",)),
        ("temperature", 39.2, 37.1, ("at-risk", "temp_flag")),
        ("rumination_minutes", 80.0, 120.0, ("healthy",)),
        ("rumination_minutes", 79.0, 120.0, ("unwell", "rumination_flag")),
        ("activity_level", 3.5, 6.5, ("healthy",)),
        ("activity_level", 3.4, 6.5, ("healthy", "low_activity_flag")),
        ("heart_rate", 55.0, 70.0, ("healthy",)),
        ("heart_rate", 54.9, 70.0, ("at-risk", "heart_rate_flag")),
        ("heart_rate", 90.0, 70.0, ("healthy",)),
        ("heart_rate", 90.1, 70.0, ("at-risk", "heart_rate_flag")),
    ]
    readings = [
        make_reading(cow_id, hour_offset, **{measure: value})
        for hour_offset, (measure, *values, _) in enumerate(cases)
        for cow_id, value in enumerate(values, 1)
    ]
    assert evaluate_health_rules(spark, readings) == [case[-1] for case in cases]


def test_sudden_drop_is_relative_to_previous_observed_hour(spark):
    readings = [
        make_reading(at=0, heart_rate=86.0),
        make_reading(at=1, heart_rate=70.0, humidity=math.nan),
        make_reading(at=500, heart_rate=70.0),
        make_reading(at=501, rumination_minutes=70.0),
        make_reading(at=502, rumination_minutes=39.0),
    ]
    unflagged = ("healthy",)
    flagged = ("healthy", "sudden_drop_flag")
    assert evaluate_health_rules(spark, readings) == [
        unflagged,
        flagged,
        unflagged,
        flagged,
    ]


def test_fever_takes_precedence_over_low_rumination(spark):
    readings = [
        make_reading(1, temperature=41.0, rumination_minutes=10.0),
        make_reading(2),
    ]
    assert evaluate_health_rules(spark, readings) == [
        ("at-risk", "temp_flag", "rumination_flag")
    ]


def test_rollups_weight_each_hour_and_cow_equally(spark):
    milk_yields = [(1, 0, 10.0), (1, 0.5, 20.0), (1, 1, 40.0), (2, 0, 25.0)]
    readings = [
        make_reading(cow_id, hour_offset, milk_yield=value)
        for cow_id, hour_offset, value in milk_yields
    ]
    hourly_df = aggregates.hourly(make_input_df(spark, "readings", readings))
    daily_row = aggregates.daily(hourly_df).filter("cow_id = 1").first()
    assert (daily_row.daily_avg_milk_yield, daily_row.daily_record_count) == (27.5, 3)
    herd_avg_by_hour = {
        row.hour_ts: row.herd_avg_milk_yield
        for row in aggregates.herd_hourly(hourly_df).collect()
    }
    assert herd_avg_by_hour == {hour(0): 20.0, hour(1): 40.0}


def test_rollups_support_new_sensor_by_column_name(spark):
    readings_df = make_input_df(
        spark, "readings", [make_reading(at=0), make_reading(at=1)]
    )
    hourly_df = aggregates.hourly(
        readings_df.withColumn("rumen_ph", lit(6.5)), ["rumen_ph"]
    )
    assert aggregates.daily(hourly_df, ["rumen_ph"]).first().daily_avg_rumen_ph == 6.5
