"""Tests for the sensor and milk loss reports against hand-calculated results."""

import math

from herdflow.queries.features import milk_loss_on_sick_days
from herdflow.queries.readings import faulty_sensor_clocks, sensor_assignments
from tests.helpers import add_part_file, hour, make_reading


def test_sensor_is_assigned_to_cow_with_most_readings(spark, tmp_path):
    pairs = [(7, 1), (7, 1), (7, 1), (7, 2), (8, 3), (8, 2), (None, 1), (7, None)]
    rows = [
        make_reading(cow_id, hour_offset, sensor_id_transformed=sensor_id)
        for hour_offset, (sensor_id, cow_id) in enumerate(pairs)
    ]
    add_part_file(tmp_path, "readings", rows)
    assert sorted(sensor_assignments(spark, str(tmp_path)).collect()) == [
        (7, 1, 3, hour(1), hour(3), 0.75, True),
        (7, 2, 1, hour(4), hour(4), 0.25, False),
        (8, 2, 1, hour(6), hour(6), 0.5, True),
        (8, 3, 1, hour(5), hour(5), 0.5, False),
    ]


def test_invalid_timestamps_are_counted_by_first_failed_check(spark, tmp_path):
    now = make_reading()["timestamp"]
    timestamps = [
        now,
        now + 3599.9,
        now * 1000,
        5.0,
        now + 3901,
        now + 3900,
        now - 1,
        now,
        math.nan,
    ]
    add_part_file(
        tmp_path,
        "readings",
        [make_reading(1, timestamp=ts) for ts in timestamps] + [make_reading(2)],
    )
    assert faulty_sensor_clocks(spark, str(tmp_path)).collect() == [
        (1, 8, 1, 1, 1, 2, 5 / 8)
    ]


def test_milk_loss_baseline_uses_healthy_hours_of_preceding_week(spark, tmp_path):
    healthy_yields = {0: 99.0, 24: 30.0, 25: 24.0, 24 * 7: 21.0, 24 * 8: 20.0}
    sick_yields = {24 * 8 + 1: 16.0, 24 * 20: 10.0}
    rows = [
        make_reading(at=hour_offset, milk_yield=litres)
        for hour_offset, litres in healthy_yields.items()
    ]
    rows += [
        make_reading(at=hour_offset, milk_yield=litres, heart_rate=99.0)
        for hour_offset, litres in sick_yields.items()
    ]
    add_part_file(tmp_path, "readings", rows)
    assert sorted(milk_loss_on_sick_days(spark, str(tmp_path)).collect()) == [
        (1, hour(24 * 8).date(), 1, 18.0, 25.0, 7.0),
        (1, hour(24 * 20).date(), 1, 10.0, None, None),
    ]
