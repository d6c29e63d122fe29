"""Check that sketch estimates are within their error bounds of the exact results."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from herdflow.operators import sketches
from herdflow.queries import readings as queries
from herdflow.schemas import MEASURES
from herdflow.sources.tables import read_table
from tests import awkward_tables
from tests.helpers import (
    add_part_file,
    assert_near_quantile,
    make_input_df,
    matrix,
    make_reading,
)


@pytest.fixture(scope="module")
def herd():
    """Return readings with edge cases and too many cows and sensors for any sketch to be exact."""
    rng = random.Random(4)
    hot_ids = [7] * 330 + [8] * 11 + [9] * 8 + [None] * 10
    readings = [
        make_reading(
            rng.randrange(2**40),
            at=rng.choice([0, 24, 170]),
            temperature=rng.gauss(38.5, 1),
            timestamp=1740960000 - rng.expovariate(0.001),
            sensor_id_transformed=(
                rng.choice(hot_ids) if rng.random() < 0.37 else rng.randrange(10**9)
            ),
        )
        for _ in range(40_000)
    ]
    return readings + awkward_tables.readings(rng, 600)


@pytest.fixture(scope="module")
def herd_dir(herd, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("herd")
    for part in range(4):
        add_part_file(data_dir, "readings", herd[part::4])
    return str(data_dir)


def group_by_day(rows: list[dict], time_col: str) -> dict:
    by_day = defaultdict(list)
    for row in rows:
        if row[time_col]:
            by_day[row[time_col].date()].append(row)
    return by_day


def test_sensor_quantiles_are_within_error_bound(spark, herd, herd_dir):
    expected = {
        (day, name): values[~np.isnan(values)]
        for day, rows in group_by_day(herd, "hour_ts").items()
        for name, values in zip(MEASURES, matrix(rows).T)
    }
    actual = queries.sensor_quantiles_approx(spark, herd_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        values = expected[row.day, row.feature]
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_quantile(estimate, values, quantile, error=0.005)


def test_load_delay_quantiles_are_within_error_bound(spark, herd, herd_dir):
    valid_rows = [
        r for r in herd if r["timestamp"] is not None and np.isfinite(r["timestamp"])
    ]
    by_day = group_by_day(valid_rows, "loaded_at")
    epoch = datetime(1970, 1, 1)
    actual = queries.load_delay_quantiles_approx(spark, herd_dir).collect()
    assert len(actual) == len(by_day)
    for day, count, *estimates in actual:
        delays = [
            (r["loaded_at"] - epoch).total_seconds() - r["timestamp"]
            for r in by_day[day]
        ]
        assert count == len(delays)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert_near_quantile(estimate, delays, quantile, error=0.002)


def test_active_counts_are_within_error_bound(spark, herd, herd_dir):
    by_day = group_by_day(herd, "hour_ts")

    def approx_distinct_count(rows: list[dict], column: str):
        return pytest.approx(
            len({row[column] for row in rows} - {None}), rel=0.05, abs=2
        )

    actual = queries.active_cows_approx(spark, herd_dir).collect()
    assert len(actual) == len(by_day)
    for day, reading_count, cow_count, sensor_count, cow_count_7d in actual:
        week_rows = [
            row for d, rows in by_day.items() if 0 <= (day - d).days < 7 for row in rows
        ]
        assert reading_count == len(by_day[day])
        assert cow_count == approx_distinct_count(by_day[day], "cow_id")
        assert sensor_count == approx_distinct_count(
            by_day[day], "sensor_id_transformed"
        )
        assert cow_count_7d == approx_distinct_count(week_rows, "cow_id")


def test_distinct_counts_ignore_duplicates_and_row_order(spark, herd_dir):
    def collect_estimates(df) -> list:
        return sorted(
            sketches.estimate_active_counts(df).drop("reading_count").collect()
        )

    df = read_table(spark, herd_dir, "readings")
    assert collect_estimates(df.coalesce(1)) == collect_estimates(
        df.union(df).repartition(5)
    )


def test_heavy_hitter_sensors_are_detected_within_error_bound(spark, herd, herd_dir):
    counts = Counter(row["sensor_id_transformed"] for row in herd)
    del counts[None]
    total = counts.total()
    actual = queries.chatty_sensors_approx(spark, herd_dir).collect()
    assert {row[0] for row in actual} >= {
        s for s, count in counts.items() if count >= 0.01 * total
    }
    for sensor_id, estimate, total_readings in actual:
        assert counts[sensor_id] >= 0.009 * total
        assert abs(estimate - counts[sensor_id]) <= 0.001 * total
        assert total_readings == total


def test_null_ids_and_measures_are_excluded(spark):
    df = make_input_df(spark, "readings", [make_reading(None, humidity=None)])
    assert "humidity" not in [
        row.feature for row in sketches.estimate_sensor_quantiles(df).collect()
    ]
    assert sketches.find_heavy_hitter_sensors(df, 0.01).isEmpty()
    assert sketches.estimate_active_counts(df).first()[1:] == (1, 0, 0, 0)
