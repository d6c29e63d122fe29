"""Check that bucketed running aggregates match a Python loop regardless of bucket boundaries."""

import random

import pytest

from herdflow.operators.running import (
    compute_bucket_boundaries,
    with_preceding_count,
    with_preceding_max,
)
from herdflow.schemas import BIGINT, build_schema
from herdflow.sources.tables import create_local_df


@pytest.fixture(scope="module")
def events(spark):
    """Return events with one hot key and some positions too large to distinguish as doubles."""
    rng = random.Random(2)
    positions = rng.sample(range(-1000, 1000), 780) + [
        2**62 + offset for offset in range(20)
    ]
    rows = [
        (rng.choice([1] * 8 + [2, 3]), pos, rng.choice([None, pos % 97]))
        for pos in positions
    ]
    return create_local_df(
        spark, rows, build_schema(key=BIGINT, position=BIGINT, value=BIGINT)
    )


@pytest.mark.parametrize("cuts", [[], [-5000.0, -3.0, 0.0, 0.5, 999.0, 2.0**62]])
def test_running_aggregates_match_python_loop(events, cuts):
    max_df = with_preceding_max(
        events, "highest", events.value, ["key"], events.position, cuts
    )
    rows = with_preceding_count(
        max_df, "before", ["key"], events.position, cuts
    ).collect()
    assert len(rows) == events.count()
    seen = {1: [], 2: [], 3: []}
    for row in sorted(rows, key=lambda row: row.position):
        assert row.before == len(seen[row.key])
        assert row.highest == max(
            (v for v in seen[row.key] if v is not None), default=None
        )
        seen[row.key].append(row.value)


def test_bucket_boundaries_split_hot_key(events):
    bounds = compute_bucket_boundaries(events, events.position)
    buckets = [
        sum(row.position >= b for b in bounds)
        for row in events.collect()
        if row.key == 1
    ]
    assert max(map(buckets.count, set(buckets))) < len(buckets) / 5
