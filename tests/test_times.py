"""Check that timestamp arithmetic is exact and uses UTC regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from herdflow.functions import times
from herdflow.schemas import DOUBLE, TIME, build_schema
from herdflow.sources.tables import create_local_df
from tests.awkward_tables import EDGE_CASE_TIMES
from tests.helpers import collect_rows

EPOCH = datetime(1970, 1, 1)


def test_event_time_rounds_half_away_from_zero(spark):
    rounded = {
        0.49999999999999994: 0,
        0.5: 1,
        2.5: 3,
        -0.5: -1,
        -2.4: -2,
        1741487400.5: 1741487401,
    }
    invalid = [1e300, -1e300, float("inf"), float("nan"), None]
    seconds_df = create_local_df(
        spark, zip([*rounded, *invalid]), build_schema(seconds=DOUBLE)
    )
    actual = (
        seconds_df.select(times.event_time(col("seconds")))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    expected = [EPOCH + timedelta(seconds=seconds) for seconds in rounded.values()]
    assert actual == expected + [None] * len(invalid)


def test_conversions_ignore_dst_and_support_pre_epoch_timestamps(spark):
    time_col = col("time")
    converted_df = create_local_df(
        spark, zip(EDGE_CASE_TIMES), build_schema(time=TIME)
    ).select(
        times.hour_of("time").alias("hour"),
        times.epoch_micros(time_col).alias("micros"),
        times.from_epoch_micros(times.epoch_micros(time_col)).alias("restored"),
        times.format_wire_hour(time_col).alias("wire"),
        times.format_iso_time(time_col).alias("iso"),
    )
    assert collect_rows(converted_df) == [
        {
            "hour": timestamp.replace(minute=0, second=0, microsecond=0),
            "micros": (timestamp - EPOCH) // timedelta(microseconds=1),
            "restored": timestamp,
            "wire": f"{timestamp:%Y-%m-%d %H:00:00}",
            "iso": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        }
        for timestamp in EDGE_CASE_TIMES
    ]
