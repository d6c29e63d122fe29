"""Append-only feeds of finalized windows, for consumers that cannot handle updates.

Micro-batches are upserted into ``<output>/hourly``. Windows past their lateness deadline are
appended to ``<output>/closed`` only after the backlog is drained, so the result is independent of
file order and micro-batch size. Rejected readings are written to ``<output>/diverted`` with a
reason, so every complete reading is accounted for in either the hourly or the diverted table.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from herdflow.functions.times import time_literal
from herdflow.operators import aggregates
from herdflow.operators.layout import compact_partitions
from herdflow.operators.readings import filter_complete_readings, is_on_time
from herdflow.schemas import STORED_READING_SCHEMA, STRING, build_schema
from herdflow.sources import storage
from herdflow.sources.day_table import PARTITION_DAY, partition_day
from herdflow.sources.tables import AppendTable
from herdflow.streaming.aggregates import hourly_table
from herdflow.streaming.runner import process_available_batches

GRACE_HOURS = 1
_HOUR = timedelta(hours=1)
_MIN_TIMESTAMP = datetime.min.isoformat()


def emit_closed_hours(readings: DataFrame, output: str) -> AppendTable:
    """Append per-cow aggregates of on-time readings to ``<output>/closed`` as each hour closes."""
    return _emit_closed_windows(readings, output, _HOUR, lambda hourly_df: hourly_df)


def emit_closed_six_hours(readings: DataFrame, output: str) -> AppendTable:
    """Append each six-hour rollup to ``<output>/closed`` once all its hours are closed."""
    return _emit_closed_windows(readings, output, 6 * _HOUR, aggregates.six_hourly)


def _first_open_window(max_loaded_at: datetime, window_size: timedelta) -> datetime:
    """Return the start of the earliest window that can still receive an on-time reading."""
    elapsed = max_loaded_at - datetime.min - (1 + GRACE_HOURS) * _HOUR
    first_open_hour = max(elapsed + -elapsed % _HOUR, timedelta())
    return datetime.min + first_open_hour // window_size * window_size


def _emit_closed_windows(
    readings: DataFrame,
    output: str,
    window_size: timedelta,
    roll_up: Callable[[DataFrame], DataFrame],
) -> AppendTable:
    spark = readings.sparkSession
    hourly_aggregates = hourly_table(spark, output)
    closed_table = AppendTable(
        spark, f"{output}/closed", roll_up(hourly_aggregates.read([])).schema
    )
    diverted_table = AppendTable(
        spark, f"{output}/diverted", build_schema(STORED_READING_SCHEMA, reason=STRING)
    )
    journal = storage.Journal(spark, f"{output}/_closings")
    last_entry = journal.latest()
    open_window_start = datetime.fromisoformat(last_entry.get("until", _MIN_TIMESTAMP))

    def get_max_loaded_at() -> datetime:
        return datetime.fromisoformat(
            hourly_aggregates.last_change().get("newest_load", _MIN_TIMESTAMP)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = (
            when(~is_on_time(GRACE_HOURS), "late")
            .when(col("hour_ts") > col("loaded_at"), "future")
            .when(col("hour_ts") < time_literal(open_window_start), "closed")
        )
        classified_df = filter_complete_readings(batch_df).withColumn(
            "reason", rejection_reason
        )
        diverted_table.write_load(
            str(batch_id),
            compact_partitions(classified_df.filter("reason IS NOT NULL")),
        )
        max_loaded_at = max(
            get_max_loaded_at(),
            batch_df.agg(F.max("loaded_at")).first()[0] or datetime.min,
        )
        updates_df = aggregates.hourly(classified_df.filter("reason IS NULL"))
        commit_metadata = {"newest_load": max_loaded_at.isoformat()}
        hourly_aggregates.upsert(
            f"batch-{batch_id}",
            updates_df,
            aggregates.combine_hourly,
            **commit_metadata,
        )

    def write_closed_windows(entry: dict) -> None:
        start, end = (
            time_literal(datetime.fromisoformat(entry[bound]))
            for bound in ("from", "until")
        )
        partition_filter = col(PARTITION_DAY).between(
            partition_day(start), partition_day(end)
        )
        closed_hours_df = hourly_aggregates.scan().filter(
            partition_filter & (col("hour_ts") >= start) & (col("hour_ts") < end)
        )
        closed_table.write_load(entry["load"], roll_up(closed_hours_df))

    # Each closed range is journaled before it is written. Its hours are immutable from then on,
    # so an interrupted write can safely be replayed.
    if last_entry and last_entry["load"] not in closed_table.loads():
        write_closed_windows(last_entry)
    process_available_batches(readings, f"{output}/_checkpoint", upsert_batch)
    if (
        closed_until := _first_open_window(get_max_loaded_at(), window_size)
    ) > open_window_start:
        time_range = {
            "from": open_window_start.isoformat(),
            "until": closed_until.isoformat(),
        }
        write_closed_windows(
            journal.append({"load": f"until-{closed_until:%Y-%m-%d_%H}", **time_range})
        )
    return closed_table
