"""Incrementally maintained feature table that handles late data without reprocessing old readings."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from herdflow.operators import aggregates, health
from herdflow.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURES_SCHEMA,
    FLAGS,
    STRING,
    TIME,
    build_schema,
)
from herdflow.sources import storage
from herdflow.sources.day_table import (
    FIRST_DAY,
    LAST_DAY,
    PARTITION_DAY,
    DayPartitionedTable,
    collect_partition_days,
    day_partition_filter,
    partition_day,
)
from herdflow.sources.tables import read_or_empty, write_parquet

_LAG_COLUMNS = {
    "previous_heart_rate": "avg_heart_rate",
    "previous_rumination": "avg_rumination_minutes",
}
# State stored with each row for incremental updates: the counts behind its averages, the previous
# hour's values, whether it is the cow's last hour of the day, and the IDs of the changes that
# inserted and last updated it.
_STATE_SCHEMA = build_schema(
    ruminating_count=BIGINT,
    records_count=BIGINT,
    previous_hour=TIME,
    **dict.fromkeys(_LAG_COLUMNS, DOUBLE),
    heart_rate_change=DOUBLE,
    rumination_change=DOUBLE,
    closes_day=BOOLEAN,
    inserted_by=STRING,
    updated_by=STRING,
)
_VITALS_SCHEMA = build_schema(
    cow_id=BIGINT, hour_ts=TIME, avg_heart_rate=DOUBLE, avg_rumination_minutes=DOUBLE
)


class FeatureStore:
    """A feature table that always matches a full recomputation over all added readings.

    A new reading affects its own cow-hour, the herd benchmark (and therefore other cows' flags) for
    that hour, and the sudden-drop flag of the cow's next observed hour. Only the day partitions
    containing those hours are rewritten. Earlier partitions are not read, because a small snapshot
    table stores each cow's latest hour.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(FEATURES_SCHEMA, _STATE_SCHEMA)
        self.table = DayPartitionedTable(
            spark, path, schema, col("feature_hour"), sort_by=["closes_day"]
        )

    def features(self) -> DataFrame:
        """Return the feature table without its internal state columns."""
        return self.table.read().select(*FEATURES_SCHEMA.names)

    def add_readings(
        self, change_id: str, readings: DataFrame, **metadata: Any
    ) -> list[date]:
        """Add readings exactly once under ``change_id`` and return the rewritten days."""
        new_hours = aggregates.hourly(readings)
        audited_hours = new_hours.withColumns(
            {"inserted_by": lit(change_id), "updated_by": lit(change_id)}
        )
        with storage.staging_folder(
            self.table.spark, self.table.work_folder
        ) as staging_name:
            staging_path = f"{self.table.work_folder}/{staging_name}"
            return self.table.apply(
                change_id,
                create=lambda: _compute_health_features(
                    audited_hours, aggregates.count_distinct_hours(readings)
                ),
                revise=lambda: self._revised_days(
                    change_id, write_parquet(new_hours, staging_path)
                ),
                **metadata,
            )

    def _revised_days(self, change_id: str, new_hours: DataFrame) -> DataFrame:
        existing_df = self.table.scan().withColumnRenamed("feature_hour", "hour_ts")
        days = _find_affected_days(existing_df, new_hours)
        affected_df = existing_df.filter(day_partition_filter(days))
        context_df = _get_preceding_hours(affected_df, self._last_hours()).filter(
            ~day_partition_filter(days)
        )
        partial_aggs = (
            affected_df.unionByName(context_df, allowMissingColumns=True)
            .withColumns(
                {
                    "old_flags": _flag_bitmask(),
                    "is_context": ~day_partition_filter(days),
                }
            )
            .unionByName(new_hours, allowMissingColumns=True)
            # Each cow-hour has at most two rows, so the merge and the window can share one shuffle.
            .repartition("cow_id")
        )
        passthrough_cols = ("old_flags", "is_context", "inserted_by", "updated_by")
        merged_df = partial_aggs.groupBy("cow_id", "hour_ts").agg(
            *aggregates.merge_agg_exprs(partial_aggs),
            bool_or(isnull("old_flags")).alias("gained"),
            *(F.max(name).alias(name) for name in passthrough_cols),
        )
        is_updated = col("gained") | (col("old_flags") != _flag_bitmask())
        audit_cols = {
            "inserted_by": coalesce("inserted_by", lit(change_id)),
            "updated_by": when(is_updated, change_id).otherwise(col("updated_by")),
        }
        features_df = _compute_health_features(
            merged_df, self._hour_bound(days, new_hours)
        )
        return features_df.withColumns(audit_cols).filter("is_context IS NOT TRUE")

    def _last_hours(self) -> DataFrame:
        """Return the vitals for each cow's latest stored hour from a small snapshot table.

        Each snapshot is built from the previous one and the days rewritten by the last change.
        """
        spark = self.table.spark
        folder = f"{self.table.work_folder}/last_hours"
        journal = storage.Journal(spark, folder)
        last_change = self.table.last_change()
        snapshot_entry, days = journal.latest(), None
        vitals_df = read_or_empty(
            spark, f"{folder}/{snapshot_entry.get('version')}", _VITALS_SCHEMA
        )
        if snapshot_entry and snapshot_entry["change"] == last_change.get("change"):
            return vitals_df
        if snapshot_entry:
            days = [date.fromisoformat(day) for day in last_change["days"]]
            vitals_df = vitals_df.withColumn(
                PARTITION_DAY, partition_day(col("hour_ts"))
            )
            vitals_df = vitals_df.filter(~day_partition_filter(days)).drop(
                PARTITION_DAY
            )
        day_end_df = self.table.read(days).filter("closes_day")
        vitals_df = vitals_df.union(
            day_end_df.withColumnRenamed("feature_hour", "hour_ts")[
                _VITALS_SCHEMA.names
            ]
        )
        latest_df = vitals_df.groupBy("cow_id").agg(
            F.max(struct(*_VITALS_SCHEMA.names[1:])).alias("newest")
        )
        version = storage.unique_name("version")
        snapshot_df = write_parquet(
            latest_df.select("cow_id", "newest.*"), f"{folder}/{version}"
        )
        journal.append({"change": last_change.get("change"), "version": version})
        return snapshot_df

    def _hour_bound(self, days: Sequence[date], new_hours: DataFrame) -> int:
        """Return an upper bound on the distinct hour count. Only boundary partitions can exceed 24."""
        all_days = {*self.table.days(), *days}
        upper_bound = 24 * len(all_days)
        if boundary_days := sorted(all_days & {FIRST_DAY, LAST_DAY}):
            boundary_hours = self.table.read(boundary_days).select("feature_hour")
            upper_bound += aggregates.count_distinct_hours(
                new_hours.select("hour_ts").union(boundary_hours)
            )
        return upper_bound


def _flag_bitmask() -> Column:
    return sum(col(flag).cast("int") * (1 << bit) for bit, flag in enumerate(FLAGS))


def _compute_health_features(hourly_df: DataFrame, hour_count: int) -> DataFrame:
    next_hour = lead("hour_ts").over(health.cow_timeline_window())
    is_day_end = ~next_hour.cast("date").eqNullSafe(col("hour_ts").cast("date"))
    lag_cols = {
        name: lag(avg_col).over(health.cow_timeline_window())
        for name, avg_col in _LAG_COLUMNS.items()
    }
    features_df = health.assess_health(
        hourly_df, hour_count, closes_day=is_day_end, **lag_cols
    )
    return features_df.withColumnRenamed("hour_ts", "feature_hour")


def _find_affected_days(existing_df: DataFrame, new_hours: DataFrame) -> list[date]:
    """Return the days containing new hours, plus the next stored day for each affected cow."""
    day_col = col(PARTITION_DAY)
    new_cow_days = new_hours.select(
        "cow_id", partition_day(col("hour_ts")).alias(PARTITION_DAY)
    )
    days = collect_partition_days(new_cow_days, day_col)
    if not days:
        return days
    candidates_df = existing_df.filter(
        col("closes_day") & (day_col > lit(days[0])) & ~day_partition_filter(days)
    )
    cow_window = Window.partitionBy("cow_id").orderBy(day_col)
    next_cow_days = (
        candidates_df.select("cow_id", day_col)
        .union(new_cow_days.distinct())
        .withColumn("follows_new", lag(day_partition_filter(days)).over(cow_window))
        .filter("follows_new")
    )
    return sorted({*days, *collect_partition_days(next_cow_days, day_col)})


def _get_preceding_hours(affected_df: DataFrame, last_hours: DataFrame) -> DataFrame:
    """Return the vitals of every stored hour that can directly precede an affected or new hour.

    Each stored row holds its predecessor's values in lag columns. The only other possible
    predecessor is the cow's latest stored hour.
    """
    previous_hours = affected_df.select(
        "cow_id", "previous_hour", *_LAG_COLUMNS
    ).dropna()
    extra_cols = {"records_count": lit(1), PARTITION_DAY: partition_day(col("hour_ts"))}
    return last_hours.union(previous_hours).withColumns(extra_cols)
