"""Batch and streaming queries that build and report on health features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from herdflow.operators import aggregates, health, herd_reports
from herdflow.plans.features import (
    build_features,
    build_multi_grain_features,
    refresh_features,
)
from herdflow.plans.flow import topic_to_features
from herdflow.queries.defaults import CUTOFF_TIME
from herdflow.queries.inputs import cow_hours, compute_feature_rows, stream_sensor_topic
from herdflow.schemas import FEATURES_SCHEMA
from herdflow.sources.feature_store import FeatureStore
from herdflow.sources.storage import new_work_folder
from herdflow.sources.tables import read_table, stream_table
from herdflow.streaming import aggregates as aggregate_streams
from herdflow.streaming import closed_windows
from herdflow.streaming import health as health_streams


def hourly_cow_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reading counts and the means of the six measures per cow and hour."""
    return cow_hours(spark, data_dir)


def six_hour_cow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each cow's hourly means to six-hour windows."""
    return aggregates.six_hourly(cow_hours(spark, data_dir))


def daily_cow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each cow's hourly means by day."""
    return aggregates.daily(cow_hours(spark, data_dir))


def herd_hourly_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly herd benchmarks, weighting each cow equally."""
    return aggregates.herd_hourly(cow_hours(spark, data_dir))


def cow_vs_herd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cow's hourly means with the herd benchmark for that hour."""
    return aggregates.hourly_with_herd_benchmark(
        read_table(spark, data_dir, "readings")
    )


def hourly_vital_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart rate and rumination changes since each cow's previous observed hour."""
    vital_columns = ("cow_id", "hour_ts", "avg_heart_rate", "avg_rumination_minutes")
    return health.with_vital_changes(cow_hours(spark, data_dir).select(*vital_columns))


def health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with means, five anomaly flags and health status per cow-hour."""
    readings_df = read_table(spark, data_dir, "readings")
    return build_features(readings_df, new_work_folder(spark, "features")).read()


def multi_grain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide feature table, with each hour's six-hour and daily rollups."""
    readings_df = read_table(spark, data_dir, "readings")
    return build_multi_grain_features(
        readings_df, new_work_folder(spark, "wide-features")
    ).read()


def health_features_incremental(
    spark: SparkSession, data_dir: str, first_loaded_before: datetime = CUTOFF_TIME
) -> DataFrame:
    """Build features up to a load-time cutoff, refresh incrementally and tag rows by change type."""
    readings_df = read_table(spark, data_dir, "readings")
    store = FeatureStore(spark, new_work_folder(spark, "features"))
    initial_version = refresh_features(readings_df, store, first_loaded_before)
    refresh_features(readings_df, store)
    change_type = (
        when(col("inserted_by") != initial_version, "inserted")
        .when(col("updated_by") != initial_version, "updated")
        .otherwise("unchanged")
    )
    return store.table.read().select(
        *FEATURES_SCHEMA.names, change_type.alias("change")
    )


def topic_to_health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: sensor topic, batch files, readings table, feature table."""
    return topic_to_features(
        stream_sensor_topic(spark, data_dir), new_work_folder(spark, "flow")
    ).read()


def daily_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the herd's cow-hours per day by health status and anomaly flag."""
    return herd_reports.daily_summary(compute_feature_rows(spark, data_dir))


def current_cow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cow's latest features, their staleness and the current status's start time."""
    return herd_reports.latest_status(compute_feature_rows(spark, data_dir))


def health_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each cow's consecutive at-risk or unwell hours so one illness raises one alert."""
    return herd_reports.find_health_episodes(compute_feature_rows(spark, data_dir))


def daily_watchlist(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the top ``size`` cows per day, ranked by health risk."""
    return herd_reports.watchlist(compute_feature_rows(spark, data_dir), size)


def milk_loss_on_sick_days(
    spark: SparkSession, data_dir: str, usual_days: int = 7
) -> DataFrame:
    """Estimate litres of milk lost per cow and sick day against a recent healthy-hour baseline."""
    return herd_reports.milk_losses(compute_feature_rows(spark, data_dir), usual_days)


def cow_reporting_gaps(
    spark: SparkSession, data_dir: str, min_silent_hours: int = 6
) -> DataFrame:
    """Find long gaps in which a cow has no valid readings and therefore no health status."""
    return herd_reports.reporting_gaps(
        read_table(spark, data_dir, "readings"), min_silent_hours
    )


def late_data_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cow-hours that an hourly run mislabels or misses because of late-arriving data."""
    return herd_reports.statuses_changed_by_late_data(
        read_table(spark, data_dir, "readings")
    )


def stream_hourly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly aggregates from a stream of readings."""
    readings_df = stream_table(spark, data_dir, "readings")
    return aggregate_streams.maintain_hourly(
        readings_df, new_work_folder(spark, "hourly")
    ).read()


def stream_six_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the six-hour rollup from a stream of readings."""
    readings_df = stream_table(spark, data_dir, "readings")
    output_dir = new_work_folder(spark, "six-hour")
    return aggregate_streams.maintain_six_hourly(readings_df, output_dir).read()


def stream_hourly_with_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time readings by hour; count late readings and route them separately."""
    readings_df = stream_table(spark, data_dir, "readings")
    output_dir = new_work_folder(spark, "deadline")
    return aggregate_streams.maintain_hourly_with_deadline(
        readings_df, output_dir
    ).read()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit finalised cow-hours to an append-only feed once their allowed lateness has passed."""
    readings_df = stream_table(spark, data_dir, "readings")
    output_dir = new_work_folder(spark, "closed")
    return closed_windows.emit_closed_hours(readings_df, output_dir).read()


def stream_closed_six_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stream of finalised cow-hours into an append-only feed of six-hour windows."""
    readings_df = stream_table(spark, data_dir, "readings")
    output_dir = new_work_folder(spark, "closed")
    return closed_windows.emit_closed_six_hours(readings_df, output_dir).read()


def stream_sudden_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for sudden heart rate or rumination drops in a stream of readings."""
    readings_df = stream_table(spark, data_dir, "readings")
    return health_streams.maintain_drop_alerts(
        readings_df, new_work_folder(spark, "drops")
    ).read()


def stream_health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from stored readings and update it as batch files arrive."""
    return health_streams.maintain_features(
        read_table(spark, data_dir, "readings"),
        stream_table(spark, data_dir, "batch_files"),
        new_work_folder(spark, "live-features"),
    ).features()
