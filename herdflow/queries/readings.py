"""Queries that load, validate and profile batch files and the readings table."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.operators import (
    batch_lines,
    reading_quality,
    readings,
    sensor_audits,
    sketches,
)
from herdflow.plans.readings import deduplicate, merge_delivery
from herdflow.schemas import MEASURES
from herdflow.sources.storage import new_work_folder
from herdflow.sources.tables import materialize, read_table, stream_table
from herdflow.streaming.ingest import load_files


def validate_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and first failure for each NDJSON batch file."""
    return batch_lines.summarize_file_validation(
        read_table(spark, data_dir, "batch_files")
    )


def batch_line_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line in the batch files, with any missing required fields."""
    return batch_lines.find_invalid_lines(read_table(spark, data_dir, "batch_files"))


def load_batches_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch file exactly once into a typed readings table."""
    files_df = stream_table(spark, data_dir, "batch_files")
    return load_files(files_df, new_work_folder(spark, "load")).read()


def merge_batches_into_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batch files into a copy of the readings table, tagging each row with its origin."""
    existing_df = read_table(spark, data_dir, "readings")
    files_df = read_table(spark, data_dir, "batch_files")
    return merge_delivery(
        existing_df, files_df, new_work_folder(spark, "merge"), "batch-files"
    ).read()


def reconcile_batches_with_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the already stored, pending and invalid lines in each batch file."""
    files_df = read_table(spark, data_dir, "batch_files")
    key_counts_df = materialize(batch_lines.count_record_keys(files_df), "identities")
    return batch_lines.reconcile(key_counts_df, read_table(spark, data_dir, "readings"))


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that have all fields required for features, with event time and hour."""
    complete_df = readings.with_event_time(
        readings.filter_complete_readings(read_table(spark, data_dir, "readings"))
    )
    return complete_df.select(
        "cow_id",
        "event_ts",
        "hour_ts",
        *MEASURES,
        "is_ruminating",
        "sensor_id_transformed"
    )


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each reading, with its number of copies."""
    return deduplicate(
        read_table(spark, data_dir, "readings"), new_work_folder(spark, "newest")
    )


def readings_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and non-finite fields that exclude readings from features, per load day."""
    return reading_quality.profile_nulls(read_table(spark, data_dir, "readings"))


def sensor_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside each sensor's configured range, per load day."""
    sensor_types_df = read_table(spark, data_dir, "sensor_types")
    return reading_quality.count_range_violations(
        read_table(spark, data_dir, "readings"), sensor_types_df
    )


def sensor_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer sensor-to-cow assignments to help detect replaced or swapped sensors."""
    return sensor_audits.infer_sensor_assignments(
        read_table(spark, data_dir, "readings")
    )


def faulty_sensor_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors with timestamps in milliseconds, unset, in the future or outside ``hour_ts``."""
    return sensor_audits.find_faulty_clocks(read_table(spark, data_dir, "readings"))


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of each measure across the herd."""
    return sketches.estimate_sensor_quantiles(read_table(spark, data_dir, "readings"))


def active_cows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cows and sensors per day, and distinct cows over the trailing week."""
    return sketches.estimate_active_counts(read_table(spark, data_dir, "readings"))


def chatty_sensors_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter sensors in the readings table, with estimated counts."""
    return sketches.find_heavy_hitter_sensors(
        read_table(spark, data_dir, "readings"), min_share
    )


def load_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between event time and load time."""
    return sketches.estimate_load_delay_quantiles(
        read_table(spark, data_dir, "readings")
    )
