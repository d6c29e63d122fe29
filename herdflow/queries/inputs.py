"""Shared query inputs derived from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.operators import aggregates, health
from herdflow.operators.messages import filter_by_topic
from herdflow.sources.tables import read_table, stream_table


def read_sensor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor topic as a batch DataFrame."""
    return filter_by_topic(read_table(spark, data_dir, "sensor_messages"))


def stream_sensor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor topic as a streaming DataFrame."""
    return filter_by_topic(stream_table(spark, data_dir, "sensor_messages"))


def cow_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all readings by cow and hour."""
    return aggregates.hourly(read_table(spark, data_dir, "readings"))


def cow_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly aggregates by cow and day."""
    return aggregates.daily(cow_hours(spark, data_dir))


def compute_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health features from all readings without writing them to storage."""
    return health.features(read_table(spark, data_dir, "readings"))
