"""Jobs that build the feature table in full or refresh it incrementally."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from herdflow.functions.times import time_literal
from herdflow.operators import health
from herdflow.schemas import FEATURES_SCHEMA
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.feature_store import FeatureStore
from herdflow.sources.tables import AppendTable


def open_feature_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open a feature table for reading, regardless of which of these jobs maintains it."""
    return DayPartitionedTable(spark, path, FEATURES_SCHEMA, col("feature_hour"))


def _write_features(features: DataFrame, output: str) -> DayPartitionedTable:
    table = DayPartitionedTable(
        features.sparkSession, output, features.schema, col("feature_hour")
    )
    table.overwrite(features)
    return table


def build_features(readings: DataFrame, output: str) -> DayPartitionedTable:
    """Build the feature table from all readings, overwriting any existing table."""
    return _write_features(health.features(readings), output)


def build_multi_grain_features(readings: DataFrame, output: str) -> DayPartitionedTable:
    """Build the feature table with six-hour and daily rollups on each hourly row."""
    return _write_features(health.multi_grain_features(readings), output)


def refresh_features(
    readings: DataFrame, store: FeatureStore, loaded_before: datetime | None = None
) -> str:
    """Add the readings loaded since the last refresh, up to ``loaded_before`` if given.

    The load time watermark is committed with the change, so a repeated or interrupted refresh never
    adds a reading twice. Readings must not arrive with a load time before the watermark; if they
    can, use ``process_new_loads``. Returns the change id recorded on the modified rows.
    """
    last_change = store.table.last_change()
    if "parts" in last_change:
        raise ValueError(
            f"{store.table.path} follows named loads, and would count readings again"
        )
    saved_watermark = last_change.get("loaded_before")
    watermark = (
        datetime.fromisoformat(saved_watermark) if saved_watermark else datetime.min
    )
    new_readings = readings.filter(col("loaded_at") >= time_literal(watermark))
    if loaded_before is None:
        max_loaded_at = new_readings.agg(F.max("loaded_at")).first()[0]
        loaded_before = (
            max_loaded_at + timedelta(microseconds=1) if max_loaded_at else watermark
        )
    new_watermark = max(watermark, loaded_before)
    change_id = f"loaded-before-{new_watermark.isoformat()}"
    batch = new_readings.filter(col("loaded_at") < time_literal(new_watermark))
    store.add_readings(change_id, batch, loaded_before=new_watermark.isoformat())
    return change_id


def process_new_loads(readings: AppendTable, store: FeatureStore) -> str | None:
    """Apply each unprocessed load of a readings table to the feature store exactly once.

    This doesn't rely on load times, so it also picks up late-arriving files with old dates.
    Returns the change id, or None if there are no new loads.
    """
    if "loaded_before" in store.table.last_change():
        raise ValueError(
            f"{store.table.path} follows load times, and would count loads again"
        )
    loads = readings.loads()
    if not (pending_loads := store.table.not_applied(loads)):
        return None
    change_id = f"first-{len(loads)}-loads"
    store.add_readings(change_id, readings.read(pending_loads), parts=pending_loads)
    return change_id
