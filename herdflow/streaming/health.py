"""Streaming features, alerts and health predictions that are updated when late data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from herdflow.functions.times import utc_now
from herdflow.ml.models import HEALTH, ModelStore, predict
from herdflow.operators import batch_lines, messages
from herdflow.operators.layout import cached, compact_partitions
from herdflow.operators.readings import REQUIRED_FIELDS
from herdflow.schemas import (
    BIGINT,
    DOUBLE,
    FEATURE_MEANS_SCHEMA,
    REJECTED_LINE_SCHEMA,
    STRING,
    TIME,
    build_schema,
)
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.feature_store import FeatureStore
from herdflow.sources.tables import AppendTable
from herdflow.streaming.aggregates import merge_hourly_batch, hourly_table
from herdflow.streaming.runner import process_available_batches

_ALERT_SCHEMA = build_schema(
    cow_id=BIGINT,
    hour_ts=TIME,
    previous_hour=TIME,
    heart_rate_change=DOUBLE,
    rumination_change=DOUBLE,
)
_SCORED_HOUR_SCHEMA = build_schema(
    FEATURE_MEANS_SCHEMA, predicted_label=STRING, prediction_time=TIME
)


def maintain_drop_alerts(readings: DataFrame, output: str) -> DayPartitionedTable:
    """Maintain sudden-drop alerts in ``<output>/alerts``. Late data can retract an alert."""
    feature_store = FeatureStore(readings.sparkSession, f"{output}/features")
    alerts_table = DayPartitionedTable(
        readings.sparkSession, f"{output}/alerts", _ALERT_SCHEMA, col("hour_ts")
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = feature_store.add_readings(f"batch-{batch_id}", batch_df)
        sudden_drops_df = feature_store.table.read(affected_days).filter(
            "sudden_drop_flag"
        )
        alerts_table.replace_days(
            sudden_drops_df.withColumnRenamed("feature_hour", "hour_ts"), affected_days
        )

    process_available_batches(readings, f"{output}/_checkpoint", update_alerts)
    return alerts_table


def maintain_features(
    stored_readings: DataFrame, files: DataFrame, output: str
) -> FeatureStore:
    """Backfill ``<output>/features`` from stored readings once, then update it as files arrive.

    Lines that aren't JSON objects are written to ``<output>/quarantine``.
    """
    feature_store = FeatureStore(files.sparkSession, f"{output}/features")
    quarantine_table = AppendTable(
        files.sparkSession, f"{output}/quarantine", REJECTED_LINE_SCHEMA
    )
    if not feature_store.table.last_change():
        feature_store.add_readings("stored-readings", stored_readings)

    def update_features(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_lines.parse_typed_lines(batch_df)) as lines_df:
            quarantine_table.write_load(
                str(batch_id),
                compact_partitions(lines_df.filter(~batch_lines.is_json_object())),
            )
            feature_store.add_readings(
                f"batch-{batch_id}", lines_df.filter(batch_lines.is_json_object())
            )

    process_available_batches(files, f"{output}/_checkpoint", update_features)
    return feature_store


def score_topic(
    topic: DataFrame, model_store: ModelStore, output: str
) -> DayPartitionedTable:
    """Score each cow-hour with the stored health model and update ``<output>/predictions``."""
    spark = topic.sparkSession
    model = model_store.load(HEALTH)
    hourly_aggregates = hourly_table(spark, output)
    predictions_table = DayPartitionedTable(
        spark, f"{output}/predictions", _SCORED_HOUR_SCHEMA, col("feature_hour")
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = merge_hourly_batch(
            hourly_aggregates, messages.accepted(batch_df, REQUIRED_FIELDS), batch_id
        )
        features_df = hourly_aggregates.read(affected_days).withColumnRenamed(
            "hour_ts", "feature_hour"
        )
        predictions_table.replace_days(predict(HEALTH, model, features_df, utc_now()))

    process_available_batches(topic, f"{output}/_checkpoint", score_batch)
    return predictions_table
