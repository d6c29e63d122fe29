"""Prediction log operations: deduplication, alerting and export formatting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct

from herdflow.functions.numbers import finite_or_null
from herdflow.functions.times import epoch_micros, format_iso_time
from herdflow.operators.running import compute_bucket_boundaries, with_preceding_max
from herdflow.schemas import AT_RISK, FERTILE, LOGGED_PREDICTION_SCHEMA, UNWELL
from herdflow.sources.tables import materialize

CLASSIFIERS = ("health", "fertility")
ALERT_LABELS = (AT_RISK, UNWELL, FERTILE)


def current(log: DataFrame) -> DataFrame:
    """Return the latest prediction per model, cow and feature hour, ignoring failed runs.

    Ties are broken by the greatest label, then value, so the result doesn't depend on row order
    or batching.
    """
    keys = ("cow_id", "feature_hour", "model_name")
    return (
        log.withColumn("predicted_value", finite_or_null(col("predicted_value")))
        .dropna(how="all", subset=["predicted_label", "predicted_value"])
        .groupBy(*keys)
        .agg(
            F.max(
                struct("prediction_time", "predicted_label", "predicted_value")
            ).alias("best")
        )
        .select(*keys, "best.*")
        .select(*LOGGED_PREDICTION_SCHEMA.names)
    )


def get_latest_labels(log: DataFrame, *models: str) -> DataFrame:
    """Return the latest predictions that have a label, for the given models (default: all)."""
    filtered_log = log.filter(col("model_name").isin(*models)) if models else log
    return current(filtered_log).filter(col("predicted_label").isNotNull())


def alerts(log: DataFrame) -> DataFrame:
    """Return the predictions where a cow's label changes to one of ``ALERT_LABELS``."""
    keys = ("model_name", "cow_id")
    label = col("predicted_label")
    sort_key = epoch_micros(col("feature_hour"))
    labels = materialize(get_latest_labels(log, *CLASSIFIERS), "labels")
    prediction = struct("feature_hour", label)
    return (
        with_preceding_max(
            labels,
            "previous",
            prediction,
            keys,
            sort_key,
            compute_bucket_boundaries(labels, sort_key),
        )
        .withColumn("previous_label", col("previous.predicted_label"))
        .filter(label.isin(*ALERT_LABELS) & ~label.eqNullSafe(col("previous_label")))
        .select(*keys, "feature_hour", label, "previous_label", "prediction_time")
    )


def to_export_records(
    predictions: DataFrame, prediction_col: str = "predicted_label"
) -> DataFrame:
    """Format predictions for export: string cow ID, ISO 8601 times and one prediction column."""
    return predictions.select(
        concat(lit("cow_"), col("cow_id").cast("string")).alias("cow_id"),
        format_iso_time(col("feature_hour")).alias("feature_hour"),
        prediction_col,
        format_iso_time(col("prediction_time")).alias("prediction_time"),
    )
