"""Model monitoring queries: alerts, drift and accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from herdflow.operators import accuracy, drift, predictions
from herdflow.queries.defaults import DRIFT_BASELINE_END
from herdflow.queries.inputs import cow_days, compute_feature_rows
from herdflow.sources.tables import materialize, read_table


def prediction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an alert each time a cow's predicted label changes to at-risk, unwell or fertile."""
    return materialize(
        predictions.alerts(read_table(spark, data_dir, "prediction_log")), "alerts"
    )


def prediction_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's daily label distribution with its first-week baseline."""
    return drift.label_shares(read_table(spark, data_dir, "prediction_log"))


def feature_drift_daily(
    spark: SparkSession, data_dir: str, baseline_end: date = DRIFT_BASELINE_END
) -> DataFrame:
    """Compute each measure's daily population stability index (PSI) against the baseline."""
    return drift.population_stability(
        read_table(spark, data_dir, "readings"), baseline_end
    )


def health_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily confusion matrix of logged health predictions."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return accuracy.health_confusion(log_df, compute_feature_rows(spark, data_dir))


def milk_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for logged milk forecasts."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return accuracy.milk_errors(log_df, cow_days(spark, data_dir))


def fertility_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fertility confusion matrix, using predictions available at check time."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return accuracy.fertility_confusion(
        log_df, read_table(spark, data_dir, "fertility_checks")
    )
