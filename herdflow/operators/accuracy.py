"""Accuracy metrics comparing logged predictions with later measurements and checks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    when,
)

from herdflow.functions.numbers import snap_to_zero
from herdflow.functions.times import day_of, epoch_micros
from herdflow.operators import predictions
from herdflow.operators.examples import filter_valid_checks
from herdflow.operators.running import compute_bucket_boundaries, with_preceding_max
from herdflow.schemas import FERTILE, FERTILITY_LABELS, NOT_FERTILE
from herdflow.sources.tables import materialize

PREDICTION_TTL = timedelta(hours=48)


def health_confusion(log: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the daily confusion matrix of the latest health predictions."""
    actual_label_total = F.sum("predictions").over(
        Window.partitionBy("day", "actual_label")
    )
    return (
        predictions.get_latest_labels(log, "health")
        .join(features, ["cow_id", "feature_hour"], "left")
        .groupBy(
            day_of("feature_hour").alias("day"),
            coalesce("health_status", lit("unknown")).alias("actual_label"),
            "predicted_label",
        )
        .agg(F.count("*").alias("predictions"))
        .withColumn("share_of_actual", col("predictions") / actual_label_total)
    )


def milk_errors(log: DataFrame, cow_days: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and RMSE against measured yields per forecast day."""
    forecasts = (
        predictions.current(log.filter(col("model_name") == "milk_yield"))
        .filter(col("predicted_value").isNotNull())
        .withColumn("day", date_add(day_of("feature_hour"), 1))
    )
    error = col("predicted_value") - col("daily_avg_milk_yield")
    return (
        forecasts.join(cow_days, ["cow_id", "day"], "left")
        .groupBy(col("day").alias("forecast_day"))
        .agg(
            F.count("*").alias("forecasts"),
            F.count(error).alias("matched"),
            snap_to_zero(avg(error)).alias("mean_error"),
            snap_to_zero(avg(F.abs(error))).alias("mean_absolute_error"),
            snap_to_zero(sqrt(avg(error * error))).alias("rmse"),
        )
    )


def _predictions_as_of_checks(
    log: DataFrame, checks: DataFrame, ttl: timedelta
) -> DataFrame:
    """Return check counts by result and the latest unexpired prediction per cow and check time.

    Time is split into blocks of length ``ttl``, so a check's lookback window covers a prefix of its
    own block and a suffix of the previous one. The latest prediction (by feature hour, then
    prediction time) is a running maximum, forward over the prefix and backward over the suffix.
    This avoids a range join, so the cost per cow scales with the sum of its checks and predictions
    rather than their product.
    """
    ttl_micros = ttl // timedelta(microseconds=1)
    prediction_events = log.filter(
        (col("model_name") == "fertility")
        & col("predicted_label").isin(*FERTILITY_LABELS)
    ).select(
        "cow_id",
        epoch_micros(col("prediction_time")).alias("moment"),
        struct("feature_hour", "prediction_time", "predicted_label").alias("answer"),
    )
    check_events = filter_valid_checks(checks).select(
        "cow_id", epoch_micros(col("checked_at")).alias("moment"), "checked_at", "label"
    )
    direction = col("direction")
    event_time = col("moment")
    position = col("position")
    is_backward_check = (direction < 0) & col("checked_at").isNotNull()
    events = (
        prediction_events.unionByName(check_events, allowMissingColumns=True)
        .withColumn("direction", explode(lit([1, -1])))
        .withColumn(
            "moment",
            when(is_backward_check, event_time - ttl_micros).otherwise(event_time),
        )
        .withColumns(
            {
                "block": event_time - pmod(event_time, ttl_micros),
                "position": event_time * direction,
            }
        )
    )
    partition_keys = ("cow_id", "direction", "block")
    timeline = events.groupBy(*partition_keys, position).agg(
        F.max("answer").alias("answer"),
        F.max("checked_at").alias("checked_at"),
        *(count_if(col("label") == label).alias(label) for label in FERTILITY_LABELS),
    )
    timeline = materialize(timeline, "timeline")
    boundaries = compute_bucket_boundaries(timeline, position)
    return (
        with_preceding_max(
            timeline, "earlier", col("answer"), partition_keys, position, boundaries
        )
        .filter(col("checked_at").isNotNull())
        .groupBy("cow_id", "checked_at")
        .agg(
            F.max(greatest("answer", "earlier")).predicted_label.alias(
                "predicted_label"
            ),
            *(F.max(label).alias(label) for label in FERTILITY_LABELS),
        )
    )


def fertility_confusion(
    log: DataFrame, checks: DataFrame, ttl: timedelta = PREDICTION_TTL
) -> DataFrame:
    """Compute the daily fertility confusion matrix, using the prediction as of each check."""
    fertile = col(FERTILE)
    not_fertile = col(NOT_FERTILE)

    def sum_where_predicted(label: str | None, count: Column) -> Column:
        return F.sum(when(col("predicted_label").eqNullSafe(label), count).otherwise(0))

    return (
        _predictions_as_of_checks(log, checks, ttl)
        .groupBy(day_of("checked_at").alias("day"))
        .agg(
            F.sum(fertile + not_fertile).alias("checks"),
            sum_where_predicted(None, fertile + not_fertile).alias("unmatched"),
            sum_where_predicted(FERTILE, fertile).alias("true_positives"),
            sum_where_predicted(FERTILE, not_fertile).alias("false_positives"),
            sum_where_predicted(NOT_FERTILE, fertile).alias("false_negatives"),
            sum_where_predicted(NOT_FERTILE, not_fertile).alias("true_negatives"),
        )
    )
