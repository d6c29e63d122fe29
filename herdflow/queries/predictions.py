"""Queries that train the three models, run inference and store the predictions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from herdflow.functions.times import day_of, time_literal
from herdflow.ml import cycles
from herdflow.ml.evaluation import backtest_milk, holdout_scores
from herdflow.ml.models import FERTILITY, HEALTH, MILK, History
from herdflow.ml.retraining import retrain_degraded
from herdflow.ml.tuning import DEPTHS, tune_depths
from herdflow.operators import examples
from herdflow.plans import predictions
from herdflow.plans.features import build_features
from herdflow.plans.flow import run_daily_flow
from herdflow.queries.defaults import (
    CUTOFF_DAY,
    CYCLE_BACKTEST_DAY,
    FLOW_DAY,
    MODEL_RUN_DAY,
    SECOND_PREDICTION_LOAD,
)
from herdflow.queries.inputs import cow_days, compute_feature_rows, stream_sensor_topic
from herdflow.schemas import FLAGS
from herdflow.sources.storage import new_work_folder
from herdflow.sources.tables import materialize, read_table
from herdflow.streaming.health import score_topic


def _materialize_cow_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(compute_feature_rows(spark, data_dir).drop(*FLAGS), "cow-hours")


def _materialize_cow_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(cow_days(spark, data_dir), "cow-days")


def _read_fertility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fertility_checks")


def next_day_milk_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the milk model's training set."""
    return examples.milk_pairs(cow_days(spark, data_dir))


def fertility_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fertility model's training set."""
    return examples.fertility_pairs(
        _materialize_cow_days(spark, data_dir), _read_fertility_checks(spark, data_dir)
    )


def predict_health_status(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return the predicted and actual health status for each cow-hour on or after the cutoff."""
    history = History(cow_hours=_materialize_cow_hours(spark, data_dir))
    work_dir = new_work_folder(spark, "health")
    return predictions.predict_from_cutoff(HEALTH, history, work_dir, cutoff).select(
        "cow_id",
        "feature_hour",
        col("health_status").alias("actual_label"),
        "predicted_label",
        "prediction_time",
    )


def forecast_milk_yield(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return the forecast and actual next-day yield for each cow-day on or after the cutoff."""
    history = History(cow_days=_materialize_cow_days(spark, data_dir))
    work_dir = new_work_folder(spark, "milk")
    forecasts_df = predictions.predict_from_cutoff(MILK, history, work_dir, cutoff)
    return examples.with_next_day_yield(forecasts_df).select(
        "cow_id",
        "day",
        date_add("day", 1).alias("forecast_day"),
        col("predicted_value").alias("predicted_milk_yield"),
        col("next_day_milk_yield").alias("actual_milk_yield"),
        "prediction_time",
    )


def predict_fertility(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Predict the fertility label for each cow-day on or after the cutoff."""
    history = History(
        cow_days=_materialize_cow_days(spark, data_dir),
        checks=_read_fertility_checks(spark, data_dir),
    )
    work_dir = new_work_folder(spark, "fertility")
    predictions_df = predictions.predict_from_cutoff(
        FERTILITY, history, work_dir, cutoff
    )
    return predictions_df.select("cow_id", "day", "predicted_label", "prediction_time")


def daily_model_run(
    spark: SparkSession, data_dir: str, day: date = MODEL_RUN_DAY
) -> DataFrame:
    """Return the three prediction tables after a run with retraining and a rerun without it."""
    work_dir = new_work_folder(spark, "daily-run")
    features = build_features(
        read_table(spark, data_dir, "readings"), f"{work_dir}/features"
    )
    checks_df = _read_fertility_checks(spark, data_dir)
    predictions.run_daily(features, checks_df, work_dir, day, retrain=True)
    predictions.run_daily(features, checks_df, work_dir, day, retrain=False)
    return predictions.read_stored_predictions(spark, work_dir)


def daily_flow_end_to_end(
    spark: SparkSession, data_dir: str, day: date = FLOW_DAY
) -> DataFrame:
    """Run the pipeline from the topic to the prediction tables and return row counts per stage."""
    return run_daily_flow(
        stream_sensor_topic(spark, data_dir),
        read_table(spark, data_dir, "readings"),
        _read_fertility_checks(spark, data_dir),
        new_work_folder(spark, "flow"),
        day,
    )


def stream_health_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sensor topic's cow-hours with a health model trained on the stored readings."""
    work_dir = new_work_folder(spark, "scoring")
    predictions.train_and_save_model(
        HEALTH, History(cow_hours=_materialize_cow_hours(spark, data_dir)), work_dir
    )
    model_store = predictions.open_model_store(spark, work_dir)
    return score_topic(
        stream_sensor_topic(spark, data_dir), model_store, f"{work_dir}/live"
    ).read()


def upsert_predictions(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_PREDICTION_LOAD
) -> DataFrame:
    """Upsert the log in two loads and return the latest prediction per model, cow and hour."""
    log_df = read_table(spark, data_dir, "prediction_log")
    tables = predictions.open_current_prediction_tables(
        spark, new_work_folder(spark, "predictions")
    )
    is_recent = col("prediction_time") >= time_literal(second_load_from)
    predictions.upsert_prediction_load(tables, "backlog", log_df.filter(~is_recent))
    predictions.upsert_prediction_load(tables, "recent", log_df.filter(is_recent))
    return tables.read()


def export_predictions_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current health and fertility predictions as NDJSON, and read them back."""
    output_dir = new_work_folder(spark, "export")
    predictions.export_labels(read_table(spark, data_dir, "prediction_log"), output_dir)
    return predictions.read_exported_labels(spark, output_dir)


def export_milk_forecasts_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current next-day milk forecasts as NDJSON, and read them back."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return predictions.export_milk_forecasts(log_df, new_work_folder(spark, "export"))


def model_holdout_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return each model's holdout error, constant baseline error and most important feature.

    The holdout period starts at ``cutoff``.
    """
    history = History.of_features(
        _materialize_cow_hours(spark, data_dir), _read_fertility_checks(spark, data_dir)
    )
    return holdout_scores(history, cutoff)


def milk_retrain_backtest(
    spark: SparkSession, data_dir: str, start: date = CUTOFF_DAY
) -> DataFrame:
    """Compare daily milk model error with and without daily retraining to a constant baseline."""
    examples_df = MILK.examples(History(cow_days=cow_days(spark, data_dir)))
    return backtest_milk(materialize(examples_df, "milk-examples"), start)


def tune_model_settings(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF_DAY,
    depths: Sequence[int] = DEPTHS,
) -> DataFrame:
    """Return the error on held-out cows per model and tree depth, saving the best of each model."""
    model_store = predictions.open_model_store(spark, new_work_folder(spark, "tuning"))
    history = History.of_features(
        _materialize_cow_hours(spark, data_dir), _read_fertility_checks(spark, data_dir)
    )
    return tune_depths(history, model_store, cutoff, depths)


def fertility_cycle_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate each cow's cycle length, last heat and next fertile window.

    ``as_of`` defaults to the latest day with data for the herd.
    """
    return cycles.forecast(
        read_table(spark, data_dir, "readings"),
        _read_fertility_checks(spark, data_dir),
        as_of,
    )


def fertility_cycle_backtest(
    spark: SparkSession, data_dir: str, as_of: date = CYCLE_BACKTEST_DAY
) -> DataFrame:
    """Forecast cycles from archived and current data up to ``as_of``; evaluate on later checks."""
    readings_df, checks_df = (
        read_table(spark, data_dir, table).union(
            read_table(spark, data_dir, f"{table}_archive")
        )
        for table in ("readings", "fertility_checks")
    )
    as_of_readings_df = readings_df.filter(day_of("loaded_at") <= lit(as_of))
    return cycles.score_forecasts(
        cycles.forecast(as_of_readings_df, checks_df, as_of), checks_df, as_of
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain models whose performance has degraded.

    Return each model's baseline and recent error, and whether a candidate was trained and promoted.
    """
    model_store = predictions.open_model_store(
        spark, new_work_folder(spark, "retraining")
    )
    history = History.of_features(
        _materialize_cow_hours(spark, data_dir), _read_fertility_checks(spark, data_dir)
    )
    return retrain_degraded(
        history, read_table(spark, data_dir, "prediction_log"), model_store
    )
