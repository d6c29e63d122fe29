"""Jobs that train models, predict, and store or export predictions."""

from datetime import date

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from herdflow.functions.times import time_literal, utc_now
from herdflow.ml.models import MILK, TASKS, History, ModelStore, Task, predict, train
from herdflow.operators import predictions
from herdflow.operators.layout import cached, run_concurrently
from herdflow.schemas import (
    DOUBLE,
    LOGGED_PREDICTION_SCHEMA,
    PREDICTION_SCHEMA,
    STRING,
    build_schema,
)
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.ndjson import read_ndjson, write_ndjson
from herdflow.sources.tables import materialize, union_tables

_LABEL_EXPORT_SCHEMA = build_schema(
    cow_id=STRING, feature_hour=STRING, predicted_label=STRING, prediction_time=STRING
)
_MILK_EXPORT_SCHEMA = build_schema(
    cow_id=STRING, feature_hour=STRING, predicted_value=DOUBLE, prediction_time=STRING
)


def open_model_store(spark: SparkSession, root: str) -> ModelStore:
    """Open the model store at ``<root>/models``."""
    return ModelStore(spark, f"{root}/models")


def open_prediction_table(
    spark: SparkSession, root: str, task: Task
) -> DayPartitionedTable:
    """Open a task's prediction table under ``root``, with one row per cow and feature hour."""
    return DayPartitionedTable(
        spark, f"{root}/{task.table}", PREDICTION_SCHEMA, col("feature_hour")
    )


def read_stored_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Union the three prediction tables, tagging each row with its ``target_table``."""
    tables = {
        task.table: open_prediction_table(spark, root, task).read() for task in TASKS
    }
    return union_tables("target_table", tables)


def train_and_save_model(
    task: Task, history: History, root: str, cutoff: date | None = None
) -> Model:
    """Train a task's model on data available before the cutoff and save it as the current model."""
    examples = task.examples(history)
    model = train(task, examples, cutoff)
    open_model_store(examples.sparkSession, root).save(
        task, model, cutoff=cutoff and cutoff.isoformat()
    )
    return model


def predict_from_cutoff(
    task: Task, history: History, root: str, cutoff: date
) -> DataFrame:
    """Train on the days before the cutoff and store predictions for all days on or after it.

    Returns the scored rows. A rerun overwrites the predictions for the same days.
    """
    model = train_and_save_model(task, history, root, cutoff)
    inputs = task.cases(history).filter(col("feature_hour") >= time_literal(cutoff))
    scored = materialize(predict(task, model, inputs, utc_now()), "predicted")
    open_prediction_table(inputs.sparkSession, root, task).replace_days(scored)
    return scored


def run_daily(
    features: DayPartitionedTable,
    checks: DataFrame,
    root: str,
    day: date,
    retrain: bool,
) -> None:
    """Overwrite one day's partition in every prediction table, leaving other days unchanged.

    With ``retrain``, the models are first trained on data available before that day. Otherwise the
    saved models are used, and a missing model fails the run before anything is written.
    """
    spark, now = features.spark, utc_now()
    if retrain:
        history = History.of_features(features.read(), checks)
        with cached(history.cow_days):
            models = run_concurrently(
                spark, lambda t: train_and_save_model(t, history, root, day), TASKS
            )
    else:
        models = run_concurrently(spark, open_model_store(spark, root).load, TASKS)
    scoring_data = History.of_features(features.read([day]))

    def store_predictions(task_and_model: tuple[Task, Model]) -> None:
        task, model = task_and_model
        scored = predict(task, model, task.cases(scoring_data), now)
        open_prediction_table(spark, root, task).replace_days(scored, [day])

    run_concurrently(spark, store_predictions, zip(TASKS, models))


def open_current_prediction_tables(
    spark: SparkSession, root: str
) -> DayPartitionedTable:
    """Open the per-model tables at ``<root>/model=<name>``, also readable as a single table."""
    by_model = {"model": col("model_name")}
    return DayPartitionedTable(
        spark, root, LOGGED_PREDICTION_SCHEMA, col("feature_hour"), split_by=by_model
    )


def upsert_prediction_load(
    tables: DayPartitionedTable, load_id: str, prediction_log: DataFrame
) -> None:
    """Upsert a named load of logged predictions. Loads may arrive out of order or be replayed."""
    tables.upsert(load_id, predictions.current(prediction_log), predictions.current)


def export_labels(prediction_log: DataFrame, output: str) -> None:
    """Write each classifier's current predictions as NDJSON to ``<output>/<model>``."""

    def export_model_labels(model_name: str) -> None:
        records = predictions.to_export_records(
            predictions.get_latest_labels(prediction_log, model_name)
        )
        write_ndjson(records, f"{output}/{model_name}")

    run_concurrently(
        prediction_log.sparkSession, export_model_labels, predictions.CLASSIFIERS
    )


def export_milk_forecasts(prediction_log: DataFrame, output: str) -> DataFrame:
    """Write the current milk forecasts as NDJSON to ``<output>/milk_yield``, and read them back."""
    forecasts = predictions.current(
        prediction_log.filter(col("model_name") == MILK.name)
    )
    records = predictions.to_export_records(
        forecasts.dropna(subset=MILK.answer), MILK.answer
    )
    write_ndjson(records, f"{output}/{MILK.name}")
    return read_ndjson(
        prediction_log.sparkSession, f"{output}/{MILK.name}", _MILK_EXPORT_SCHEMA
    )


def read_exported_labels(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported labels, tagging each record with the ``model_name`` of its folder."""
    labels_by_model = {
        model_name: read_ndjson(spark, f"{output}/{model_name}", _LABEL_EXPORT_SCHEMA)
        for model_name in predictions.CLASSIFIERS
    }
    return union_tables("model_name", labels_by_model)
