"""Out-of-time model evaluation: holdout scores and backtests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, mode, sqrt

from herdflow.ml.models import MILK, TASKS, History, Task, predict, train
from herdflow.operators.layout import cached, run_concurrently
from herdflow.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from herdflow.sources.tables import create_local_df

_HOLDOUT_SCHEMA = build_schema(
    model_name=STRING,
    metric=STRING,
    train_examples=BIGINT,
    test_examples=BIGINT,
    baseline_error=DOUBLE,
    model_error=DOUBLE,
    strongest_input=STRING,
    strongest_input_share=DOUBLE,
)
_BACKTEST_SCHEMA = build_schema(
    target_day=DATE,
    train_pairs=BIGINT,
    test_pairs=BIGINT,
    baseline_rmse=DOUBLE,
    retrained_rmse=DOUBLE,
    frozen_rmse=DOUBLE,
)


def metric_name(task: Task) -> str:
    """Return the name of the metric that ``error`` computes for a task."""
    return "error_rate" if task.labels else "rmse"


def error(task: Task, prediction: Column) -> Column:
    """Return the error rate (classification) or RMSE (regression), ignoring null predictions."""
    if task.labels:
        return avg((prediction != F.col("actual")).cast("double"))
    return sqrt(avg((prediction - F.col("actual")) ** 2))


def holdout_scores(history: History, cutoff: date) -> DataFrame:
    """Train each model on data before ``cutoff`` and report its holdout error and top feature.

    The baseline always predicts the most frequent label or the mean target of the training set.
    """
    spark = history.cow_hours.sparkSession
    is_train = F.col("known_on") < lit(cutoff)

    def evaluate_task(task: Task) -> tuple:
        baseline_expr = (
            mode("actual", deterministic=True) if task.labels else avg("actual")
        )
        with cached(task.examples(history)) as examples:
            model = train(task, examples, cutoff)
            train_count, baseline = (
                examples.filter(is_train).agg(count("*"), baseline_expr).first()
            )
            error_exprs = (
                error(task, col) for col in (lit(baseline), F.col(task.answer))
            )
            predictions = predict(task, model, examples.filter(~is_train))
            test_metrics = predictions.agg(count("*"), *error_exprs).first()
        importance, top_feature = max(
            zip(model.featureImportances.toArray().tolist(), task.inputs)
        )
        return (
            task.name,
            metric_name(task),
            train_count,
            *test_metrics,
            top_feature,
            importance,
        )

    return create_local_df(
        spark, run_concurrently(spark, evaluate_task, TASKS), _HOLDOUT_SCHEMA
    )


def backtest_milk(examples: DataFrame, start: date) -> DataFrame:
    """Run a daily walk-forward backtest of the milk model from ``start``.

    Reports the RMSE of the historical mean, a model retrained daily and the frozen first model.
    No model is trained on its test day. ``examples`` is read once per model, so it should be
    materialized.
    """
    spark = examples.sparkSession
    agg_exprs = (count("*").alias("pairs"), F.sum("actual").alias("sum"))
    daily_totals = sorted(examples.groupBy("known_on").agg(*agg_exprs).collect())
    test_days = [day for day in daily_totals if day.known_on >= start]
    if len(test_days) in (0, len(daily_totals)):
        return create_local_df(spark, [], _BACKTEST_SCHEMA)
    models = run_concurrently(
        spark, lambda day: train(MILK, examples, day.known_on), test_days
    )

    def evaluate_day(index: int) -> tuple:
        test_day = test_days[index]
        train_days = [day for day in daily_totals if day.known_on < test_day.known_on]
        train_count = sum(day.pairs for day in train_days)
        train_mean = sum(day.sum for day in train_days) / train_count
        test_examples = examples.filter(F.col("known_on") == lit(test_day.known_on))
        frozen_preds = predict(MILK, models[0], test_examples).select(
            *MILK.inputs, "actual", F.col(MILK.answer).alias("frozen")
        )
        pred_cols = (lit(train_mean), F.col(MILK.answer), F.col("frozen"))
        errors = predict(MILK, models[index], frozen_preds).agg(
            *(error(MILK, col) for col in pred_cols)
        )
        return test_day.known_on, train_count, test_day.pairs, *errors.first()

    return create_local_df(
        spark,
        run_concurrently(spark, evaluate_day, range(len(test_days))),
        _BACKTEST_SCHEMA,
    )
