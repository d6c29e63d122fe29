"""Retraining triggered by model degradation, with a champion/challenger check before promotion."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from herdflow.functions.numbers import TOLERANCE
from herdflow.ml.evaluation import error, metric_name
from herdflow.ml.models import TASKS, History, ModelStore, Task, predict, train
from herdflow.operators import predictions
from herdflow.operators.layout import cached, run_concurrently
from herdflow.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from herdflow.sources.tables import create_local_df


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for detecting model degradation.

    A model is degraded when its error over the last ``recent_days`` exceeds its error over the
    first ``baseline_days`` by more than the relative ``tolerance``. Both periods need at least
    ``min_examples`` predictions with ground truth.
    """

    baseline_days: int = 7
    recent_days: int = 5
    tolerance: float = 0.1
    min_examples: int = 20


class RetrainingDecision(NamedTuple):
    """The evaluation metrics and retraining outcome for one model.

    ``action`` is 'too_little_evidence', 'kept' (not degraded), 'promoted' (retrained, and better on
    the recent days) or 'challenger_rejected' (retrained, and no better).
    """

    model_name: str
    metric: str
    action: str
    recent_from: date | None = None
    recent_examples: int = 0
    baseline_error: float | None = None
    recent_error: float | None = None
    challenger_error: float | None = None


_DECISIONS_SCHEMA = build_schema(
    model_name=STRING,
    metric=STRING,
    action=STRING,
    recent_from=DATE,
    recent_examples=BIGINT,
    baseline_error=DOUBLE,
    recent_error=DOUBLE,
    challenger_error=DOUBLE,
)


def _evaluate_model(task: Task, model: Model, examples: DataFrame) -> float:
    return predict(task, model, examples).agg(error(task, col(task.answer))).first()[0]


def _detect_degradation(
    task: Task, scored: DataFrame, policy: DriftPolicy
) -> RetrainingDecision:
    """Compare the recent error of the logged predictions with their baseline error."""
    decision = RetrainingDecision(task.name, metric_name(task), "too_little_evidence")
    first_day, last_day = scored.agg(F.min("known_on"), F.max("known_on")).first()
    if first_day is None:
        return decision
    baseline_end = first_day + timedelta(policy.baseline_days)
    recent_from = max(baseline_end, last_day - timedelta(policy.recent_days - 1))
    is_baseline = col("known_on") < lit(baseline_end)
    is_recent = col("known_on") >= lit(recent_from)
    error_exprs = (
        error(task, when(in_period, col(task.answer)))
        for in_period in (is_baseline, is_recent)
    )
    baseline_count, recent_count, baseline_error, recent_error = scored.agg(
        count_if(is_baseline), count_if(is_recent), *error_exprs
    ).first()
    return decision._replace(
        action=(
            "kept"
            if min(baseline_count, recent_count) >= policy.min_examples
            else decision.action
        ),
        recent_from=recent_from,
        recent_examples=recent_count,
        baseline_error=baseline_error,
        recent_error=recent_error,
    )


def _retrain_if_degraded(
    task: Task, history: History, log: DataFrame, store: ModelStore, policy: DriftPolicy
) -> RetrainingDecision:
    latest_predictions = predictions.current(log.filter(col("model_name") == task.name))
    latest_predictions = latest_predictions.dropna(subset=[task.answer])
    with (
        cached(task.examples(history)) as examples,
        cached(examples.join(latest_predictions, ["cow_id", "feature_hour"])) as scored,
    ):
        decision = _detect_degradation(task, scored, policy)
        if decision.action != "kept":
            return decision
        if decision.recent_error <= decision.baseline_error * (1 + policy.tolerance):
            return decision
        # Hold out the recent days and evaluate the challenger on the same examples as the champion.
        challenger = train(task, examples, decision.recent_from)
        recent = scored.filter(col("known_on") >= lit(decision.recent_from))
        holdout = recent.select(*task.inputs, "actual")
        challenger_error, champion_error = (
            _evaluate_model(task, challenger, holdout),
            decision.recent_error,
        )
        if store.has(task):
            champion_error = min(
                champion_error, _evaluate_model(task, store.load(task), holdout)
            )
    if challenger_error >= champion_error - TOLERANCE:
        return decision._replace(
            action="challenger_rejected", challenger_error=challenger_error
        )
    store.save(
        task,
        challenger,
        cutoff=decision.recent_from.isoformat(),
        trial_error=challenger_error,
    )
    return decision._replace(action="promoted", challenger_error=challenger_error)


def retrain_degraded(
    history: History,
    log: DataFrame,
    store: ModelStore,
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Retrain degraded models and save those that improve. Return one decision per model."""
    spark = log.sparkSession
    decisions = run_concurrently(
        spark, lambda t: _retrain_if_degraded(t, history, log, store, policy), TASKS
    )
    return create_local_df(spark, decisions, _DECISIONS_SCHEMA)
