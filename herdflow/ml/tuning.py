"""Tree depth tuning using k-fold cross-validation grouped by cow."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, when

from herdflow.errors import NotEnoughDataError
from herdflow.ml.forests import FORESTS, prune_to_depth
from herdflow.ml.models import (
    TASKS,
    History,
    ModelStore,
    Task,
    max_concurrent_fits,
    predict,
    train,
)
from herdflow.operators.layout import run_concurrently
from herdflow.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, build_schema
from herdflow.sources.tables import materialize, create_local_df

DEPTHS = (2, 5, 8)
FOLDS = 3

_TRIALS = build_schema(
    model_name=STRING,
    max_depth=INT,
    examples=BIGINT,
    baseline_error=DOUBLE,
    cv_error=DOUBLE,
    chosen=BOOLEAN,
)


def _with_depth(task: Task, depth: int) -> Task:
    return replace(task, estimator=lambda: task.estimator().setMaxDepth(depth))


def _total_loss(task: Task, examples: DataFrame, prediction: Column) -> float:
    """Return the misclassification count, or the sum of squared errors for regression."""
    actual = col("actual")
    loss = (
        count_if(prediction != actual)
        if task.labels
        else F.sum((prediction - actual) ** 2)
    )
    return examples.agg(loss).first()[0]


def _baseline_predictions(task: Task, examples: DataFrame) -> dict[int, str | float]:
    """For each non-empty fold, return the most frequent label or mean target of the other folds."""
    label = col("actual") if task.labels else lit("")
    sum_expr = lit(0) if task.labels else F.sum("actual")
    groups = examples.groupBy("fold", label).agg(F.count("*"), sum_expr).collect()
    folds = sorted({fold for fold, *_ in groups})
    if len(folds) < 2:
        raise NotEnoughDataError(
            f"tuning the {task.name} model needs cows in at least two folds"
        )
    baselines = {}
    for fold in folds:
        counts, target_sum = Counter(), 0
        for _, name, count, group_sum in (
            group for group in groups if group.fold != fold
        ):
            counts[name] += count
            target_sum += group_sum
        majority_label = max(sorted(counts), key=counts.get)
        baselines[fold] = majority_label if task.labels else target_sum / counts.total()
    return baselines


def _held_out_losses(
    task: Task,
    examples: DataFrame,
    example_count: int,
    folds: Sequence[int],
    depths: Sequence[int],
) -> Counter:
    """Return the total out-of-fold loss for each depth.

    Forests are fitted once per fold and pruned to each depth. Boosted trees need a separate fit per
    depth, because each tree is fitted to the residuals of the previous ones.
    """
    spark = examples.sparkSession
    depths_desc = sorted(depths, reverse=True)
    depth_groups = (
        [depths_desc] if task.model_class in FORESTS else [[d] for d in depths_desc]
    )

    def evaluate_fold(trial: tuple[list[int], int]) -> dict[int, float]:
        trial_depths = trial[0]
        is_held_out = col("fold") == trial[1]
        unpruned_model = train(
            _with_depth(task, max(trial_depths)), examples.filter(~is_held_out)
        )

        def compute_loss(depth: int) -> float:
            model = prune_to_depth(spark, unpruned_model, depth)
            scored = predict(task, model, examples.filter(is_held_out))
            return _total_loss(task, scored, col(task.answer))

        return {depth: compute_loss(depth) for depth in trial_depths}

    parallelism = max_concurrent_fits(
        spark, example_count - example_count // len(folds)
    )
    total_losses = Counter()
    for losses in run_concurrently(
        spark, evaluate_fold, product(depth_groups, folds), parallelism
    ):
        total_losses.update(losses)
    return total_losses


def _tune(
    task: Task, history: History, store: ModelStore, cutoff: date, depths: Sequence[int]
) -> list[tuple]:
    training_data = task.examples(history).filter(col("known_on") < lit(cutoff))
    fold_col = pmod("cow_id", lit(FOLDS)).alias("fold")
    examples = materialize(
        training_data.select("example_id", "actual", *task.inputs, fold_col), "folds"
    )
    baselines = _baseline_predictions(task, examples)
    example_count = examples.count()

    def compute_pooled_error(loss: float) -> float:
        return loss / example_count if task.labels else (loss / example_count) ** 0.5

    losses = _held_out_losses(task, examples, example_count, list(baselines), depths)
    cv_errors = {depth: compute_pooled_error(losses[depth]) for depth in depths}
    best_depth = min(depths, key=lambda depth: (cv_errors[depth], depth))
    model = train(_with_depth(task, best_depth), examples)
    store.save(
        task,
        model,
        cutoff=cutoff.isoformat(),
        max_depth=best_depth,
        cv_error=cv_errors[best_depth],
    )

    baseline_col = coalesce(
        *(when(col("fold") == f, value) for f, value in baselines.items())
    )
    baseline_error = compute_pooled_error(_total_loss(task, examples, baseline_col))
    return [
        (
            task.name,
            depth,
            example_count,
            baseline_error,
            cv_errors[depth],
            depth == best_depth,
        )
        for depth in depths
    ]


def tune_depths(
    history: History, store: ModelStore, cutoff: date, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Cross-validate each model at every depth, then refit it with the best depth and save it.

    Only examples known before the cutoff are used. Folds are grouped by cow, because a cow's days
    are correlated and the leakage would favour deep trees. Errors are pooled over all examples, and
    ties go to the smaller depth.
    """
    spark, depths = history.cow_hours.sparkSession, sorted(set(depths))
    results = run_concurrently(
        spark, lambda task: _tune(task, history, store, cutoff, depths), TASKS
    )
    return create_local_df(spark, (row for rows in results for row in rows), _TRIALS)
