"""Tuning fits one forest per fold and matches the results of fitting each depth separately."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark import SparkContext

from herdflow.ml import tuning
from herdflow.ml.forests import prune_to_depth
from herdflow.ml.models import HEALTH, MILK, max_concurrent_fits, predict, train
from herdflow.queries.predictions import tune_model_settings
from tests.helpers import add_part_file, assert_same_rows, hour, make_reading


@pytest.mark.parametrize("task", [HEALTH, MILK], ids=lambda task: task.name)
def test_pruned_forest_matches_forest_trained_to_same_depth(spark, task):
    feature_exprs = (f"double(hash(id, '{name}') % 50) {name}" for name in task.inputs)
    label_expr = f"{task.inputs[0]} + {task.inputs[1]} + hash(id) % 60"
    if task.labels:
        label_expr = (
            f"array{task.labels}[int({label_expr} > 0) + int({label_expr} > 40)]"
        )
    features_df = spark.range(3000).selectExpr("id", "id example_id", *feature_exprs)
    examples = features_df.selectExpr("*", f"{label_expr} actual")

    def train_forest(depth: int):
        return train(
            replace(task, estimator=lambda: task.estimator().setMaxDepth(depth)),
            examples,
        )

    full_forest = train_forest(8)
    for depth in (2, 5):
        pruned = prune_to_depth(spark, full_forest, depth)
        expected = train_forest(depth)
        assert (pruned.getMaxDepth(), full_forest.getMaxDepth()) == (depth, 8)
        assert (
            pruned.toDebugString.splitlines()[1:]
            == expected.toDebugString.splitlines()[1:]
        )
        assert_same_rows(
            predict(task, pruned, examples), predict(task, expected, examples)
        )


def test_only_boosted_trees_are_fitted_for_every_depth(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    cow_days = [(c, d) for c in range(9) for d in range(4)]
    fit_calls = []
    readings = [
        make_reading(cow, 24 * day, heart_rate=rng.uniform(60, 99))
        for cow, day in cow_days
    ]
    checks = [
        {"check_id": 10 * cow + day, "cow_id": cow, "checked_at": hour(24 * day)}
        | {"fertility_status": rng.choice(["fertile", "not_fertile"])}
        for cow, day in cow_days
    ]
    add_part_file(tmp_path, "readings", readings)
    add_part_file(tmp_path, "fertility_checks", checks)

    def train_spy(task, examples):
        fit_calls.append(task.name)
        return train(task, examples)

    monkeypatch.setattr(tuning, "train", train_spy)
    assert tune_model_settings(spark, str(tmp_path), depths=(1, 2)).count() == 6
    assert Counter(fit_calls) == {
        "health": 3 + 1,
        "milk_yield": 3 + 1,
        "fertility": 2 * 3 + 1,
    }


def test_fits_that_saturate_the_cluster_run_sequentially(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    assert [
        max_concurrent_fits(spark, count) for count in (1, 10_000_000, 36_000_000)
    ] == [4, 2, 1]
