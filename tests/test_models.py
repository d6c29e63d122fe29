"""Tests for the three models on held-out days and for the model maintenance jobs."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark import SparkContext

from herdflow.errors import NotEnoughDataError
from herdflow.ml.models import HEALTH, MILK, TASKS, History, ModelStore, train
from herdflow.ml.retraining import retrain_degraded
from herdflow.operators import health
from herdflow.plans import predictions
from herdflow.queries import features_sql, predictions_sql
from herdflow.queries import predictions as queries
from herdflow.queries.defaults import (
    CUTOFF_DAY,
    CUTOFF_TIME,
    CYCLE_BACKTEST_DAY,
    MODEL_RUN_DAY,
)
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.tables import materialize
from tests.helpers import (
    add_part_file,
    assert_same_rows,
    make_input_df,
    hour,
    make_reading,
    collect_rows,
    run_sql,
    stopped_at,
    read_input_rows,
)

DAY = timedelta(days=1)


def rmse(predicted, actuals) -> float:
    return float(np.sqrt(np.mean(np.subtract(predicted, actuals) ** 2)))


def read_yields_before(data_dir, day) -> list[float]:
    examples = collect_rows(run_sql(data_dir, predictions_sql.NEXT_DAY_MILK_EXAMPLES))
    return [row["next_day_milk_yield"] for row in examples if row["day"] + DAY < day]


def test_health_model_beats_majority_class_baseline(spark, sample_dir):
    features = collect_rows(run_sql(sample_dir, features_sql.HEALTH_FEATURES))
    labels = {
        (row["cow_id"], row["feature_hour"]): row["health_status"] for row in features
    }
    holdout = [(*key, label) for key, label in labels.items() if key[1] >= CUTOFF_TIME]
    rows = queries.predict_health_status(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(holdout)
    assert len({row.prediction_time for row in rows}) == 1
    error_count = sum(row.predicted_label != row.actual_label for row in rows)
    assert error_count <= 0.6 * sum(row.actual_label != "healthy" for row in rows)


def test_milk_model_beats_mean_yield_baseline(spark, sample_dir):
    train_yields = read_yields_before(sample_dir, CUTOFF_DAY)
    daily_rows = collect_rows(run_sql(sample_dir, features_sql.DAILY_COW_ROLLUP))
    yields = {
        (row["cow_id"], row["day"]): row["daily_avg_milk_yield"] for row in daily_rows
    }
    rows = queries.forecast_milk_yield(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in yields if key[1] >= CUTOFF_DAY
    )
    for row in rows:
        assert row.forecast_day == row.day + DAY
        assert row.actual_milk_yield == pytest.approx(
            yields.get((row.cow_id, row.forecast_day))
        )
        assert min(train_yields) <= row.predicted_milk_yield <= max(train_yields)
    forecasts, actuals = zip(
        *(row[3:5] for row in rows if row.actual_milk_yield is not None)
    )
    assert rmse(forecasts, actuals) <= 0.8 * rmse(np.mean(train_yields), actuals)


def test_fertility_model_meets_balanced_accuracy_threshold(spark, sample_dir):
    rows = queries.predict_fertility(spark, sample_dir).collect()
    predicted = {(row.cow_id, row.day): row.predicted_label for row in rows}
    checks = collect_rows(run_sql(sample_dir, predictions_sql.FERTILITY_EXAMPLES))
    holdout = [check for check in checks if check["day"] >= CUTOFF_DAY]
    recalls = [
        np.mean(
            [
                predicted[c["cow_id"], c["day"]] == label
                for c in holdout
                if c["label"] == label
            ]
        )
        for label in ("fertile", "not_fertile")
    ]
    assert np.mean(recalls) >= 0.7


def test_data_after_cutoff_does_not_leak_into_model(spark, tmp_path, awkward_dir):
    def get_forecasts(data_dir):
        forecast_df = queries.forecast_milk_yield(spark, str(data_dir)).filter(
            "cow_id <> 77"
        )
        return forecast_df.drop("prediction_time")

    new_rows = [make_reading(77, 24 * day, milk_yield=500.0) for day in range(20, 27)]
    add_part_file(
        tmp_path, "readings", read_input_rows(awkward_dir, "readings")[::-1] + new_rows
    )
    assert_same_rows(get_forecasts(tmp_path), get_forecasts(awkward_dir))


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_health_status,
        queries.forecast_milk_yield,
        queries.predict_fertility,
    ],
)
def test_training_without_examples_raises(spark, tmp_path, query):
    add_part_file(tmp_path, "readings", [make_reading(at=24 * 25)])
    add_part_file(tmp_path, "fertility_checks", [])
    with pytest.raises(NotEnoughDataError, match="no examples to train"):
        query(spark, str(tmp_path))


def test_daily_run_scores_all_inputs_for_run_day(spark, awkward_dir):
    features = collect_rows(run_sql(awkward_dir, features_sql.HEALTH_FEATURES))
    cow_ids = [
        row["cow_id"] for row in features if row["feature_hour"].date() == MODEL_RUN_DAY
    ]
    rows = queries.daily_model_run(spark, awkward_dir).collect()
    outputs = (
        (r.target_table, r.predicted_label is None, r.predicted_value is None)
        for r in rows
    )
    assert Counter(outputs) == {
        ("cow_health_monitoring_table", False, True): len(cow_ids),
        ("milk_yield_predictions", True, False): len(set(cow_ids)),
        ("fertility_prediction", False, True): len(set(cow_ids)),
    }


def test_holdout_scores_compare_each_model_to_constant_baseline(spark, sample_dir):
    scores = {
        row[0]: row for row in queries.model_holdout_scores(spark, sample_dir).collect()
    }
    assert list(scores) == ["health", "milk_yield", "fertility"]
    assert all(row.model_error < row.baseline_error for row in scores.values())
    examples = collect_rows(run_sql(sample_dir, predictions_sql.NEXT_DAY_MILK_EXAMPLES))
    test_yields = [
        row["next_day_milk_yield"] for row in examples if row["day"] + DAY >= CUTOFF_DAY
    ]
    train_yields = read_yields_before(sample_dir, CUTOFF_DAY)
    milk_row = scores["milk_yield"]
    assert (milk_row.train_examples, milk_row.test_examples) == (
        len(train_yields),
        len(test_yields),
    )
    assert milk_row.baseline_error == pytest.approx(
        rmse(np.mean(train_yields), test_yields)
    )
    assert milk_row.strongest_input == "daily_avg_rumination"


def test_backtest_trains_on_data_before_each_target_day(spark, sample_dir):
    examples = collect_rows(run_sql(sample_dir, predictions_sql.NEXT_DAY_MILK_EXAMPLES))
    rows = sorted(queries.milk_retrain_backtest(spark, sample_dir).collect())
    days = {example["day"] + DAY for example in examples}
    assert [row.target_day for row in rows] == sorted(
        day for day in days if day >= CUTOFF_DAY
    )
    for row in rows:
        train_yields = read_yields_before(sample_dir, row.target_day)
        actuals = [
            e["next_day_milk_yield"]
            for e in examples
            if e["day"] + DAY == row.target_day
        ]
        assert (row.train_pairs, row.test_pairs) == (len(train_yields), len(actuals))
        assert row.baseline_rmse == pytest.approx(rmse(np.mean(train_yields), actuals))
    baseline_rmse, retrained_rmse, frozen_rmse = np.mean(
        [row[3:] for row in rows], axis=0
    )
    assert max(retrained_rmse, frozen_rmse) < baseline_rmse
    assert rows[0].retrained_rmse == rows[0].frozen_rmse


def test_cycles_are_detected_despite_missing_days(spark, tmp_path):
    rng = random.Random(9)
    last_day = 69
    readings = []
    checks = []
    cycles = {cow: (rng.randrange(19, 24), rng.randrange(19)) for cow in range(12)}
    for cow, (length, first_heat_day) in cycles.items():
        for day in range(last_day + 1):
            in_heat = (day - first_heat_day) % length < 2
            measures = {
                "activity_level": rng.gauss(3 + cow / 4 + 3 * in_heat, 0.4),
                "temperature": rng.gauss(38.4 + 0.4 * in_heat, 0.1),
                "rumination_minutes": rng.gauss(100 - 20 * in_heat, 5),
            }
            if rng.random() > 0.1:
                readings.append(make_reading(cow, 24 * day, **measures))
            if rng.random() < 0.3:
                check = {
                    "check_id": len(checks),
                    "cow_id": cow,
                    "checked_at": hour(24 * day + 9),
                }
                checks.append(
                    {
                        **check,
                        "fertility_status": "fertile" if in_heat else "not_fertile",
                    }
                )
    never_in_heat = [make_reading(99, 24 * day) for day in range(last_day + 1)]
    future_reading = make_reading(3, 24 * 10_000, loaded_at=hour(5))
    add_part_file(
        tmp_path,
        "readings",
        readings + never_in_heat + [make_reading(None), future_reading],
    )
    add_part_file(tmp_path, "fertility_checks", checks)
    forecast_df = queries.fertility_cycle_forecast(spark, str(tmp_path))
    forecasts = {row.cow_id: row for row in forecast_df.collect()}
    assert forecasts.pop(99).next_fertile_from is None
    assert {
        cow: (row.cycle_days, row.next_fertile_from) for cow, row in forecasts.items()
    } == {
        cow: (
            length,
            hour(
                24 * (last_day + length - (last_day - first_heat_day) % length)
            ).date(),
        )
        for cow, (length, first_heat_day) in cycles.items()
    }


def test_cycle_forecast_ignores_data_after_as_of_date(spark, sample_dir, tmp_path):
    for table, time_col in (
        ("readings", "hour_ts"),
        ("fertility_checks", "checked_at"),
    ):
        rows = (row for row in read_input_rows(sample_dir, table) if row[time_col])
        add_part_file(
            tmp_path, table, [row for row in rows if row[time_col].date() <= CUTOFF_DAY]
        )
    as_of_df = queries.fertility_cycle_forecast(spark, sample_dir, CUTOFF_DAY)
    assert_same_rows(as_of_df, queries.fertility_cycle_forecast(spark, str(tmp_path)))


def test_cycle_backtest_shows_higher_fertile_share_on_forecast_days(spark, sample_dir):
    scores = {
        row[0]: row
        for row in queries.fertility_cycle_backtest(spark, sample_dir).collect()
    }
    check_days = run_sql(sample_dir, predictions_sql.VALID_FERTILITY_CHECKS)[
        "day"
    ].to_pylist()
    expected_count = sum(
        0 < (day - CYCLE_BACKTEST_DAY).days <= 18 for day in check_days
    )
    assert sum(row.checks for row in scores.values()) == expected_count
    assert (
        scores["forecast_days"].fertile_share > 4 * scores["other_days"].fertile_share
    )


def test_trained_model_is_independent_of_cluster_size(spark, monkeypatch):
    def train_and_dump_trees(cores: int) -> list[str]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        exprs = (
            f"double(hash(id, '{name}') % 50) {name}"
            for name in ("actual", *MILK.inputs)
        )
        examples_df = spark.range(0, 60_000, 1, cores).selectExpr(
            "id example_id", *exprs
        )
        return train(MILK, examples_df).toDebugString.splitlines()[1:]

    assert train_and_dump_trees(2) == train_and_dump_trees(16)


def test_tuning_selects_depth_with_lowest_cv_error(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "new_work_folder", lambda *_: str(tmp_path))
    rows = queries.tune_model_settings(spark, sample_dir, depths=(4, 1)).collect()
    for task in TASKS:
        task_rows = [row for row in rows if row.model_name == task.name]
        (chosen,) = (row for row in task_rows if row.chosen)
        assert [row.max_depth for row in task_rows] == [1, 4]
        assert chosen == min(task_rows, key=lambda row: row.cv_error)
        assert chosen.cv_error <= 0.9 * chosen.baseline_error
        saved_model = predictions.open_model_store(spark, str(tmp_path)).load(task)
        assert saved_model.getMaxDepth() == chosen.max_depth

    examples = collect_rows(run_sql(sample_dir, predictions_sql.NEXT_DAY_MILK_EXAMPLES))
    folds = np.array([e["cow_id"] % 3 for e in examples if e["day"] + DAY < CUTOFF_DAY])
    yields = np.array(
        [e["next_day_milk_yield"] for e in examples if e["day"] + DAY < CUTOFF_DAY]
    )
    baseline = rmse([yields[folds != fold].mean() for fold in folds], yields)
    milk_row = next(row for row in rows if row.model_name == MILK.name)
    assert (milk_row.examples, milk_row.baseline_error) == (
        len(yields),
        pytest.approx(baseline),
    )


def test_tuning_with_single_fold_raises(spark, tmp_path):
    add_part_file(
        tmp_path,
        "readings",
        [make_reading(cow, 24 * day) for cow in (-2, 1) for day in (0, 1)],
    )
    add_part_file(tmp_path, "fertility_checks", [])
    with pytest.raises(NotEnoughDataError, match="at least two folds"):
        queries.tune_model_settings(spark, str(tmp_path))


def test_retrains_only_degraded_models_and_promotes_only_better_challengers(
    spark, tmp_path
):
    cow_days = [(cow, day) for cow in range(20) for day in range(15)]
    readings = [
        make_reading(
            cow, 24 * day, rumination_minutes=100.0 + cow, milk_yield=10.0 + cow
        )
        for cow, day in cow_days
    ]
    log = [
        {
            "cow_id": cow,
            "feature_hour": hour(24 * day),
            "prediction_time": hour(999),
            **prediction,
        }
        for cow, day in cow_days
        for prediction in (
            {"model_name": "health", "predicted_label": "healthy"},
            {
                "model_name": "milk_yield",
                "predicted_value": cow + (10.5 if day < 8 else 15.0),
            },
        )
    ]
    features_df = materialize(
        health.features(make_input_df(spark, "readings", readings)), "features"
    )
    history = History.of_features(
        features_df, make_input_df(spark, "fertility_checks", [])
    )
    store = ModelStore(spark, str(tmp_path))
    log_df = make_input_df(spark, "prediction_log", log)

    def run_retraining() -> dict:
        return {
            row.model_name: row
            for row in retrain_degraded(history, log_df, store).collect()
        }

    results = run_retraining()
    assert [row.action for row in results.values()] == [
        "kept",
        "promoted",
        "too_little_evidence",
    ]
    assert (
        results["milk_yield"].baseline_error,
        results["milk_yield"].recent_error,
    ) == (0.5, 5.0)
    assert store.has(MILK) and not store.has(HEALTH)
    assert run_retraining()["milk_yield"].action == "challenger_rejected"


def test_retraining_improves_degraded_models_on_sample_data(spark, sample_dir):
    rows = queries.drift_triggered_retraining(spark, sample_dir).collect()
    promoted = [row for row in rows if row.action == "promoted"]
    assert len(rows) == 3 and promoted
    assert all(
        max(r.challenger_error, r.baseline_error) < r.recent_error for r in promoted
    )


def test_prediction_upserts_are_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir
):
    log = read_input_rows(awkward_dir, "prediction_log")
    tables = predictions.open_current_prediction_tables(spark, str(tmp_path))

    def upsert_load(load_id: int) -> None:
        predictions.upsert_prediction_load(
            tables,
            str(load_id),
            make_input_df(spark, "prediction_log", log[load_id::3]),
        )

    upsert_load(2)
    with stopped_at(DayPartitionedTable, "_write_days"):
        upsert_load(0)
    upsert_load(1)
    upsert_load(2)
    assert_same_rows(
        tables.read(), run_sql(awkward_dir, predictions_sql.UPSERT_PREDICTIONS)
    )
    health_df = spark.read.parquet(f"{tmp_path}/model=health")
    assert {row.model_name for row in health_df.collect()} == {"health"}
