"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from herdflow.operators import health, layout
from herdflow.queries.catalog import QUERIES
from herdflow.queries.features_sql import HEALTH_FEATURES
from herdflow.queries.readings_sql import RECONCILE_BATCHES_WITH_READINGS
from herdflow.sources import landing
from herdflow.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning a DataFrame's physical plan, with auto-broadcast disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxToStringFields": "200",
    }

    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "name",
    [
        "configured_sensor_hourly",
        "consumer_lag",
        "daily_health_summary",
        "fertility_prediction_accuracy",
        "health_episodes",
        "health_prediction_accuracy",
        "late_data_label_changes",
        "message_schema_census",
        "prediction_label_drift",
        "reconcile_batches_with_readings",
        "validate_batch_files",
    ],
)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan)


def test_json_is_parsed_once_and_topic_filter_is_pushed_down(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["hour_stamp_check"](spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic,sensor-data)" in plan


def assert_offset_filters_pushed_down(plan: str) -> None:
    (filters,) = re.findall(r"PushedFilters: (.*)\nReadSchema: .*payload", plan)
    assert (
        "GreaterThanOrEqual(msg_offset" in filters and "LessThan(msg_offset" in filters
    )


def test_peek_topic_pushes_down_offset_filters(spark, sample_dir, plan_of):
    assert_offset_filters_pushed_down(plan_of(QUERIES["peek_topic"](spark, sample_dir)))


def test_resumed_ingest_pushes_down_offset_filters(
    spark, sample_dir, plan_of, monkeypatch
):
    plans, prepare = [], landing.prepare
    monkeypatch.setattr(
        landing, "prepare", lambda log: plans.append(plan_of(log)) or prepare(log)
    )
    QUERIES["ingest_resume_from_commits"](spark, sample_dir)
    assert_offset_filters_pushed_down(*plans)


def test_readings_are_pruned_filtered_and_preaggregated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["hourly_cow_aggregates"](spark, sample_dir))
    assert "IsNotNull(cow_id)" in plan and "location_x" not in plan
    assert plan.index("partial_avg") < plan.index("hashpartitioning")


def test_small_batch_uses_broadcast_semi_join_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["reconcile_batches_with_readings"](spark, sample_dir))
    operators = plan.partition("\n\n")[0]
    assert not re.search(
        r"\bExchange", operators[operators.index("BroadcastHashJoin LeftSemi") :]
    )


def test_watchlist_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 20, Partial" in plan_of(
        QUERIES["daily_watchlist"](spark, sample_dir)
    )


def test_herd_benchmark_reuses_hourly_shuffle(spark, sample_dir, plan_of):
    features_df = health.features(read_table(spark, sample_dir, "readings"))
    features_df.collect()
    final_plan = plan_of(features_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("Scan parquet") == final_plan.count("BroadcastHashJoin") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "cow_reporting_gaps",
        "current_cow_status",
        "late_data_label_changes",
        "message_schema_census",
        "prediction_label_drift",
        "sensor_assignments",
    ],
)
def test_multi_branch_report_scans_table_once(spark, sample_dir, plan_of, name):
    report_df = QUERIES[name](spark, sample_dir)
    report_df.collect()
    final_plans = re.findall(
        r"== Final Plan ==(.*?)== Initial Plan ==", plan_of(report_df), re.DOTALL
    )
    assert "".join(final_plans).count("Scan parquet") == 1


def test_benchmark_size_check_scans_one_column_once(
    spark, sample_dir, plan_of, monkeypatch
):
    readings_df = read_table(spark, sample_dir, "readings")
    plans = []

    def capture_plan(action):
        return lambda df: plans.append(plan_of(df)) or action(df)

    for name in ("count", "collect"):
        monkeypatch.setattr(
            type(readings_df), name, capture_plan(getattr(type(readings_df), name))
        )
    health.features(readings_df)
    assert re.findall("ReadSchema: (.*)", "".join(plans)) == [
        "struct<hour_ts:timestamp_ntz>"
    ]


def test_oversized_benchmark_is_not_broadcast(spark, awkward_dir, plan_of, monkeypatch):
    monkeypatch.setattr(layout, "MAX_BROADCAST_ROWS", 10)
    features_df = health.features(read_table(spark, awkward_dir, "readings"))
    assert "Broadcast" not in plan_of(features_df)
    assert_same_rows(features_df, run_sql(awkward_dir, HEALTH_FEATURES))


def test_oversized_batch_is_not_broadcast(spark, awkward_dir, plan_of, monkeypatch):
    monkeypatch.setattr(layout, "MAX_BROADCAST_ROWS", 10)
    report_df = QUERIES["reconcile_batches_with_readings"](spark, awkward_dir)
    assert "Broadcast" not in plan_of(report_df)
    assert_same_rows(report_df, run_sql(awkward_dir, RECONCILE_BATCHES_WITH_READINGS))
