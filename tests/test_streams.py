"""Check that streaming jobs match batch results across incremental runs and failures."""

import random

import pytest

from herdflow.ml.models import HEALTH, History, predict
from herdflow.operators import health
from herdflow.operators.messages import filter_by_topic
from herdflow.plans import predictions
from herdflow.plans.features import refresh_features
from herdflow.queries import features_sql, ingest_sql, readings_sql
from herdflow.queries.predictions import stream_health_scoring
from herdflow.schemas import FEATURE_MEANS_SCHEMA
from herdflow.sources import tables
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.feature_store import FeatureStore
from herdflow.sources.tables import AppendTable, read_table, stream_table
from herdflow.streaming import aggregates, closed_windows, ingest
from herdflow.streaming import health as health_streams
from tests import awkward_tables
from tests.helpers import (
    add_part_file,
    assert_same_rows,
    make_input_df,
    hour,
    make_reading,
    run_sql,
    stopped_at,
    read_input_rows,
)

MID_WRITE_FAILURE_POINT = (DayPartitionedTable, "_write_days")


def run_incrementally_with_failure(
    spark,
    data_dir,
    table: str,
    rows: list[dict],
    job,
    failure_point=MID_WRITE_FAILURE_POINT,
):
    """Run a job after each of three input batches, failing the second run at `failure_point`."""

    def run_job():
        return job(stream_table(spark, str(data_dir), table), f"{data_dir}/out")

    add_part_file(data_dir, table, rows[0::3])
    run_job()
    add_part_file(data_dir, table, rows[1::3])
    with stopped_at(*failure_point):
        run_job()
    add_part_file(data_dir, table, rows[2::3])
    return run_job()


def deduplicate_sensor_topic(log, output):
    return ingest.deduplicate_topic(filter_by_topic(log), output)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (aggregates.maintain_hourly, "readings", features_sql.HOURLY_COW_AGGREGATES),
        (aggregates.maintain_six_hourly, "readings", features_sql.SIX_HOUR_COW_ROLLUP),
        (
            aggregates.maintain_hourly_with_deadline,
            "readings",
            features_sql.STREAM_HOURLY_WITH_DEADLINE,
        ),
        (
            health_streams.maintain_drop_alerts,
            "readings",
            features_sql.STREAM_SUDDEN_DROP_ALERTS,
        ),
        (ingest.count_messages, "sensor_messages", ingest_sql.STREAM_INGEST_COUNTERS),
        (
            deduplicate_sensor_topic,
            "sensor_messages",
            ingest_sql.STREAM_DEDUPLICATE_MESSAGES,
        ),
    ],
    ids=[
        "hourly",
        "six-hourly",
        "deadline",
        "drop alerts",
        "counters",
        "first deliveries",
    ],
)
def test_streaming_output_matches_batch_result(
    spark, tmp_path, awkward_dir, job, table, statement
):
    sink = run_incrementally_with_failure(
        spark, tmp_path, table, read_input_rows(awkward_dir, table), job
    )
    assert_same_rows(sink.read().drop("broker_time"), run_sql(awkward_dir, statement))


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, tmp_path, awkward_dir):
    files = read_input_rows(awkward_dir, "batch_files")
    failure_point = (AppendTable, "write_load", 2)
    loaded_df = run_incrementally_with_failure(
        spark, tmp_path, "batch_files", files, ingest.load_files, failure_point
    ).read()
    assert_same_rows(
        loaded_df, run_sql(awkward_dir, readings_sql.LOAD_BATCHES_TO_READINGS)
    )
    line_counts = run_sql(awkward_dir, readings_sql.VALIDATE_BATCH_FILES)[
        "line_count"
    ].to_pylist()
    assert loaded_df.count() + spark.read.parquet(
        f"{tmp_path}/out/quarantine"
    ).count() == sum(line_counts)


def test_new_files_update_stored_features(spark, tmp_path, awkward_dir):
    def run_job(files_df, output):
        existing_df = read_table(spark, awkward_dir, "readings")
        return health_streams.maintain_features(existing_df, files_df, output)

    files = read_input_rows(awkward_dir, "batch_files")
    store = run_incrementally_with_failure(
        spark, tmp_path, "batch_files", files, run_job
    )
    assert_same_rows(
        store.features(), run_sql(awkward_dir, features_sql.STREAM_HEALTH_FEATURES)
    )


def test_streaming_scores_match_batch_scores_on_final_means(
    spark, tmp_path, awkward_dir
):
    history = History(health.features(read_table(spark, awkward_dir, "readings")))
    model = predictions.train_and_save_model(HEALTH, history, str(tmp_path))

    def run_job(log, output):
        model_store = predictions.open_model_store(spark, str(tmp_path))
        return health_streams.score_topic(filter_by_topic(log), model_store, output)

    log = read_input_rows(awkward_dir, "sensor_messages")
    scored_df = run_incrementally_with_failure(
        spark, tmp_path, "sensor_messages", log, run_job
    ).read()
    means = run_sql(awkward_dir, features_sql.TOPIC_TO_HEALTH_FEATURES).select(
        FEATURE_MEANS_SCHEMA.names
    )
    expected_df = predict(
        HEALTH, model, spark.createDataFrame(means, FEATURE_MEANS_SCHEMA)
    )
    assert_same_rows(
        scored_df.drop("prediction_time"), expected_df.drop("predicted_value")
    )


def test_stream_scoring_beats_majority_class_baseline(spark, sample_dir):
    features = run_sql(sample_dir, features_sql.TOPIC_TO_HEALTH_FEATURES).to_pylist()
    labels = {
        (row["cow_id"], row["feature_hour"]): row["health_status"] for row in features
    }
    scored_rows = stream_health_scoring(spark, sample_dir).collect()
    assert sorted(row[:2] for row in scored_rows) == sorted(labels)
    error_count = sum(row.predicted_label != labels[row[:2]] for row in scored_rows)
    assert error_count < sum(label != "healthy" for label in labels.values())


def test_late_reading_retracts_alert_on_later_day(spark, tmp_path):
    def ingest_and_get_alert_hours(*readings: dict) -> list:
        add_part_file(tmp_path, "readings", list(readings))
        stream_df = stream_table(spark, str(tmp_path), "readings")
        alerts_table = health_streams.maintain_drop_alerts(stream_df, f"{tmp_path}/out")
        return [alert.hour_ts for alert in alerts_table.read().collect()]

    assert ingest_and_get_alert_hours(
        make_reading(heart_rate=90.0), make_reading(at=240)
    ) == [hour(240)]
    assert ingest_and_get_alert_hours(make_reading(at=100, heart_rate=80.0)) == []


def test_closed_hour_is_emitted_once_with_all_on_time_readings(spark, tmp_path):
    def ingest_and_get_windows(*readings: dict) -> list:
        add_part_file(tmp_path, "readings", list(readings))
        stream_df = stream_table(spark, str(tmp_path), "readings")
        closed_df = closed_windows.emit_closed_hours(
            stream_df, f"{tmp_path}/out"
        ).read()
        return sorted((row.hour_ts, row.records_count) for row in closed_df.collect())

    future_reading = make_reading(at=9000, loaded_at=hour(1))
    assert (
        ingest_and_get_windows(make_reading(at=0), make_reading(at=1), future_reading)
        == []
    )
    on_time = make_reading(loaded_at=hour(2))
    late = make_reading(loaded_at=hour(2.5))
    assert ingest_and_get_windows(on_time, late, make_reading(at=2)) == [(hour(0), 2)]
    assert ingest_and_get_windows(
        make_reading(at=0), make_reading(at=1), make_reading(at=3)
    ) == [(hour(0), 2), (hour(1), 2)]
    diverted_rows = spark.read.parquet(f"{tmp_path}/out/diverted").collect()
    assert sorted(row.reason for row in diverted_rows) == ["closed", "future", "late"]


def test_six_hour_window_closes_with_last_hour_and_weights_hours_equally(
    spark, tmp_path
):
    def ingest_and_get_windows(*readings: dict) -> list:
        add_part_file(tmp_path, "readings", list(readings))
        stream_df = stream_table(spark, str(tmp_path), "readings")
        closed_df = closed_windows.emit_closed_six_hours(
            stream_df, f"{tmp_path}/out"
        ).read()
        return closed_df[
            "six_hour_window", "six_hour_avg_temp", "six_hour_record_count"
        ].collect()

    first_hour_rows = [make_reading(temperature=38.0)] * 3
    assert (
        ingest_and_get_windows(
            *first_hour_rows, make_reading(at=5, temperature=40.0), make_reading(at=6)
        )
        == []
    )
    assert ingest_and_get_windows(make_reading(at=6, loaded_at=hour(7.01))) == [
        (hour(0), 39.0, 4)
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (closed_windows.emit_closed_hours, features_sql.STREAM_CLOSED_HOURS),
        (closed_windows.emit_closed_six_hours, features_sql.STREAM_CLOSED_SIX_HOURS),
    ],
    ids=["hours", "six hours"],
)
def test_out_of_order_backlog_in_micro_batches_loses_no_rows(
    spark, tmp_path, monkeypatch, job, statement
):
    def run_job() -> AppendTable:
        return job(stream_table(spark, str(tmp_path), "readings"), f"{tmp_path}/out")

    monkeypatch.setitem(tables.FILE_STREAM_OPTIONS, "maxBytesPerTrigger", "1")
    readings = awkward_tables.readings(random.Random(3), 600)
    for part in range(3):
        add_part_file(tmp_path, "readings", readings[part::3])
    with stopped_at(DayPartitionedTable, "_write_days", 2):
        run_job()
    with stopped_at(AppendTable, "write_load", 3):
        run_job()
    assert_same_rows(run_job().read(), run_sql(tmp_path, statement))
    assert len(list(tmp_path.glob("out/diverted/load=*"))) == 3
    hourly_rows = aggregates.hourly_table(spark, f"{tmp_path}/out").read().collect()
    diverted_count = spark.read.parquet(f"{tmp_path}/out/diverted").count()
    complete_count = run_sql(tmp_path, readings_sql.COMPLETE_READINGS).num_rows
    assert (
        sum(row.records_count for row in hourly_rows) + diverted_count == complete_count
    )


def test_sparse_late_readings_rewrite_only_affected_partitions(spark, tmp_path):
    def make_vitals(cow: int, day: int, heart_rate: float) -> dict:
        return make_reading(cow, 24 * day + cow, heart_rate=heart_rate)

    initial_rows = [
        make_vitals(cow, day, 90.0 - 4 * day) for cow in (1, 2) for day in (0, 3, 6, 9)
    ]
    batches = [
        (initial_rows, [0, 3, 6, 9]),
        ([make_vitals(1, 1, 110.0)], [1, 3]),
        (
            [
                make_vitals(2, 2, 60.0),
                make_vitals(2, 9, 10.0),
                make_vitals(3, 12, 70.0),
            ],
            [2, 3, 9, 12],
        ),
    ]
    store = FeatureStore(spark, f"{tmp_path}/features")
    for load_id, (readings, expected_days) in enumerate(batches):
        add_part_file(tmp_path, "readings", readings)
        rewritten_days = store.add_readings(
            str(load_id), make_input_df(spark, "readings", readings)
        )
        assert rewritten_days == [hour(24 * day).date() for day in expected_days]
        assert_same_rows(
            store.features(), run_sql(tmp_path, features_sql.HEALTH_FEATURES)
        )
    store.add_readings("0", make_input_df(spark, "readings", initial_rows))
    assert_same_rows(store.features(), run_sql(tmp_path, features_sql.HEALTH_FEATURES))


def test_refresh_does_not_read_earlier_partitions(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.add_readings(
        "first", make_input_df(spark, "readings", [make_reading(1, heart_rate=90.0)])
    )
    store.add_readings("empty", make_input_df(spark, "readings", []))
    for file in tmp_path.glob("partition_day=*/*.parquet"):
        file.write_text("deliberately corrupted for the test")
    days = store.add_readings(
        "later", make_input_df(spark, "readings", [make_reading(1, 24 * 9)])
    )
    assert [row.sudden_drop_flag for row in store.table.read(days).collect()] == [True]


def test_interrupted_or_repeated_refresh_does_not_duplicate_readings(spark, tmp_path):
    add_part_file(tmp_path, "readings", awkward_tables.readings(random.Random(8), 300))
    readings_df = read_table(spark, str(tmp_path), "readings")
    store = FeatureStore(spark, f"{tmp_path}/features")
    refresh_features(readings_df, store, hour(100))
    with stopped_at(*MID_WRITE_FAILURE_POINT):
        refresh_features(readings_df, store, hour(400))
    refresh_features(readings_df, store)
    refresh_features(readings_df, store, hour(400))
    assert_same_rows(store.features(), run_sql(tmp_path, features_sql.HEALTH_FEATURES))
