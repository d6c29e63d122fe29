"""End-to-end tests that chain CLI commands as an operator would. Malformed files are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from herdflow import commands
from herdflow.cli import build_parser, main
from herdflow.plans.features import open_feature_table
from herdflow.plans.predictions import read_stored_predictions
from herdflow.queries import clustering_sql, features_sql, predictions_sql
from herdflow.queries.defaults import FLOW_DAY
from herdflow.schemas import INPUT_TABLE_SCHEMAS, MODEL_INPUT_SCHEMA
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.ndjson import read_ndjson
from herdflow.sources.tables import AppendTable
from tests.helpers import (
    add_part_file,
    assert_same_rows,
    message,
    make_reading,
    read_json_records,
    collect_rows,
    run_sql,
    stopped_at,
    read_input_rows,
    wire,
)

EDGE_CASE_FILE_NAMES = (".hidden.ndjson", "_late.ndjson", "batch_06:15 100%.ndjson")


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a helper that runs a command in the test SparkSession and returns its exit code."""
    monkeypatch.setattr("herdflow.cli.build_session", lambda master: spark)

    def run_command(*args: str, **options) -> int:
        return main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_command


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--name=nothing", "--data-dir=."])
    assert "health_features" in capsys.readouterr().err


def test_query_prints_and_writes_results(run, awkward_dir, tmp_path, capsys):
    assert (
        run("query", name="daily_cow_rollup", data_dir=awkward_dir, output=tmp_path)
        == 0
    )
    assert "daily_avg_milk_yield" in capsys.readouterr().out
    assert_same_rows(
        pq.read_table(tmp_path), run_sql(awkward_dir, features_sql.DAILY_COW_ROLLUP)
    )


@pytest.mark.parametrize(
    ("line", "written"),
    [
        (
            "ingest-runs --source {sensor_messages} --batch-size 100",
            "**/run_1/batch_2.ndjson",
        ),
        (
            "ingest-from-commits --source {sensor_messages} --commits {consumer_commits} --group x",
            "commits/*/*.parquet",
        ),
        ("deduplicate --readings {readings}", "no_identity/*.parquet"),
        ("build-features --readings {readings} --rollups", "*=2025-03-30/*.parquet"),
        (
            "refresh-features --readings {readings} --loaded-before 2025-03-05T12:00",
            "*/*.parquet",
        ),
        (
            "follow-files --readings {readings} --folder {batch_files}",
            "features/*/*.parquet",
        ),
        (
            "follow-readings --job hourly-with-deadline --readings {readings}",
            "late/*/*.parquet",
        ),
        (
            "follow-topic --job counters --source {sensor_messages}",
            "counters/*/*.parquet",
        ),
        (
            "upsert-predictions --log {prediction_log} --name first",
            "model=health/*/*.parquet",
        ),
        ("export-predictions --log {prediction_log}", "milk_yield/*.json"),
        (
            "sensor-features --source {sensor_messages} --sensor-types {sensor_types}",
            "scaler/*.parquet",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_command_writes_to_output_dir(run, awkward_dir, tmp_path, line, written):
    table_paths = {
        table: f"{awkward_dir}/{table}.parquet" for table in INPUT_TABLE_SCHEMAS
    }
    assert (
        run(*(arg.format(**table_paths) for arg in line.split()), output=tmp_path) == 0
    )
    assert list(tmp_path.glob(written))


def test_peek_and_publish_print_to_stdout(run, tmp_path, capsys):
    add_part_file(
        tmp_path,
        "sensor_messages",
        [message(1, None), message(2, "[7]"), message(3, "[8]")],
    )
    add_part_file(
        tmp_path,
        "readings",
        [make_reading(), make_reading(), make_reading(hour_ts=None)],
    )
    run(
        "peek",
        source=tmp_path / "sensor_messages.parquet",
        topic="sensor-data",
        limit=2,
    )
    run("publish", readings=tmp_path / "readings.parquet", sink=tmp_path / "outbox")
    stdout = capsys.readouterr().out
    assert "[7]" in stdout and "[8]" not in stdout and "sent=2, skipped=1" in stdout


def test_topic_to_feature_table_end_to_end(spark, run, awkward_dir, tmp_path, capsys):
    run(
        "ingest",
        source=f"{awkward_dir}/sensor_messages.parquet",
        output=tmp_path / "landing",
    )
    assert "accepted=" in capsys.readouterr().out
    run("load", folder=tmp_path / "landing/cow_data", output=tmp_path / "loaded")
    for _ in range(2):
        run(
            "build-features",
            readings=tmp_path / "loaded/readings",
            output=tmp_path / "features",
        )
    expected = run_sql(awkward_dir, features_sql.TOPIC_TO_HEALTH_FEATURES)
    assert_same_rows(open_feature_table(spark, f"{tmp_path}/features").read(), expected)


def test_readings_to_clusters_end_to_end(spark, run, awkward_dir, tmp_path):
    readings_path = f"{awkward_dir}/readings.parquet"
    row_count = len(read_input_rows(awkward_dir, "readings"))
    scaler_dir = tmp_path / "scaler"
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "clusters"
    run("export-input", readings=readings_path, output=tmp_path / "input")
    assert (
        list(map(list, read_json_records(tmp_path / "input")))
        == [MODEL_INPUT_SCHEMA.names] * row_count
    )
    run("scale", data=tmp_path / "input", scaler=scaler_dir, output=tmp_path / "scaled")
    scaled_df = read_ndjson(spark, f"{tmp_path}/scaled", MODEL_INPUT_SCHEMA)
    assert_same_rows(scaled_df, run_sql(awkward_dir, clustering_sql.SCALE_FEATURES))
    run("cluster", data=tmp_path / "scaled", model=model_dir, output=output_dir)
    clustered = read_json_records(output_dir)
    assert list(clustered[0]) == ["cow_id", "hour_ts", "cluster_id", "silhouette_score"]
    run(
        "assign",
        readings=readings_path,
        scaler=scaler_dir,
        model=model_dir,
        output=output_dir,
    )

    def get_assignments(records: list[dict]) -> list[str]:
        return sorted(
            f"{r['cow_id']} {r['hour_ts']} {r['cluster_id']}" for r in records
        )

    assert len(clustered) == row_count
    assert get_assignments(read_json_records(output_dir)) == get_assignments(clustered)


def test_validate_checks_only_top_level_ndjson_files(spark, tmp_path):
    input_dir = tmp_path / "barn [2]"
    (input_dir / "day=1").mkdir(parents=True)
    files = {
        "sound.ndjson": f"{wire()}\r\n{wire()}".encode(),
        "empty.ndjson": b"",
        "latin.ndjson": f"{wire()}\n".encode()
        + b'{"pen": "S\xfcd"}\n'
        + wire().encode(),
        "short.ndjson": b'{"temperature": null}\n',
        **dict.fromkeys(EDGE_CASE_FILE_NAMES, b"{"),
        "other.txt": b"{",
        "day=1/nested.ndjson": b"{",
    }
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    results = commands.validate(spark, str(input_dir)).collect()
    assert [(os.path.basename(path), *result) for path, *result in results] == [
        *((name, 1, False, 1, "invalid_json", None) for name in EDGE_CASE_FILE_NAMES),
        ("latin.ndjson", 3, False, 2, "invalid_json", None),
        ("short.ndjson", 1, False, 1, "missing_field", "humidity"),
        ("empty.ndjson", 0, True, None, None, None),
        ("sound.ndjson", 2, True, None, None, None),
    ]


def test_validate_returns_no_rows_for_missing_or_empty_dir(spark, tmp_path, caplog):
    assert commands.validate(spark, str(tmp_path)).isEmpty()
    assert commands.validate(spark, f"{tmp_path}/missing").isEmpty()
    assert "missing does not exist" in caplog.text


def test_files_are_processed_exactly_once_regardless_of_name_or_mtime(
    spark, run, tmp_path
):
    def load_and_get_record_counts(*names: str, mtime: int) -> list:
        for name in names:
            (file := tmp_path / "in/barn/day" / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            file.write_text(wire())
            os.utime(file, (mtime, mtime))
        run("load", folder=tmp_path / "in", output=tmp_path / "loaded")
        run(
            "refresh-features",
            readings=tmp_path / "loaded/readings",
            output=tmp_path / "features",
        )
        return (
            spark.read.parquet(f"{tmp_path}/features").select("records_count").collect()
        )

    assert load_and_get_record_counts(*EDGE_CASE_FILE_NAMES, mtime=1_750_000_000) == [
        (3,)
    ]
    assert load_and_get_record_counts("older.ndjson", mtime=1_740_000_000) == [(4,)]
    assert load_and_get_record_counts(mtime=0) == [(4,)]


def test_merge_upserts_readings_from_later_deliveries(spark, run, tmp_path):
    add_part_file(
        tmp_path,
        "readings",
        [make_reading(1), make_reading(1), make_reading(2), make_reading(2)],
    )
    deliveries = [
        [wire(1, milk_yield=21), wire(3, 48)],
        [wire(3, 48, milk_yield=22), "{}", "{"],
    ]
    paths = {"readings": tmp_path / "readings.parquet", "output": tmp_path / "out"}
    assert run("merge", folder=tmp_path, delivery=0, **paths) == 1
    for delivery_id in (0, 1, 1, 0):
        delivery_dir = tmp_path / f"delivery-{delivery_id}"
        (delivery_dir / "06-15").mkdir(parents=True, exist_ok=True)
        (delivery_dir / "06-15/batch_1.ndjson").write_text(
            "\n".join(deliveries[delivery_id])
        )
        assert run("merge", folder=delivery_dir, delivery=delivery_id, **paths) == 0
    merged_df = spark.read.parquet(f"{tmp_path}/out/readings").select(
        "cow_id", "milk_yield", "origin"
    )
    unchanged_rows = [(2, 20, "stored")] * 2
    assert sorted(merged_df.collect()) == [
        (1, 21, "updated"),
        *unchanged_rows,
        (3, 22, "updated"),
    ]
    reasons = pq.read_table(tmp_path / "out/quarantine")["reason"].to_pylist()
    assert sorted(reasons) == ["invalid_json", "no_identity"]


def test_saved_models_reproduce_predictions_and_preserve_other_days(
    spark, run, awkward_dir, tmp_path, caplog
):
    root = tmp_path / "farm"
    checks_path = f"{awkward_dir}/fertility_checks.parquet"
    paths = {"features": tmp_path / "features", "checks": checks_path, "root": root}
    run(
        "build-features",
        readings=f"{awkward_dir}/readings.parquet",
        output=tmp_path / "features",
    )
    assert run("daily-models", "--no-retrain", day="2025-03-26", **paths) == 1
    assert "run with retraining first" in caplog.text and not root.exists()

    def run_and_get_predictions(*flags: str, day: str) -> list[dict]:
        assert run("daily-models", *flags, day=day, **paths) == 0
        return collect_rows(
            read_stored_predictions(spark, str(root)).drop("prediction_time")
        )

    retrained = run_and_get_predictions(day="2025-03-26")
    assert_same_rows(
        run_and_get_predictions("--no-retrain", day="2025-03-26"), retrained
    )
    all_predictions = run_and_get_predictions("--no-retrain", day="2025-03-30")
    assert_same_rows(
        [row for row in all_predictions if row["feature_hour"].day == 26], retrained
    )
    assert len(all_predictions) > len(retrained) > 0

    source_path, log_path = (
        f"{awkward_dir}/{t}.parquet" for t in ("sensor_messages", "prediction_log")
    )
    assert (
        run("score-topic", source=source_path, root=root, output=tmp_path / "live") == 0
    )
    assert list(tmp_path.glob("live/predictions/*/*.parquet"))
    assert run("retrain-on-drift", log=log_path, **paths) == 0


def test_daily_flow_recovers_from_failures_and_ingests_new_messages(
    spark, awkward_dir, tmp_path
):
    def publish_messages(cow_ids: range) -> None:
        flow_day_messages = [
            message(cow_id, wire(cow_id, 24 * 34 + cow_id % 3)) for cow_id in cow_ids
        ]
        add_part_file(
            tmp_path,
            "sensor_messages",
            [*flow_day_messages, message(900 + cow_ids.stop, "{")],
        )

    def run_flow():
        tables = ("sensor_messages", "readings", "fertility_checks")
        paths = (f"{tmp_path}/{table}.parquet" for table in tables)
        return commands.daily_flow(spark, FLOW_DAY, *paths, root=f"{tmp_path}/farm")

    for table in ("readings", "fertility_checks"):
        add_part_file(tmp_path, table, read_input_rows(awkward_dir, table))
    publish_messages(range(5))
    with stopped_at(AppendTable, "write_load", 4):
        run_flow()
    with stopped_at(commands.flow, "run_daily"):
        run_flow()
    publish_messages(range(5, 9))
    with stopped_at(DayPartitionedTable, "_write_days"):
        run_flow()
    assert_same_rows(
        run_flow(), run_sql(tmp_path, predictions_sql.DAILY_FLOW_END_TO_END)
    )
