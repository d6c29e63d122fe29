"""Tests for ingestion output and failure recovery, using synthetic valid and malformed messages."""

import json
import re
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from herdflow.plans import ingest, runs
from herdflow.queries.ingest import publish_readings
from herdflow.schemas import OFFSET_RANGE_SCHEMA, READING_SCHEMA
from herdflow.sources import landing, ndjson, storage, topics
from herdflow.sources.landing import LandingZone
from herdflow.sources.tables import AppendTable, create_local_df, stream_table
from herdflow.sources.topics import TableTopic
from herdflow.streaming.ingest import land_topic
from tests.helpers import (
    add_part_file,
    assert_same_rows,
    make_input_df,
    hour,
    message,
    read_json_records,
    collect_rows,
    stopped_at,
    read_input_rows,
    wire,
)


def land(spark, data_dir) -> LandingZone:
    return land_topic(
        stream_table(spark, str(data_dir), "sensor_messages"), f"{data_dir}/out"
    )


def read_landed_cow_ids(landing_dir) -> list[int]:
    return sorted(
        record["cow_id"]
        for record in read_json_records(landing_dir / "cow_data", "*.ndjson")
    )


def make_cow_messages(cow_ids: range, **overrides) -> list[dict]:
    """Build one message per cow, using the cow ID as the offset."""
    return [message(cow_id, wire(cow_id), **overrides) for cow_id in cow_ids]


def make_table_topic(spark, messages: list[dict]) -> TableTopic:
    return TableTopic(make_input_df(spark, "sensor_messages", messages), "sensor-data")


def test_batch_files_are_size_limited_and_partitioned_by_minute(spark, tmp_path):
    add_part_file(tmp_path, "sensor_messages", make_cow_messages(range(30_000)))
    assert land(spark, tmp_path).counts() == (30_000, 0)
    assert read_landed_cow_ids(tmp_path / "out") == list(range(30_000))
    for file in tmp_path.glob("out/cow_data/*/*"):
        assert re.search(
            r"/cow_data/\d{4}-\d\d-\d\d_\d\d-\d\d/batch_[\w-]+\.ndjson$", str(file)
        )
        assert len(file.read_text().splitlines()) <= 3000


def test_preserves_unknown_fields_and_raw_rejected_payloads(spark, tmp_path):
    extra_fields = {
        "rumen_ph": 7.0,
        "device": {"tag": "Süd\n", "readings": [1, None]},
        "note": None,
    }
    payloads = [
        wire(1, temperature=104, temperature_unit="F", **extra_fields),
        wire(2, temperature=104, temperature_unit="f", **extra_fields).replace(
            ", ", ",\r\n"
        ),
        b"\xff\x00{",
        None,
    ]
    add_part_file(
        tmp_path, "sensor_messages", [message(*pair) for pair in enumerate(payloads)]
    )
    zone = land(spark, tmp_path)
    assert sorted(
        read_json_records(tmp_path, "*.ndjson"), key=lambda record: record["cow_id"]
    ) == [
        json.loads(wire(1, temperature=40.0, temperature_unit="C", **extra_fields)),
        json.loads(payloads[1]),
    ]
    rejected = {
        row["reason"]: row["payload"] for row in collect_rows(zone.quarantine.read())
    }
    assert rejected == {"undecodable": b"\xff\x00{", "empty": None}


def test_temperature_conversion_preserves_other_fields(spark, tmp_path):
    other_fields = (
        '"cow_id": 1, "sensor_id_transformed": 1, "x": NaN, "big": ' + "9" * 45 + ","
        ' "note": "\\"temperature\\": 1}",'
        ' "device": {"temperature": 2.0, "t": [{"temperature": 3}]}'
    )
    payload = '{"temperature": {"a": 1}, "temperature_unit" : "F", ' + other_fields
    payload += ', "\\u0074emperature":104}'
    add_part_file(tmp_path, "sensor_messages", [message(0, payload)])
    land(spark, tmp_path)
    (file,) = tmp_path.rglob("*.ndjson")
    assert file.read_text() == (
        '{"temperature": {"a": 1}, "temperature_unit": "C", '
        + other_fields
        + ', "temperature": 40.0}\n'
    )


def test_task_retry_writes_missing_files_without_overwriting(spark, tmp_path):
    def write_batches(
        num_partitions: int, record_expr: str = "string(id)"
    ) -> list[str]:
        columns = (
            "0 partition_id",
            "id msg_offset",
            f"{record_expr} record",
            "id % 2 || '_{}' name",
        )
        records_df = spark.range(0, 10, 1, num_partitions).selectExpr(*columns)
        return ndjson.write_batch_files(records_df, str(tmp_path), 3).collect()

    write_batches(num_partitions=1)
    (tmp_path / "0_2").unlink()
    assert len(write_batches(num_partitions=4)) == 4
    with pytest.raises(Exception, match="holds other records"):
        write_batches(num_partitions=1, record_expr="'other'")
    records_by_file = {
        file.name: file.read_text().split() for file in tmp_path.iterdir()
    }
    assert records_by_file == {
        "0_1": [*"024"],
        "0_2": [*"68"],
        "1_1": [*"135"],
        "1_2": [*"79"],
    }


def test_driver_storage_calls_do_not_scale_with_batch_file_count(
    spark, tmp_path, monkeypatch
):
    prepared_df = landing.prepare(
        make_input_df(spark, "sensor_messages", make_cow_messages(range(300)))
    )
    calls_by_size = {1: [], 300: []}
    original_resolve = storage._resolve
    for batch_size, calls in calls_by_size.items():
        monkeypatch.setattr(
            storage,
            "_resolve",
            lambda *args: calls.append(args) or original_resolve(*args),
        )
        LandingZone(spark, f"{tmp_path}/{batch_size}", batch_size).land(0, prepared_df)
        assert (
            len(list(tmp_path.glob(f"{batch_size}/cow_data/*/*"))) == 300 // batch_size
        )
    assert len(calls_by_size[1]) == len(calls_by_size[300])


@pytest.mark.parametrize(
    "step",
    [
        (storage.Journal, "append"),
        (AppendTable, "write_load", 2),
        (storage.Journal, "append", 2),
    ],
    ids=["before writing", "while writing", "after writing"],
)
def test_restart_ingests_each_message_exactly_once(spark, tmp_path, step):
    add_part_file(
        tmp_path, "sensor_messages", [*make_cow_messages(range(40)), message(99, "{")]
    )
    with stopped_at(*step):
        land(spark, tmp_path)
    add_part_file(tmp_path, "sensor_messages", make_cow_messages(range(40, 50)))
    zone = land(spark, tmp_path)
    assert read_landed_cow_ids(tmp_path / "out") == list(range(50))
    assert zone.counts() == (50, 1)
    assert (zone.accepted.read().count(), zone.quarantine.read().count()) == (50, 1)


@pytest.mark.parametrize(
    "step",
    [(ndjson, "write_batch_files", 1), (storage.Journal, "append", 2)],
    ids=["before the files", "after the files"],
)
def test_runs_are_split_in_log_order_and_resume_across_calls(spark, tmp_path, step):
    def ingest_and_load(messages: list[dict]) -> AppendTable:
        runs.ingest_in_runs(
            make_table_topic(spark, messages), f"{tmp_path}/state", str(tmp_path), 10, 4
        )
        return runs.load_runs(spark, str(tmp_path))

    messages = [
        *make_cow_messages(range(5), partition_id=9),
        *make_cow_messages(range(5, 12)),
        message(2, "null"),
    ]
    with stopped_at(*step):
        ingest_and_load(messages)
    ingest_and_load(messages + make_cow_messages(range(12, 14)))
    # Partition 9 is missing from the topic for one call; its offset must be preserved.
    ingest_and_load(make_cow_messages(range(5, 14)))
    loaded_df = ingest_and_load(messages + make_cow_messages(range(12, 15))).read()
    assert {
        "/".join(file.parts[-2:]): [
            record["cow_id"] for record in read_json_records(file.parent, file.name)
        ]
        for file in tmp_path.glob("cow_data/*/*/*")
    } == {
        "run_1/batch_1.ndjson": [5, 6, 7, 8],
        "run_1/batch_2.ndjson": [9, 10, 11, 0],
        "run_1/batch_3.ndjson": [1, 2],
        "run_2/batch_1.ndjson": [3, 4],
        "run_3/batch_1.ndjson": [12, 13],
        "run_4/batch_1.ndjson": [14],
    }
    expected_call_numbers = [1] * 12 + [2, 2, 4]
    assert sorted(loaded_df.select("cow_id", "call_no").collect()) == list(
        enumerate(expected_call_numbers)
    )


@pytest.mark.parametrize(
    "step",
    [
        (LandingZone, "land", 1),
        (storage.Journal, "append", 2),
        (AppendTable, "write_load", 5),
    ],
    ids=["before the records", "after the records", "before the commit"],
)
def test_resume_from_commits_ingests_unread_messages_exactly_once(
    spark, tmp_path, step
):
    commit_key = {"consumer_group": "writer", "topic": "sensor-data", "partition_id": 0}
    rewound_commits = [
        {**commit_key, "committed_offset": 8, "committed_at": hour(1)},
        {**commit_key, "committed_offset": 4, "committed_at": datetime(2999, 1, 1)},
    ]
    args = (
        make_input_df(spark, "consumer_commits", rewound_commits),
        str(tmp_path),
        "writer",
    )
    with stopped_at(*step):
        ingest.resume_from_commits(
            make_table_topic(spark, make_cow_messages(range(7))), *args
        )
    extended_topic = make_table_topic(spark, make_cow_messages(range(10)))
    for _ in range(3):
        (result,) = ingest.resume_from_commits(extended_topic, *args).collect()
    assert (result.start_offset, result.consumed, result.next_offset) == (10, 0, 10)
    assert read_landed_cow_ids(tmp_path) == list(range(4, 10))


def test_published_messages_round_trip_to_readings(spark, awkward_dir):
    expected = []
    for row in read_input_rows(awkward_dir, "readings"):
        if row["hour_ts"]:
            fields = {name: row[name] for name in READING_SCHEMA.names}
            fields["hour_ts"] = f"{row['hour_ts']:%Y-%m-%d %H:00:00}"
            expected.append(
                json.loads(json.dumps(fields), parse_constant=lambda _: None)
            )
    published_df = publish_readings(spark, awkward_dir)
    assert_same_rows(published_df.select(*READING_SCHEMA.names), expected)
    for row in collect_rows(published_df):
        expected_payload = {name: row[name] for name in READING_SCHEMA.names}
        if row["temperature_unit"] is None:
            del expected_payload["temperature_unit"]
        assert (row["topic"], json.loads(row["message"])) == (
            "sensor-data",
            expected_payload,
        )


def test_converts_kafka_records_to_message_schema(spark):
    sent_at = datetime(2025, 3, 9, 2, 30)
    kafka_df = spark.createDataFrame(
        [(b"{}", "sensor-data", 3, 17, sent_at.replace(tzinfo=UTC))],
        "value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    expected = message(17, "{}", partition_id=3, broker_time=sent_at)
    assert collect_rows(topics.to_message_schema(kafka_df)) == [expected]


def test_kafka_options_select_only_requested_offsets():
    batch_options = topics.range_options(
        "kafka://a:1,b:2", "herd", [(0, 5, 9), (3, 2**40, 2**40 + 1)]
    )
    assert (
        batch_options["kafka.bootstrap.servers"] == "a:1,b:2"
        and "subscribe" not in batch_options
    )
    assert json.loads(batch_options["assign"]) == {"herd": [0, 3]}
    assert json.loads(batch_options["startingOffsets"]) == {
        "herd": {"0": 5, "3": 2**40}
    }
    assert json.loads(batch_options["endingOffsets"]) == {
        "herd": {"0": 9, "3": 2**40 + 1}
    }
    stream_options = topics.stream_options("kafka://a:1", "herd")
    assert (stream_options["subscribe"], stream_options["startingOffsets"]) == (
        "herd",
        "earliest",
    )


def test_reads_exact_offset_ranges_across_many_partitions(spark):
    messages = [
        message(offset, "{}", partition_id=partition)
        for partition in range(100)
        for offset in range(8)
    ]
    ranges = [(partition, partition % 5, partition % 7) for partition in range(100)]
    topic = make_table_topic(spark, messages)
    actual_df = topic.read(create_local_df(spark, ranges, OFFSET_RANGE_SCHEMA)).select(
        "partition_id", "msg_offset"
    )
    assert sorted(actual_df.collect()) == [
        (p, offset) for p, *bounds in ranges for offset in range(*bounds)
    ]
    as_of_ranges_df = replace(topic, as_of=messages[3]["broker_time"]).extent()
    assert {row[1:] for row in as_of_ranges_df.collect()} == {(0, 3)}
