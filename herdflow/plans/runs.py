"""Scheduled ingestion in numbered runs. Each call resumes from the previous call's end offsets."""

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, regexp_extract, struct

from herdflow.functions.times import utc_now
from herdflow.operators import batch_lines, broker, messages
from herdflow.operators.layout import cached
from herdflow.schemas import (
    BATCH_SUFFIX,
    BIGINT,
    INT,
    LISTED_FILE_SCHEMA,
    OFFSET_RANGE_SCHEMA,
    STORED_READING_SCHEMA,
    STRING,
    build_schema,
)
from herdflow.sources import ndjson, storage
from herdflow.sources.landing import BATCH_FOLDER, MINUTE_FORMAT, RECORDS_PER_BATCH
from herdflow.sources.tables import AppendTable, materialize
from herdflow.sources.topics import Topic

RECORDS_PER_RUN = 30_000

_BATCH_KEY_SCHEMA = build_schema(run_no=BIGINT, batch_no=INT)
BATCH_SUMMARY_SCHEMA = build_schema(
    _BATCH_KEY_SCHEMA,
    batch_name=STRING,
    record_count=BIGINT,
    first_partition_id=BIGINT,
    first_offset=BIGINT,
    last_partition_id=BIGINT,
    last_offset=BIGINT,
)
_NUMBERED_READING_SCHEMA = build_schema(
    build_schema(call_no=INT),
    _BATCH_KEY_SCHEMA,
    build_schema(line_no=BIGINT),
    STORED_READING_SCHEMA,
)
_FILE_NAME_TEMPLATE = f"run_%d/batch_%d{BATCH_SUFFIX}"
_BATCH_PATH_PATTERN = r"/run_(\d+)/batch_(\d+)[^/]*\z"


def _open_manifest_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{output}/manifests",
        build_schema(BATCH_SUMMARY_SCHEMA, LISTED_FILE_SCHEMA),
    )


def _with_batch_key_from_path(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            field.name: regexp_extract("file_path", _BATCH_PATH_PATTERN, group).cast(
                field.dataType
            )
            for group, field in enumerate(_BATCH_KEY_SCHEMA, 1)
        }
    )


def _summarize_batches(numbered: DataFrame) -> DataFrame:
    log_position = struct(*messages.LOG_ORDER)
    first = F.min(log_position)
    last = F.max(log_position)
    return numbered.groupBy(*_BATCH_KEY_SCHEMA.names).agg(
        format_string(f"batch_%d{BATCH_SUFFIX}", "batch_no").alias("batch_name"),
        count("*").alias("record_count"),
        first.partition_id.alias("first_partition_id"),
        first.msg_offset.alias("first_offset"),
        last.partition_id.alias("last_partition_id"),
        last.msg_offset.alias("last_offset"),
    )


def _write_batches(
    unread_messages: DataFrame, output: str, plan: dict[str, Any]
) -> int:
    """Write the batch files and manifest for a planned call and return its last run number."""
    accepted = messages.accepted(unread_messages).withColumn(
        "record", messages.to_ndjson_line()
    )
    records = materialize(
        accepted.select("topic", *messages.LOG_ORDER, "record"), "records"
    )
    numbered = broker.with_batch_numbers(records, plan["run_size"], plan["batch_size"])
    numbered = numbered.withColumn("run_no", col("run_no") + plan["last_run"])
    named = numbered.withColumn(
        "name", format_string(_FILE_NAME_TEMPLATE, *_BATCH_KEY_SCHEMA.names)
    )
    folder = f"{output}/{BATCH_FOLDER}/{plan['minute']}"
    files = ndjson.write_batch_files(named, folder, plan["batch_size"])
    manifest = _summarize_batches(numbered).join(
        _with_batch_key_from_path(files), _BATCH_KEY_SCHEMA.names
    )
    _open_manifest_table(unread_messages.sparkSession, output).write_load(
        str(plan["call"]), manifest
    )
    return plan["last_run"] + math.ceil(records.count() / plan["run_size"])


def ingest_in_runs(
    topic: Topic,
    state_path: str,
    output: str,
    run_size: int = RECORDS_PER_RUN,
    batch_size: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Write accepted messages not yet read by an earlier call to numbered files, in log order.

    Files go to ``<output>/cow_data/<minute>/run_<n>/batch_<n>.ndjson``, and run numbers continue
    across calls. Each call first records its plan under ``state_path``, so after an interruption
    the next call writes identical files. Its offsets and last run number are committed only after
    the files are written. Returns the manifests of all calls, with one row per file.
    """
    journal = storage.Journal(topic.spark, state_path)
    ranges_table = AppendTable(topic.spark, f"{state_path}/ranges", OFFSET_RANGE_SCHEMA)

    def execute_plan(plan: dict[str, Any]) -> dict[str, Any]:
        last_run = _write_batches(
            topic.read(ranges_table.read([str(plan["call"])])), output, plan
        )
        return journal.append(
            {"state": "done", "call": plan["call"], "last_run": last_run}
        )

    last_entry = journal.latest() or {"state": "done", "call": 0, "last_run": 0}
    if resumed := last_entry["state"] == "planned":
        last_entry = execute_plan(last_entry)
    unread_ranges = topic.extent()
    if last_entry["call"]:
        unread_ranges = broker.next_offset_ranges(
            ranges_table.read([str(last_entry["call"])]), unread_ranges
        )
    with cached(unread_ranges):
        if not (
            resumed and unread_ranges.filter("start_offset < end_offset").isEmpty()
        ):
            sizes = {"run_size": run_size, "batch_size": batch_size}
            plan = (
                last_entry
                | sizes
                | {"state": "planned", "call": last_entry["call"] + 1}
            )
            ranges_table.write_load(str(plan["call"]), unread_ranges.coalesce(1))
            execute_plan(
                journal.append(plan | {"minute": utc_now().strftime(MINUTE_FORMAT)})
            )
    return _open_manifest_table(topic.spark, output).read()


def load_runs(spark: SparkSession, output: str) -> AppendTable:
    """Load each call's files into ``<output>/readings`` exactly once, without listing directories."""
    manifests = _open_manifest_table(spark, output)
    readings = AppendTable(spark, f"{output}/readings", _NUMBERED_READING_SCHEMA)
    for call_id in sorted(set(manifests.loads()) - set(readings.loads()), key=int):
        lines = batch_lines.parse_typed_lines(
            ndjson.read_batch_files(manifests.read([call_id]))
        )
        numbered = _with_batch_key_from_path(lines).withColumn(
            "call_no", lit(int(call_id))
        )
        readings.write_load(call_id, numbered)
    return readings
