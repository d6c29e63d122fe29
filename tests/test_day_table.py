"""Tests for DayPartitionedTable: idempotent upserts, failure recovery and partition isolation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from herdflow.schemas import BIGINT, TIME, build_schema
from herdflow.sources import storage
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.ndjson import write_ndjson
from herdflow.sources.tables import create_local_df, stream_parquet
from tests.helpers import hour, stopped_at

VISITS_SCHEMA = build_schema(time=TIME, visits=BIGINT)


@pytest.fixture
def table(spark, tmp_path):
    return DayPartitionedTable(spark, str(tmp_path), VISITS_SCHEMA, col("time"))


def visits(spark, *hours: int):
    return create_local_df(
        spark, [(hour(hour_offset), 1) for hour_offset in hours], VISITS_SCHEMA
    )


def add(table: DayPartitionedTable, change_id: str, *hours: int):
    def sum_visits(df):
        return df.groupBy("time").agg(F.sum("visits").alias("visits"))

    return table.upsert(change_id, visits(table.spark, *hours), sum_visits)


def content(table: DayPartitionedTable) -> dict:
    return dict(table.read().collect())


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(table, tmp_path):
    add(table, "first", 0, 24)
    unaffected_files = set(tmp_path.glob("partition_day=2025-03-03/*"))
    for _ in range(2):
        assert add(table, "second", 24, 48) == [hour(24).date(), hour(48).date()]
    assert content(table) == {hour(0): 1, hour(24): 2, hour(48): 1}
    assert set(tmp_path.glob("partition_day=2025-03-03/*")) == unaffected_files
    assert not list(tmp_path.glob("_changes/staged*"))


@pytest.mark.parametrize(
    "step",
    [
        (storage.Journal, "append", 1),
        (DayPartitionedTable, "_write_days", 1),
        (storage.Journal, "append", 2),
    ],
    ids=["after staging", "before copying", "after copying"],
)
def test_interrupted_upsert_completes_on_retry(table, step):
    before = {hour(0): 1, hour(24): 1}
    after = {hour(0): 1, hour(24): 2, hour(48): 1}
    add(table, "first", 0, 24)
    with stopped_at(*step):
        add(table, "second", 24, 48)
    assert content(table) in (before, after)
    add(table, "second", 24, 48)
    assert content(table) == after


def test_replayed_change_is_skipped_after_later_changes(table):
    for change_id in "abacab":
        assert add(table, f"barn/{change_id}", 0) == [hour(0).date()]
    assert content(table) == {hour(0): 3}
    assert table.not_applied(["barn/a", "barn/c", "barn/d"]) == ["barn/d"]


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path))
    assert journal.latest() == {}
    for number in range(10):
        journal.append({"number": number})
        assert journal.latest() == {"number": number}


def test_interrupted_first_upsert_is_not_applied_twice(table):
    with stopped_at(storage.Journal, "append", 2):
        add(table, "first", 0)
    add(table, "first", 0)
    assert content(table) == {hour(0): 1}


def test_empty_upsert_leaves_data_unchanged(table):
    assert add(table, "first") == []
    add(table, "second", 0)
    assert add(table, "third") == []
    assert content(table) == {hour(0): 1}


def test_replace_days_clears_partitions_without_new_rows(spark, table):
    table.overwrite(visits(spark, 0, 24, 48))
    table.replace_days(visits(spark, 25), [hour(24).date(), hour(48).date()])
    assert content(table) == {hour(0): 1, hour(25): 1}


def test_out_of_range_timestamps_map_to_boundary_partitions(spark, table, tmp_path):
    table.overwrite(visits(spark, -480_000, -400_000, 900_000, 2_000_000))
    assert len(list(tmp_path.glob("partition_day=*"))) == 2
    assert len(content(table)) == 4


def test_overwrite_rejects_path_with_unrelated_files(spark, table, tmp_path):
    (tmp_path / "herd_book.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        table.overwrite(visits(spark, 0))
    with pytest.raises(FileExistsError):
        write_ndjson(visits(spark, 0), str(tmp_path / "herd_book.csv"))
    assert (tmp_path / "herd_book.csv").read_text() == "keep"


def test_overwrite_rejects_externally_written_table(spark, table):
    visits(spark, 0).write.parquet(table.path, mode="append")
    with pytest.raises(FileExistsError):
        table.overwrite(visits(spark, 24))
    assert spark.read.parquet(table.path).collect() == [(hour(0), 1)]


def test_overwrite_succeeds_after_failed_write(spark, table):
    table.overwrite(visits(spark, 0))
    failing_df = spark.range(1).select(
        raise_error("stopped by the test").cast("int").alias("x")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write_ndjson(failing_df, table.path)
    table.overwrite(visits(spark, 24))
    assert content(table) == {hour(24): 1}


def test_stream_parquet_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_parquet(spark, str(tmp_path / "mistyped"), VISITS_SCHEMA)


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    work_dirs = {storage.new_work_folder(spark, "job") for _ in range(2)}
    assert len(work_dirs) == 2
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(work_dir.startswith(checkpoint_dir) for work_dir in work_dirs)
