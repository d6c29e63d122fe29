"""Day-partitioned Parquet tables where each change rewrites only the affected partitions."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from posixpath import basename
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, greatest, least, lit
from pyspark.sql.types import StructType

from herdflow.operators.layout import cached
from herdflow.schemas import DATE, STRING, build_schema
from herdflow.sources import storage
from herdflow.sources.tables import (
    read_or_empty,
    read_parquet,
    overwrite_output,
    create_local_df,
)

PARTITION_DAY = "partition_day"
# Out-of-range timestamps from faulty clocks are clamped to the two boundary partitions. This
# avoids creating many small files and caps any list of days at about 36,500 entries.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2100, 1, 1)


def partition_day(time: Column) -> Column:
    """Return the partition day for a timestamp, clamped to the supported range."""
    return least(greatest(time.cast("date"), lit(FIRST_DAY)), lit(LAST_DAY))


def collect_partition_days(df: DataFrame, day_col: Column) -> list[date]:
    """Collect the distinct partition days in ``df`` as a sorted list."""
    return sorted(df.agg(collect_set(day_col)).first()[0])


def day_partition_filter(days: Sequence[date]) -> Column:
    """Build a predicate that matches the given day partitions."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{PARTITION_DAY} IN ({date_literals})") if days else lit(False)


class DayPartitionedTable:
    """A plain partitioned Parquet table that supports a single writer at a time.

    A change that reads from this table is first written to a staging directory and recorded in a
    journal, then copied over the affected partitions. After a failure at any point, the next
    change completes the copy. Changes are idempotent: one that is already applied is skipped.

    ``time`` determines each row's partition day. ``split_by`` adds partition levels above the day,
    and ``sort_by`` sorts rows within files so that filters can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: Column,
        split_by: Mapping[str, Column] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day = partition_day(time)
        parent_partitions = dict(split_by or {})
        self._partitions = {**parent_partitions, PARTITION_DAY: self.day}
        self._sort_by = sort_by
        self._stored = build_schema(
            schema, **dict.fromkeys(parent_partitions, STRING), **{PARTITION_DAY: DATE}
        )
        self._day_folders = "/".join(f"{name}=*" for name in self._partitions)
        self.work_folder = f"{path}/_changes"
        self._journal = storage.Journal(spark, self.work_folder)

    def scan(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read rows with their partition columns, including any staged but unapplied change.

        If ``days`` is given, other partitions are pruned before file listing.
        """
        df = self._stored_rows(days)
        entry = self._journal.latest()
        if entry.get("state") == "staged":
            df = df.filter(
                ~day_partition_filter(_parse_journal_days(entry))
            ).unionByName(self._staged_rows(entry))
        return df if days is None else df.filter(day_partition_filter(days))

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given day partitions."""
        return self.scan(days).select(*self.schema.names)

    def days(self) -> list[date]:
        """List the days that have a partition."""
        return self._days_in(self.path)

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the partition days that the rows in ``df`` map to."""
        return collect_partition_days(df, self.day)

    def last_change(self) -> dict[str, Any]:
        """Return the latest journal entry if its change has taken effect, else an empty dict."""
        entry = self._journal.latest()
        return {} if entry.get("state") == "creating" else entry

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        overwrite_output(
            self._arrange(df), self.path, "parquet", list(self._partitions)
        )

    def replace_days(self, df: DataFrame, days: Sequence[date] = ()) -> None:
        """Overwrite the day partitions present in ``df`` and truncate any others in ``days``.

        ``df`` must not read from this table, so that a retry can recover from a partial write.
        """
        target_dirs = self._folders_of(days)
        if not target_dirs:
            self._write_days(self._arrange(df))
            return
        with cached(df.select(*self.schema.names)) as cached_df:
            populated_days = self.days_of(cached_df)
            self._write_days(self._arrange(cached_df))
            for partition_dir in target_dirs:
                if _parse_partition_day(partition_dir) not in populated_days:
                    cached_df.limit(0).write.mode("overwrite").parquet(partition_dir)

    def _receipt(self, name: str) -> str:
        return f"{self.work_folder}/applied/{hashlib.sha256(name.encode()).hexdigest()}.json"

    def not_applied(self, names: Sequence[str]) -> list[str]:
        """Return the changes, or parts of changes, in ``names`` that have not taken effect."""
        marker_paths = storage.find(self.spark, self.work_folder, "applied/*.json")
        applied_markers = {
            *map(basename, marker_paths),
            *map(basename, self._receipts_of(self.last_change())),
        }
        return [
            name
            for name in names
            if basename(self._receipt(name)) not in applied_markers
        ]

    def _receipts_of(self, entry: dict[str, Any]) -> list[str]:
        names = [entry["change"], *entry.get("parts", ())] if entry else []
        return [self._receipt(name) for name in names]

    def apply(
        self,
        change: str,
        create: Callable[[], DataFrame],
        revise: Callable[[], DataFrame],
        **metadata: Any,
    ) -> list[date]:
        """Apply a named change exactly once and return the partition days it rewrote.

        A replayed change is skipped, even if other changes have been applied since.

        ``create`` returns the initial rows if the table is empty. Otherwise ``revise`` returns the
        full new contents of each affected day. ``metadata`` is recorded in the journal with the
        change; its optional ``parts`` key lists the names of the change's components.
        """
        last_entry = self._finish(self._journal.latest())
        is_applied = last_entry.get("state") == "applied"
        if is_applied and last_entry["change"] == change:
            return _parse_journal_days(last_entry)
        if commit_marker := storage.read_json_or_empty(
            self.spark, self._receipt(change)
        ):
            return _parse_journal_days(commit_marker)
        # The latest journal entry is about to be superseded, so write commit markers keyed by name.
        for path in self._receipts_of(last_entry) if is_applied else ():
            if not storage.exists(self.spark, path):
                storage.write_json_atomic(
                    self.spark, path, {"days": last_entry["days"]}
                )
        entry = {**metadata, "change": change}
        is_initial_load = last_entry.get("state") == "creating" or not self.days()
        return _parse_journal_days(
            self._create(entry, create())
            if is_initial_load
            else self._revise(entry, revise())
        )

    def upsert(
        self,
        change: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **metadata: Any,
    ) -> list[date]:
        """Upsert rows that are unique by key. ``merge_fn`` reduces rows sharing a key to one."""
        updates_df = updates_df.select(*self.schema.names)

        def merge_with_existing() -> DataFrame:
            days = self.days_of(updates_df.persist())
            return merge_fn(self.read(days).unionByName(updates_df))

        try:
            return self.apply(
                change, lambda: updates_df, merge_with_existing, **metadata
            )
        finally:
            updates_df.unpersist()

    def _create(self, entry: dict[str, Any], df: DataFrame) -> dict[str, Any]:
        self._journal.append({**entry, "state": "creating"})
        self.replace_days(df, self.days())
        days = [day.isoformat() for day in self.days()]
        return self._journal.append({**entry, "state": "applied", "days": days})

    def _revise(self, entry: dict[str, Any], df: DataFrame) -> dict[str, Any]:
        with storage.staging_folder(self.spark, self.work_folder) as staging_name:
            staging_dir = f"{self.work_folder}/{staging_name}"
            self._arrange(df).write.partitionBy(*self._partitions).parquet(staging_dir)
            days = [day.isoformat() for day in self._days_in(staging_dir)]
            entry = {**entry, "state": "staged", "folder": staging_name, "days": days}
            return self._finish(self._journal.append(entry))

    def _finish(self, entry: dict[str, Any]) -> dict[str, Any]:
        if entry.get("state") != "staged":
            return entry
        self._write_days(self._sorted(self._staged_rows(entry)))
        return self._journal.append({**entry, "state": "applied"})

    def _stored_rows(self, days: Sequence[date] | None) -> DataFrame:
        if days is None:
            return read_or_empty(self.spark, self.path, self._stored)
        if partition_dirs := self._folders_of(days):
            reader = self.spark.read.schema(self._stored).option("basePath", self.path)
            return reader.parquet(*partition_dirs)
        return create_local_df(self.spark, [], self._stored)

    def _folders_of(self, days: Sequence[date]) -> list[str]:
        pattern = f"{self._day_folders.removesuffix('*')}{{{','.join(map(str, days))}}}"
        return storage.find(self.spark, self.path, pattern) if days else []

    def _staged_rows(self, entry: dict[str, Any]) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.work_folder}/{entry['folder']}", self._stored
        )

    def _days_in(self, root: str) -> list[date]:
        return sorted(
            set(
                map(
                    _parse_partition_day,
                    storage.find(self.spark, root, self._day_folders),
                )
            )
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for evenly sized files, splitting large days across tasks."""
        partitioned_df = df.select(*self.schema.names).withColumns(self._partitions)
        return self._sorted(partitioned_df.hint("rebalance", *self._partitions))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._partitions, *self._sort_by)

    def _write_days(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", list(self._partitions))


def _parse_journal_days(entry: dict[str, Any]) -> list[date]:
    return [date.fromisoformat(day) for day in entry["days"]]


def _parse_partition_day(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
