"""Landing zone that writes accepted messages to NDJSON files and quarantines rejected ones."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, when, xxhash64

from herdflow.functions.times import utc_now
from herdflow.operators.layout import compact_partitions, run_concurrently
from herdflow.operators.messages import (
    LOG_ORDER,
    validate_messages,
    is_accepted,
    to_ndjson_line,
)
from herdflow.schemas import (
    ACCEPTED_MESSAGE_SCHEMA,
    BATCH_SUFFIX,
    LISTED_FILE_SCHEMA,
    READING_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
)
from herdflow.sources import storage
from herdflow.sources.ndjson import write_batch_files
from herdflow.sources.tables import AppendTable

log = logging.getLogger(__name__)

# Batch file layout: cow_data/<UTC write minute>/batch_*.ndjson, with a record limit per file.
BATCH_FOLDER = "cow_data"
MINUTE_FORMAT = "%Y-%m-%d_%H-%M"
RECORDS_PER_BATCH = 3_000
# Each load is hashed into buckets of about this many files. Only a bucket's last file can be partial.
_FILES_PER_LANE = 8


class IngestCounts(NamedTuple):
    """Counts of messages that passed and failed validation."""

    accepted: int = 0
    rejected: int = 0


def prepare(messages: DataFrame) -> DataFrame:
    """Validate messages for landing, keeping the record if accepted or the raw payload if rejected."""
    return (
        validate_messages(messages, READING_SCHEMA.names)
        .withColumns(
            {
                "record": to_ndjson_line(),
                "payload": when(~is_accepted(), col("payload")),
            }
        )
        .select(*REJECTED_MESSAGE_SCHEMA.names, "record", *READING_SCHEMA.names)
    )


class LandingZone:
    """Writes each load of messages exactly once, even across job restarts.

    A load's write minute is journaled first. File names and contents then depend only on its
    messages, so tasks write directly to the destination and a retry only adds the missing files.
    ``manifest`` lists the files of each load, ``accepted`` stores the typed records with their
    offsets, and ``quarantine`` stores the rejected messages byte for byte.
    """

    def __init__(
        self, spark: SparkSession, root: str, batch_size: int = RECORDS_PER_BATCH
    ):
        self.spark = spark
        self.root = root
        self.batch_folder = f"{root}/{BATCH_FOLDER}"
        self.manifest = AppendTable(spark, f"{root}/manifest", LISTED_FILE_SCHEMA)
        self.accepted = AppendTable(spark, f"{root}/accepted", ACCEPTED_MESSAGE_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{root}/quarantine", REJECTED_MESSAGE_SCHEMA
        )
        self._batch_size = batch_size
        self._journal = storage.Journal(spark, f"{root}/_landing")

    def counts(self) -> IngestCounts:
        """Return the cumulative message counts across all loads."""
        return IngestCounts(*self._journal.latest().get("totals", ()))

    def land(self, load: int, prepared_df: DataFrame) -> None:
        """Write one load of messages. ``prepared_df`` comes from ``prepare`` and should be cached.

        An interrupted load must be retried with the same load ID and the same messages.
        """
        entry = self._journal.latest()
        if entry.get("load") != load:
            minute = utc_now().strftime(MINUTE_FORMAT)
            totals = entry.get("totals", IngestCounts())
            entry = self._journal.append(
                {"load": load, "state": "writing", "minute": minute, "totals": totals}
            )
        if entry["state"] == "landed":
            return
        load_counts = IngestCounts(
            *prepared_df.agg(F.count("record"), F.count("reason")).first()
        )
        self._write(
            str(load),
            prepared_df,
            load_counts.accepted,
            f"{self.batch_folder}/{entry['minute']}",
        )
        totals = [total + count for total, count in zip(entry["totals"], load_counts)]
        self._journal.append({**entry, "state": "landed", "totals": totals})
        log.info("Load %d: %d messages accepted, %d rejected", load, *load_counts)

    def _write(
        self, load: str, prepared_df: DataFrame, accepted: int, folder: str
    ) -> None:
        accepted_df = prepared_df.filter(is_accepted())
        rejected_df = prepared_df.filter(~is_accepted())
        num_buckets = max(1, math.ceil(accepted / self._batch_size / _FILES_PER_LANE))
        bucket_id = pmod(xxhash64(*LOG_ORDER), lit(num_buckets))
        name_template = format_string(f"batch_{load}_%d_{{}}{BATCH_SUFFIX}", bucket_id)
        files_df = write_batch_files(
            accepted_df.withColumn("name", name_template), folder, self._batch_size
        )
        writes = {
            self.manifest: files_df,
            self.accepted: accepted_df,
            self.quarantine: compact_partitions(rejected_df),
        }
        run_concurrently(
            self.spark, lambda table: table.write_load(load, writes[table]), writes
        )
