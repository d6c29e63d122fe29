"""Run a streaming query until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` on every currently available micro-batch, then stop.

    After a failure the last micro-batch is replayed with the same batch ID and rows, so
    ``process_batch`` must be idempotent. The checkpoint is tied to the tables that
    ``process_batch`` writes: keep or delete them together.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
