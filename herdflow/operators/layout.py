"""Helpers that tune query execution without changing results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct

Item = TypeVar("Item")
Result = TypeVar("Result")

# Assumes a few numeric columns per row, or tens of megabytes in total.
MAX_BROADCAST_ROWS = 500_000
MAX_CONCURRENT_JOBS = 4


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A small input has about one split per core, but its rows may all be in one Parquet row group
    and therefore one task. Large inputs have enough full splits and are not shuffled. Hash
    partitioning by unique ``keys`` is cheaper than round-robin partitioning.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= 2 * parallelism:
        return rows
    return rows.repartition(parallelism, *keys)


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however often they are referenced.

    Predicate pushdown inlines an ordinary computed column's expression at every reference in the
    filter. Using a generator prevents this, as the filter cannot be pushed below it.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def with_exchange_reuse(aggregated: DataFrame) -> DataFrame:
    """Let multiple branches of a plan reuse an aggregate's scan and shuffle.

    Spark reuses a shuffle only between identical subplans, and column pruning makes branches
    differ. This filter references every column to prevent pruning. It only drops all-null rows,
    which an aggregate with a non-null key or a count never produces.
    """
    return aggregated.dropna(how="all")


def broadcast_if_small(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with no more than ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count unless ``at_most`` supplies an upper bound on the row count.
    """
    row_count = rows.count() if at_most is None else at_most
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing many small files."""
    return rows.hint("rebalance")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows to memory and disk within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
