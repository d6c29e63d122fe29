"""Running counts and maxima that stay parallel under heavy key skew.

A plain window sorts all rows of a key in one task. Here the ordering column is split at its
quantiles into buckets of about equal size. A window runs within each bucket, and a summary with one
row per key and bucket supplies the totals of the preceding buckets. Results don't depend on the
bucket boundaries.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

_BUCKET_COLUMN = "_slice"


def compute_bucket_boundaries(df: DataFrame, order_col: Column) -> list[float]:
    """Return quantiles that split a numeric column into about one bucket per shuffle partition."""
    num_buckets = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    positions = df.select(order_col.cast("double").alias("position"))
    return sorted(
        set(positions.approxQuantile("position", probabilities, 0.1 / num_buckets))
    )


def _with_partial_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    boundaries: Sequence[float],
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add aggregates of preceding rows: ``_near`` for the same bucket, ``_far`` for earlier ones."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_axis", outputCol="_bucket")
    bucketed = bucketizer.transform(df.withColumn("_axis", order_col.cast("double")))
    bucketed = bucketed.withColumn(_BUCKET_COLUMN, col("_bucket").cast("int")).drop(
        "_axis", "_bucket"
    )

    frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, _BUCKET_COLUMN).orderBy(order_col).rowsBetween(*frame)
    )
    bucket_window = (
        Window.partitionBy(*keys).orderBy(_BUCKET_COLUMN).rowsBetween(*frame)
    )
    preceding_totals = (
        bucketed.groupBy(*keys, _BUCKET_COLUMN)
        .agg(agg_func(value).alias("total"))
        .select(
            *keys,
            _BUCKET_COLUMN,
            agg_func(col("total")).over(bucket_window).alias("_far")
        )
    )
    within_bucket = bucketed.withColumn("_near", agg_func(value).over(row_window))
    return within_bucket.join(preceding_totals, [*keys, _BUCKET_COLUMN], "left").drop(
        _BUCKET_COLUMN
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_col: Column,
    boundaries: Sequence[float],
) -> DataFrame:
    """Add the maximum ``value`` over preceding rows with the same key, or null if there is none.

    ``keys`` and ``order_col`` must not be null, and ``order_col`` must be unique within a key.
    """
    partials = _with_partial_aggregates(df, keys, order_col, boundaries, value, F.max)
    return partials.withColumn(output_col, greatest("_near", "_far")).drop(
        "_near", "_far"
    )


def with_preceding_count(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_col: Column,
    boundaries: Sequence[float],
) -> DataFrame:
    """Add the count of preceding rows per key. Preconditions match ``with_preceding_max``."""
    partials = _with_partial_aggregates(df, keys, order_col, boundaries, lit(1), F.sum)
    count = zeroifnull("_near") + zeroifnull("_far")
    return partials.withColumn(output_col, count).drop("_near", "_far")
