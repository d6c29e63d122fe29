"""Mergeable sketches whose size is independent of the row count.

Each task builds its own sketch, and a single aggregation would shuffle all of them to one task.
They are therefore merged in two stages: within a partition bucket (``lane``), then across buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

_NUM_LANES = 256
# A KLL sketch of size k has a normalised rank error below 3 / k with 99% confidence. Sketches are
# oversized by the safety margin so that the requested error bound is almost never exceeded.
_KLL_ERROR, _MARGIN = 3, 5
# 2**14 registers give distinct counts a standard error of 0.8%.
_LOG2_REGISTERS = 14
# The count error of a frequent-items sketch is at most 3.5 / capacity of the row count.
_FREQUENCY_ERROR = 3.5


def lane() -> Column:
    """Return the partition bucket used as the first-stage grouping key."""
    return (spark_partition_id() % _NUM_LANES).alias("lane")


def quantile_sketch(value_col: str, rank_error: float) -> Column:
    """Aggregate numbers into a KLL sketch with normalised rank error at most ``rank_error``."""
    return kll_sketch_agg_double(
        value_col, math.ceil(_KLL_ERROR * _MARGIN / rank_error)
    )


def estimate_quantiles(
    sketch_col: str | Column, probabilities: Sequence[float]
) -> Column:
    """Merge KLL sketches into an array of quantiles (observed values), or null if all are empty."""
    merged = kll_merge_agg_double(sketch_col)
    quantiles = kll_sketch_get_quantile_double(merged, lit(list(probabilities)))
    return when(kll_sketch_get_n_double(merged) > 0, quantiles)


def distinct_sketch(id_col: str) -> Column:
    """Aggregate ids into a HyperLogLog sketch."""
    return hll_sketch_agg(id_col, _LOG2_REGISTERS)


def estimate_distinct_count(sketch_col: Column) -> Column:
    """Merge HyperLogLog sketches and estimate the number of distinct ids.

    The estimate from a single sketch depends on insertion order. Merging the sketch with itself
    makes it depend only on the set of ids.
    """
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))


def frequency_sketch(id_col: str, count_error: float) -> Column:
    """Aggregate ids into a frequent-items sketch accurate to ``count_error`` of the row count."""
    capacity = math.ceil(_FREQUENCY_ERROR / count_error)
    return call_function("approx_top_k_accumulate", col(id_col), lit(capacity))


def estimate_most_frequent(sketch_col: str, k: int) -> Column:
    """Merge frequent-items sketches into an array of the top ``k`` ids with their counts."""
    merged = call_function("approx_top_k_combine", col(sketch_col))
    return call_function("approx_top_k_estimate", merged, lit(k))
