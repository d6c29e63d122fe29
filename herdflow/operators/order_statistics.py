"""Exact medians and quantiles without sorting, shuffling or collecting the values.

Spark's exact ``median`` holds every distinct value of a column in one task. Here each pass builds
a histogram with a fixed number of bins and narrows the search to the bin containing the target
rank, until that bin has a single distinct value. Low-resolution sensor data needs one pass, and
continuous values need three or four.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    posexplode,
    struct,
    var_pop,
)

from herdflow.functions import estimates
from herdflow.functions.numbers import TOLERANCE, finite_or_null, is_finite
from herdflow.schemas import DOUBLE, INT, build_schema
from herdflow.sources.tables import create_local_df

NUM_BINS = 16_384

_SPAN_SCHEMA = build_schema(
    span=INT, column=INT, low=DOUBLE, high=DOUBLE, shrink=DOUBLE
)


class ColumnSummary(NamedTuple):
    """Total row count, plus the count, range, mean and variance of a column's finite values."""

    rows: int
    count: int
    low: float | None
    high: float | None
    mean: float | None
    variance: float | None

    @property
    def varies(self) -> bool:
        """Whether the values differ by more than the floating-point error from averaging."""
        return self.count > 0 and self.high - self.low > TOLERANCE


class _RankSearch(NamedTuple):
    """Search state for the value at ``rank`` among a column's values from ``low`` to ``high``."""

    column: int
    low: float
    high: float
    rank: int


def _select_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(finite_or_null(col(name)).alias(name) for name in columns))


def _summary_struct(name: str) -> Column:
    agg_funcs = (F.count, F.min, F.max, avg, var_pop)
    return struct(F.count("*"), *(agg_func(name) for agg_func in agg_funcs))


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Summarise several columns in one pass."""
    summaries = (
        _select_finite_values(df, columns).agg(*map(_summary_struct, columns)).first()
    )
    return {name: ColumnSummary(*summary) for name, summary in zip(columns, summaries)}


def summarize_with_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> dict[str, tuple[ColumnSummary, float | None]]:
    """Summarise several columns and estimate their medians with sketches in the same pass."""

    def partial_agg(name: str) -> Column:
        sketch = estimates.quantile_sketch(name, rank_error)
        return struct(
            _summary_struct(name).alias("summary"), sketch.alias("sketch")
        ).alias(name)

    def final_agg(name: str) -> Column:
        median = estimates.estimate_quantiles(col(name).sketch, [0.5])[0]
        return struct(collect_list(col(name).summary), median)

    partials = (
        _select_finite_values(df, columns)
        .groupBy(estimates.lane())
        .agg(*map(partial_agg, columns))
    )
    return {
        name: (_merge_summaries([ColumnSummary(*part) for part in parts]), median)
        for name, (parts, median) in zip(
            columns, partials.agg(*map(final_agg, columns)).first()
        )
    }


def _merge_summaries(parts: Sequence[ColumnSummary]) -> ColumnSummary:
    row_count = sum(part.rows for part in parts)
    non_empty = [part for part in parts if part.count]
    if not non_empty:
        return ColumnSummary(row_count, 0, None, None, None, None)
    _, counts, lows, highs, means, variances = zip(*non_empty)
    mean = float(np.average(means, weights=counts))
    variance = float(
        np.average(variances + np.subtract(means, mean) ** 2, weights=counts)
    )
    return ColumnSummary(row_count, sum(counts), min(lows), max(highs), mean, variance)


def find_values_at_ranks(
    df: DataFrame,
    summaries: Mapping[str, ColumnSummary],
    ranks: Mapping[str, Iterable[int]],
) -> dict[str, list[float]]:
    """Return each column's finite values at the given ranks (1-based, ascending)."""
    if not ranks:
        return {}
    values = df.select(posexplode(array(*ranks)).alias("column", "value"))
    values = values.where(is_finite(col("value")))
    searches = {
        name: [
            _RankSearch(col_index, summaries[name].low, summaries[name].high, rank)
            for rank in target_ranks
        ]
        for col_index, (name, target_ranks) in enumerate(ranks.items())
    }
    while pending := {
        s for group in searches.values() for s in group if s.low < s.high
    }:
        narrowed = _narrow_searches(values, pending)
        searches = {
            name: [narrowed.get(s, s) for s in group]
            for name, group in searches.items()
        }
    return {name: [search.low for search in group] for name, group in searches.items()}


def _compute_histograms(
    values: DataFrame, spans: Sequence[tuple[int, float, float]]
) -> pd.DataFrame:
    """Return the count, minimum and maximum of each non-empty bin, sorted by span and bin."""
    # Scale by 0.5 if the span width would overflow (very large bounds of opposite sign).
    span_rows = [
        (span_id, col_index, low, high, 0.5 if math.isinf(high - low) else 1.0)
        for span_id, (col_index, low, high) in enumerate(spans)
    ]
    value, low, high = (col(name) * col("shrink") for name in ("value", "low", "high"))
    bins = (
        values.join(
            broadcast(create_local_df(values.sparkSession, span_rows, _SPAN_SCHEMA)),
            "column",
        )
        .where(col("value").between(col("low"), col("high")))
        .groupBy(
            "span", ((value - low) / (high - low) * NUM_BINS).cast("int").alias("bin")
        )
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return bins.toArrow().to_pandas().sort_values(["span", "bin"])


def _narrow_searches(
    values: DataFrame, searches: Iterable[_RankSearch]
) -> dict[_RankSearch, _RankSearch]:
    """Narrow each search to one bin in one pass. Searches over the same span share a histogram."""
    spans = sorted({search[:3] for search in searches})
    histograms = _compute_histograms(values, spans)
    narrowed = {}
    for search in searches:
        bins = histograms[histograms["span"] == spans.index(search[:3])]
        lower_bins = bins[bins["size"].cumsum() < search.rank]
        target_bin = bins.iloc[len(lower_bins)]
        rank = search.rank - int(lower_bins["size"].sum())
        narrowed[search] = _RankSearch(
            search.column, float(target_bin["low"]), float(target_bin["high"]), rank
        )
    return narrowed
