"""Median imputation followed by standard scaling.

``pyspark.ml`` has both steps, but its imputer uses an approximate median and its scaler uses the
sample standard deviation. This implementation uses the exact median and the population standard
deviation, and persists its parameters as a table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from herdflow.errors import NotEnoughDataError
from herdflow.functions.numbers import finite_or_null, snap_to_zero
from herdflow.operators.order_statistics import (
    ColumnSummary,
    summarize,
    summarize_with_medians,
    find_values_at_ranks,
)
from herdflow.schemas import BIGINT, DOUBLE, MEASURES, STRING, build_schema
from herdflow.sources.tables import read_parquet, create_local_df, write_parquet

# Maximum rank error of an approximate median, as a fraction of the value count.
MEDIAN_RANK_ERROR = 0.001

_PARAMETERS_SCHEMA = build_schema(
    feature=STRING,
    row_count=BIGINT,
    missing_count=BIGINT,
    median=DOUBLE,
    mean=DOUBLE,
    std=DOUBLE,
)


class FeatureScale(NamedTuple):
    """A measure's median, and its mean and standard deviation after median imputation."""

    feature: str
    row_count: int
    missing_count: int
    median: float | None
    mean: float | None
    std: float | None


def _scale_after_imputation(
    feature: str, summary: ColumnSummary, median: float | None
) -> FeatureScale:
    """Derive the post-imputation scaling parameters from a column summary.

    The imputed column is a mixture of the finite values and a constant, so no extra scan is needed.
    """
    missing_count = summary.rows - summary.count
    if not summary.count:
        return FeatureScale(feature, summary.rows, missing_count, None, None, None)
    if summary.low == summary.high:
        return FeatureScale(feature, summary.rows, missing_count, median, median, 0.0)
    missing_fraction = missing_count / summary.rows
    delta = median - summary.mean
    variance = (1 - missing_fraction) * (
        summary.variance + missing_fraction * delta * delta
    )
    mean = summary.mean + missing_fraction * delta
    return FeatureScale(
        feature, summary.rows, missing_count, median, mean, math.sqrt(variance)
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler. Treats null, NaN and infinite values as missing; matches columns by name."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, measures: Sequence[str] = MEASURES) -> Self:
        """Fit with exact medians, averaging the two middle values when the count is even."""
        summaries = summarize(df, measures)
        ranks = {
            name: ((summary.count + 1) // 2, summary.count // 2 + 1)
            for name, summary in summaries.items()
            if summary.count
        }
        middle_values = find_values_at_ranks(df, summaries, ranks)
        medians = {
            name: lower / 2 + upper / 2
            for name, (lower, upper) in middle_values.items()
        }
        return cls(
            tuple(
                _scale_after_imputation(m, summaries[m], medians.get(m))
                for m in measures
            )
        )

    @classmethod
    def fit_approximately(
        cls, df: DataFrame, measures: Sequence[str] = MEASURES
    ) -> Self:
        """Fit in a single pass, using approximate medians with bounded rank error."""
        stats = summarize_with_medians(df, measures, MEDIAN_RANK_ERROR)
        return cls(
            tuple(_scale_after_imputation(name, *stats[name]) for name in measures)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved scaler from Parquet."""
        return cls(
            tuple(
                FeatureScale(*row)
                for row in read_parquet(spark, path, _PARAMETERS_SCHEMA).collect()
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters to Parquet, overwriting any existing ones."""
        write_parquet(self.parameters(spark).coalesce(1), path)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per measure."""
        return create_local_df(spark, self.scales, _PARAMETERS_SCHEMA)

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute missing measures with their medians and count them per row in ``filled_count``."""
        if unfitted := [scale.feature for scale in self.scales if scale.median is None]:
            raise NotEnoughDataError(
                f"no finite value to fit on for: {', '.join(unfitted)}"
            )
        finite_cols = {
            scale: finite_or_null(col(scale.feature)) for scale in self.scales
        }
        imputed_cols = {
            s.feature: coalesce(value, lit(s.median))
            for s, value in finite_cols.items()
        }
        filled_count = sum(value.isNull().cast("int") for value in finite_cols.values())
        return df.withColumns({**imputed_cols, "filled_count": filled_count})

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and standardise the measures. Those constant at fit time are only centred."""
        scaled_cols = {
            scale.feature: snap_to_zero(
                (col(scale.feature) - scale.mean) / (scale.std or 1.0)
            )
            for scale in self.scales
        }
        return self.impute(df).drop("filled_count").withColumns(scaled_cols)
