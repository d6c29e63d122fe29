"""Daily drift of predicted labels and sensor distributions relative to a baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    date_add,
    least,
    lit,
    transform,
    when,
    zip_with,
)

from herdflow.functions.numbers import is_finite
from herdflow.functions.times import day_of, time_literal
from herdflow.operators import predictions
from herdflow.operators.layout import with_exchange_reuse
from herdflow.operators.order_statistics import summarize, find_values_at_ranks
from herdflow.schemas import MEASURES

BASELINE_DAYS = 7
PSI_BINS = 10
# Added to every bin count to avoid log(0) for empty bins.
PSI_SMOOTHING = 0.5


def label_shares(log: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Compute each model's daily label shares and their total variation distance from the baseline.

    The baseline is the label distribution over the model's first ``baseline_days``.
    """
    group_keys = ("model_name", "day", "predicted_label")
    count = col("predictions")
    counts = with_exchange_reuse(
        predictions.get_latest_labels(log.filter(col("model_name").isNotNull()))
        .withColumn("day", day_of("feature_hour"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("predictions"))
    )
    days, labels = (
        counts.select("model_name", name).distinct() for name in group_keys[1:]
    )
    zero_counts = days.join(labels, "model_name").withColumn("predictions", lit(0))

    def sum_over(column: str, *partition_keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy("model_name", *partition_keys))

    first_day = F.min("day").over(Window.partitionBy("model_name"))
    baseline_count = when(
        col("day") < date_add(first_day, baseline_days), count
    ).otherwise(0)
    return (
        counts.unionByName(zero_counts)
        .groupBy(*group_keys)
        .agg(F.sum(count).alias("predictions"))
        .withColumn("early", baseline_count)
        .withColumn("share", count / sum_over("predictions", "day"))
        .withColumn(
            "baseline_share", sum_over("early", "predicted_label") / sum_over("early")
        )
        .withColumn("gap", F.abs(col("share") - col("baseline_share")))
        .withColumn("drift", least(sum_over("gap", "day") / 2, lit(1.0)))
        .drop("early", "gap")
    )


def _decile_boundaries(baseline: DataFrame) -> dict[str, list[float]]:
    """Compute the exact decile boundaries for each measure that has finite values."""
    summaries = summarize(baseline, MEASURES)
    ranks = {
        name: [-(-decile * summary.count // PSI_BINS) for decile in range(1, PSI_BINS)]
        for name, summary in summaries.items()
        if summary.count
    }
    return find_values_at_ranks(baseline, summaries, ranks)


def population_stability(readings: DataFrame, baseline_end: date) -> DataFrame:
    """Compute the population stability index (PSI) per measure and day from ``baseline_end`` on.

    Readings before ``baseline_end`` form the baseline, whose deciles define the bins.
    """
    is_baseline = col("hour_ts") < time_literal(baseline_end)
    boundaries = _decile_boundaries(readings.filter(is_baseline))

    def assign_bin(name: str) -> Column:
        value = col(name)
        exceeds_boundary = (
            (value > boundary).cast("int") for boundary in boundaries.get(name, ())
        )
        return when(is_finite(value), sum(exceeds_boundary, lit(0))).alias(name)

    # A null day identifies the baseline histogram.
    bin_counts = (
        when(col("bin") == i, col("count")).otherwise(0) for i in range(PSI_BINS)
    )
    histograms = (
        readings.filter(col("hour_ts").isNotNull())
        .select(
            when(~is_baseline, day_of("hour_ts")).alias("day"),
            *map(assign_bin, MEASURES)
        )
        .unpivot("day", list(MEASURES), "feature", "bin")
        .filter(col("bin").isNotNull())
        .groupBy("feature", "day", "bin")
        .count()
        .groupBy("feature", "day")
        .agg(
            F.sum("count").alias("value_count"),
            array(*map(F.sum, bin_counts)).alias("counts"),
        )
    )
    smoothed_total = col("value_count") + PSI_SMOOTHING * PSI_BINS
    shares = transform("counts", lambda count: (count + PSI_SMOOTHING) / smoothed_total)
    baseline_shares = F.max(when(col("day").isNull(), col("shares")))
    psi_terms = zip_with("shares", "baseline", lambda p, q: (p - q) * F.log(p / q))
    return (
        histograms.withColumn("shares", shares)
        .withColumn("baseline", baseline_shares.over(Window.partitionBy("feature")))
        .dropna(subset=["day", "baseline"])
        .withColumn("psi", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term))
        .select("feature", "day", "value_count", "psi")
    )
