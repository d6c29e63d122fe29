"""Estimate each cow's fertility cycle and forecast the next fertile window.

A cow in heat has higher activity, higher temperature and lower rumination than her baseline. A
linear discriminant fitted on the fertility checks converts these deviations into evidence of heat
(a log-likelihood ratio) per cow-day. Each candidate cycle (length and phase) is scored by summing
the evidence on its expected heat days, which is robust to missing days and isolated false
positives.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    median,
    pmod,
    struct,
    when,
)

from herdflow.errors import NotEnoughDataError
from herdflow.functions.numbers import clamp
from herdflow.functions.times import day_of
from herdflow.operators import aggregates
from herdflow.operators.examples import (
    FERTILITY_INPUTS,
    fertility_pairs,
    filter_valid_checks,
)
from herdflow.schemas import FERTILE, NOT_FERTILE
from herdflow.sources.tables import materialize

# Cattle come into heat every 18 to 24 days, most often every 21, for about two days.
CYCLE_DAYS = range(18, 25)
USUAL_CYCLE_DAYS, CYCLE_DAYS_DEVIATION = 21, 2.0
HEAT_DAYS = 2
# Cap daily evidence so no single day determines the cycle, and decay it because cycles drift.
MAX_DAILY_EVIDENCE = 5.0
EVIDENCE_HALF_LIFE_DAYS = 60


def departures(cow_days: DataFrame) -> DataFrame:
    """Centre daily activity, temperature and rumination on each cow's median."""
    cow_window = Window.partitionBy("cow_id")
    centred_cols = (
        (F.col(name) - median(name).over(cow_window)).alias(name)
        for name in FERTILITY_INPUTS
    )
    return cow_days.select("cow_id", "day", *centred_cols)


def _heat_log_likelihood_ratio(centred_days: DataFrame, checks: DataFrame) -> Column:
    """Fit a linear discriminant and return the clamped log-likelihood ratio of heat to no heat."""
    input_cols = FERTILITY_INPUTS
    covariance = array(
        *(array(*(covar_pop(a, b) for b in input_cols)) for a in input_cols)
    )
    labelled_days = fertility_pairs(centred_days, checks)
    moments = labelled_days.groupBy("label").agg(
        count("*").alias("checks"),
        array(*map(avg, input_cols)).alias("mean"),
        covariance.alias("covariance"),
    )
    moments_by_label = {row.label: row for row in moments.collect()}
    if len(moments_by_label) < 2:
        raise NotEnoughDataError(
            "finding cycles needs both fertile and not_fertile checks"
        )
    heat = moments_by_label[FERTILE]
    no_heat = moments_by_label[NOT_FERTILE]
    pooled_cov = np.average(
        [heat.covariance, no_heat.covariance], 0, [heat.checks, no_heat.checks]
    )
    weights = np.linalg.pinv(pooled_cov) @ np.subtract(heat.mean, no_heat.mean)
    midpoint = float(weights @ np.add(heat.mean, no_heat.mean) / 2)
    log_ratio = (
        sum(F.col(name) * weight for name, weight in zip(input_cols, weights.tolist()))
        - midpoint
    )
    return clamp(log_ratio, MAX_DAILY_EVIDENCE)


def _evidence_per_cycle(daily_evidence: DataFrame) -> DataFrame:
    """Sum evidence per cow and candidate cycle (cycle length and days until the next heat)."""
    cycle_days = F.col("cycle_days")
    # Pad with zero-evidence days so every cycle appears, even with no data on its heat days.
    padding = (
        daily_evidence.select("cow_id")
        .distinct()
        .select("cow_id", explode(lit(list(range(max(CYCLE_DAYS))))), lit(0.0))
    )
    return (
        daily_evidence.union(padding)
        .repartition("cow_id")
        .withColumn("cycle_days", explode(lit(list(CYCLE_DAYS))))
        .withColumn("day_of_heat", explode(lit(list(range(HEAT_DAYS)))))
        .withColumn(
            "wait", cycle_days - pmod(F.col("age") + F.col("day_of_heat"), cycle_days)
        )
        .groupBy("cow_id", "cycle_days", "wait")
        .agg(F.sum("evidence").alias("support"))
    )


def forecast_cycles(
    centred_days: DataFrame, checks: DataFrame, as_of: date
) -> DataFrame:
    """Return one forecast per cow from the output of ``departures`` up to ``as_of``.

    ``next_fertile_from`` and ``next_fertile_to`` span the most likely heat starting after
    ``as_of``, ``confidence`` is the probability of that start date, and ``cycle_days`` and
    ``last_heat_day`` describe the most likely cycle for it. All are null for a cow with no
    evidence of heat. ``centred_days`` should be materialized.
    """
    age = datediff(lit(as_of), "day")
    evidence = _heat_log_likelihood_ratio(centred_days, checks) * F.pow(
        0.5, age / EVIDENCE_HALF_LIFE_DAYS
    )
    daily_evidence = centred_days.select(
        "cow_id", age.alias("age"), evidence.alias("evidence")
    )
    log_prior = (
        -(((F.col("cycle_days") - USUAL_CYCLE_DAYS) / CYCLE_DAYS_DEVIATION) ** 2) / 2
    )
    candidate_starts = (
        _evidence_per_cycle(daily_evidence)
        .withColumn("odds", exp(F.col("support") + log_prior))
        .groupBy("cow_id", "wait")
        .agg(
            F.sum("odds").alias("odds"),
            F.max(struct("odds", "cycle_days", "support")).alias("cycle"),
        )
    )
    next_heat_start = date_add(lit(as_of), F.col("best.wait"))
    forecast_cols = {
        "cycle_days": F.col("best.cycle.cycle_days"),
        "last_heat_day": date_sub(next_heat_start, F.col("best.cycle.cycle_days")),
        "next_fertile_from": next_heat_start,
        "next_fertile_to": date_add(next_heat_start, HEAT_DAYS - 1),
        "confidence": F.col("best.odds") / F.col("total"),
    }
    is_cycling = F.col("best.cycle.support") > 0
    return (
        candidate_starts.groupBy("cow_id")
        .agg(
            F.max(struct("odds", "wait", "cycle")).alias("best"),
            F.sum("odds").alias("total"),
        )
        .select(
            "cow_id",
            *(when(is_cycling, col).alias(name) for name, col in forecast_cols.items())
        )
    )


def forecast(
    readings: DataFrame, checks: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Run ``forecast_cycles`` on the readings and checks up to and including ``as_of``.

    ``as_of`` defaults to the herd's latest day. Readings timestamped after their load time come
    from a faulty clock and are dropped, so they can't push that default into the future.
    """
    readings = readings.filter(F.col("hour_ts") <= F.col("loaded_at"))
    if as_of:
        readings = readings.filter(day_of("hour_ts") <= lit(as_of))
    centred_days = materialize(
        departures(aggregates.daily(aggregates.hourly(readings))), "departures"
    )
    return forecast_cycles(
        centred_days, checks, as_of or centred_days.agg(F.max("day")).first()[0]
    )


def score_forecasts(forecasts: DataFrame, checks: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of fertile checks within the shortest cycle length after ``as_of``.

    Returns one row per ``timing``: in the forecast window, one day off, further off or no forecast.
    """
    day = F.col("day")
    days_outside = greatest(
        datediff("next_fertile_from", day), datediff(day, "next_fertile_to")
    )
    timing = (
        when(days_outside.isNull(), "no_forecast")
        .when(days_outside <= 0, "forecast_days")
        .when(days_outside == 1, "one_day_off")
        .otherwise("other_days")
    )
    return (
        filter_valid_checks(checks)
        .filter(datediff(day, lit(as_of)).between(1, min(CYCLE_DAYS)))
        .join(forecasts, "cow_id", "left")
        .groupBy(timing.alias("timing"))
        .agg(
            count("*").alias("checks"),
            count_if(F.col("label") == FERTILE).alias("fertile"),
        )
        .withColumn("fertile_share", F.col("fertile") / F.col("checks"))
    )
