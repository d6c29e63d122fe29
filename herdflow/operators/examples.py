"""Labelled training examples for the milk and fertility models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_add, lead, lower, trim, when

from herdflow.functions.times import day_of
from herdflow.schemas import FERTILITY_LABELS

MILK_INPUTS = ("daily_avg_rumination", "daily_avg_temp")
FERTILITY_INPUTS = ("daily_avg_activity", "daily_avg_temp", "daily_avg_rumination")


def with_next_day_yield(cow_days: DataFrame) -> DataFrame:
    """Add each cow's milk yield on the next calendar day, or null if that day is missing."""
    cow_window = Window.partitionBy("cow_id").orderBy("day")
    has_next_day = lead("day").over(cow_window) == date_add("day", 1)
    next_yield = when(has_next_day, lead("daily_avg_milk_yield").over(cow_window))
    return cow_days.withColumn("next_day_milk_yield", next_yield)


def milk_pairs(cow_days: DataFrame) -> DataFrame:
    """Label daily rumination and temperature with the next day's yield, dropping null labels."""
    labelled = with_next_day_yield(cow_days).filter(
        col("next_day_milk_yield").isNotNull()
    )
    return labelled.select("cow_id", "day", *MILK_INPUTS, "next_day_milk_yield")


def filter_valid_checks(checks: DataFrame) -> DataFrame:
    """Keep checks with a cow ID, a timestamp and a valid result, adding ``day`` and ``label``."""
    return (
        checks.dropna(subset=["cow_id", "checked_at"])
        .withColumn("label", lower(trim("fertility_status")))
        .filter(col("label").isin(*FERTILITY_LABELS))
        .select(
            "check_id",
            "cow_id",
            "checked_at",
            day_of("checked_at").alias("day"),
            "label",
        )
    )


def fertility_pairs(cow_days: DataFrame, checks: DataFrame) -> DataFrame:
    """Join each valid check to the cow's activity, temperature and rumination on that day."""
    return (
        filter_valid_checks(checks)
        .join(cow_days, ["cow_id", "day"])
        .select("check_id", "cow_id", "day", "label", *FERTILITY_INPUTS)
    )
