"""Data quality reports that identify misassigned sensors and faulty sensor clocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    struct,
    unix_timestamp,
    when,
)

from herdflow.functions.numbers import is_finite
from herdflow.functions.times import SECONDS_PER_HOUR
from herdflow.operators.layout import with_exchange_reuse

# Valid range of epoch seconds: smaller values predate any sensor, larger ones are milliseconds.
EARLIEST_SECONDS, LATEST_SECONDS = 1e9, 1e11
MAX_SECONDS_AHEAD = 300


def infer_sensor_assignments(readings: DataFrame) -> DataFrame:
    """Return the reading count and share, load time range and wearer flag per sensor and cow.

    The wearer is the cow with the most readings from the sensor, with ties broken by lowest id. A
    cow wearing several sensors indicates a replacement; a non-wearer row indicates a misassignment.
    """
    sensor_col = "sensor_id_transformed"
    reading_count = col("readings")
    pair_stats = with_exchange_reuse(
        readings.dropna(subset=[sensor_col, "cow_id"])
        .groupBy(sensor_col, "cow_id")
        .agg(
            count("*").alias("readings"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    sensor_stats = pair_stats.groupBy(sensor_col).agg(
        F.sum(reading_count).alias("total"),
        F.min(struct(-reading_count, "cow_id")).cow_id.alias("wearer"),
    )
    return pair_stats.join(sensor_stats, sensor_col).select(
        *pair_stats.columns,
        (reading_count / col("total")).alias("share_of_sensor"),
        (col("cow_id") == col("wearer")).alias("is_wearer"),
    )


def find_faulty_clocks(readings: DataFrame) -> DataFrame:
    """Return sensors with invalid timestamps, counting readings by their first matching fault."""
    epoch_seconds = col("timestamp")
    stamped_hour = floor(unix_timestamp("hour_ts") / SECONDS_PER_HOUR)
    fault_rules = {
        "in_milliseconds": epoch_seconds > LATEST_SECONDS,
        "never_set": epoch_seconds < EARLIEST_SECONDS,
        "ahead_of_loading": epoch_seconds
        > unix_timestamp("loaded_at") + MAX_SECONDS_AHEAD,
        "outside_stamped_hour": floor(epoch_seconds / SECONDS_PER_HOUR) != stamped_hour,
    }
    return (
        readings.filter(
            col("sensor_id_transformed").isNotNull() & is_finite(epoch_seconds)
        )
        .withColumn(
            "fault", coalesce(*(when(rule, name) for name, rule in fault_rules.items()))
        )
        .groupBy("sensor_id_transformed")
        .agg(
            count("*").alias("readings"),
            *(count_if(col("fault") == name).alias(name) for name in fault_rules),
            (count("fault") / count("*")).alias("faulty_share"),
        )
        .filter(col("faulty_share") > 0)
    )
