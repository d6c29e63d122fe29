"""The end-to-end pipeline from the topic to features and predictions.

Every stage up to the feature table is incremental, so no reading is processed twice. The models
overwrite their own output. The pipeline can therefore be interrupted at any point and restarted
with the same arguments.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from herdflow.ml.models import FERTILITY, HEALTH, MILK
from herdflow.plans.features import process_new_loads, open_feature_table
from herdflow.plans.predictions import open_prediction_table, run_daily
from herdflow.schemas import BIGINT, STRING
from herdflow.sources.day_table import DayPartitionedTable
from herdflow.sources.feature_store import FeatureStore
from herdflow.sources.landing import LandingZone
from herdflow.sources.ndjson import stream_batch_files
from herdflow.sources.tables import AppendTable, union_tables
from herdflow.streaming.ingest import land_topic, load_files

_EARLIER_READINGS = "earlier"


def _land_and_load(topic: DataFrame, root: str) -> tuple[LandingZone, AppendTable]:
    landing_zone = land_topic(topic, f"{root}/landing")
    return landing_zone, load_files(
        stream_batch_files(landing_zone.manifest), f"{root}/warehouse"
    )


def _update_features(readings: AppendTable, root: str) -> DayPartitionedTable:
    process_new_loads(readings, FeatureStore(readings.spark, f"{root}/features"))
    return open_feature_table(readings.spark, f"{root}/features")


def topic_to_features(topic: DataFrame, root: str) -> DayPartitionedTable:
    """Land a stream of messages, load the batch files and update the feature table."""
    _, readings = _land_and_load(topic, root)
    return _update_features(readings, root)


def run_daily_flow(
    topic: DataFrame,
    historical_readings: DataFrame,
    checks: DataFrame,
    root: str,
    day: date,
    retrain: bool = True,
) -> DataFrame:
    """Run every stage for one day and return the stored row count per stage.

    The readings table is seeded from ``historical_readings`` on the first run only.
    """
    landing_zone, readings = _land_and_load(topic, root)
    if _EARLIER_READINGS not in readings.loads():
        null_lineage = {
            "file_path": lit(None).cast(STRING),
            "line_no": lit(None).cast(BIGINT),
        }
        readings.write_load(
            _EARLIER_READINGS, historical_readings.withColumns(null_lineage)
        )
    features = _update_features(readings, root)
    run_daily(features, checks, root, day, retrain)

    spark = topic.sparkSession
    stage_outputs = {
        "accepted": landing_zone.accepted.read(),
        "quarantined": landing_zone.quarantine.read(),
        "readings": readings.read(),
        "features": features.read(),
        "health_predictions": open_prediction_table(spark, root, HEALTH).read([day]),
        "milk_predictions": open_prediction_table(spark, root, MILK).read([day]),
        "fertility_predictions": open_prediction_table(spark, root, FERTILITY).read(
            [day]
        ),
    }
    row_count = count("*").alias("row_count")
    return union_tables(
        "stage", {stage: df.agg(row_count) for stage, df in stage_outputs.items()}
    )
