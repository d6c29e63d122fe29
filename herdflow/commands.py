"""Job entry points for schedulers and the CLI.

Path arguments accept any location accessible to Spark. A message ``source`` or ``sink`` is either
``kafka://<servers>`` or a Parquet table.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from herdflow.ml.models import History
from herdflow.ml.retraining import retrain_degraded
from herdflow.ml.tuning import DEPTHS, tune_depths
from herdflow.operators import messages
from herdflow.plans import clustering, flow, predictions, runs, sensors
from herdflow.plans import features as feature_jobs
from herdflow.plans import ingest as ingest_jobs
from herdflow.plans import readings as reading_jobs
from herdflow.queries.catalog import QUERIES
from herdflow.schemas import (
    COMMIT_SCHEMA,
    FERTILITY_CHECK_SCHEMA,
    HEALTH_TOPIC,
    LOGGED_PREDICTION_SCHEMA,
    SENSOR_TOPIC,
    SENSOR_TYPE_SCHEMA,
    STORED_READING_SCHEMA,
)
from herdflow.sources import topics
from herdflow.sources.feature_store import FeatureStore
from herdflow.sources.landing import RECORDS_PER_BATCH, IngestCounts
from herdflow.sources.ndjson import stream_batch_folder
from herdflow.sources.tables import (
    AppendTable,
    read_parquet,
    stream_parquet,
    write_parquet,
)
from herdflow.streaming import aggregates as aggregate_streams
from herdflow.streaming import closed_windows
from herdflow.streaming import health as health_streams
from herdflow.streaming import ingest as ingest_streams

_READING_STREAMS = {
    "hourly": aggregate_streams.maintain_hourly,
    "six-hourly": aggregate_streams.maintain_six_hourly,
    "hourly-with-deadline": aggregate_streams.maintain_hourly_with_deadline,
    "closed-hours": closed_windows.emit_closed_hours,
    "closed-six-hours": closed_windows.emit_closed_six_hours,
    "drop-alerts": health_streams.maintain_drop_alerts,
}
_TOPIC_STREAMS = {
    "counters": ingest_streams.count_messages,
    "first-deliveries": ingest_streams.deduplicate_topic,
}


def ingest(
    spark: SparkSession, source: str, output: str, topic: str = SENSOR_TOPIC
) -> IngestCounts:
    """Land a topic's new messages as NDJSON batch files, and quarantine rejected messages."""
    return ingest_streams.land_topic(
        topics.read_topic_stream(spark, source, topic), output
    ).counts()


def ingest_runs(
    spark: SparkSession,
    source: str,
    output: str,
    state: str | None = None,
    topic: str = SENSOR_TOPIC,
    run_size: int = runs.RECORDS_PER_RUN,
    batch_size: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Write a topic's unread messages as runs of numbered files, and load them as readings.

    Offsets and run numbers are stored in the state directory, by default <output>/_state.
    """
    topic_log = topics.open_topic(spark, source, topic)
    state = state or f"{output}/_state"
    manifest = runs.ingest_in_runs(topic_log, state, output, run_size, batch_size)
    runs.load_runs(spark, output)
    return manifest.orderBy("run_no", "batch_no", ascending=False)


def ingest_from_commits(
    spark: SparkSession,
    source: str,
    commits: str,
    group: str,
    output: str,
    topic: str = SENSOR_TOPIC,
) -> DataFrame:
    """Resume ingestion from a consumer group's committed offsets, and commit the new offsets."""
    topic_log = topics.open_topic(spark, source, topic)
    committed = read_parquet(spark, commits, COMMIT_SCHEMA)
    return ingest_jobs.resume_from_commits(topic_log, committed, output, group)


def peek(
    spark: SparkSession, source: str, topic: str = HEALTH_TOPIC, limit: int = 10
) -> DataFrame:
    """Show the first messages of a topic."""
    return messages.peek(topics.open_topic(spark, source, topic).first(limit))


def publish(
    spark: SparkSession, readings: str, sink: str, topic: str = SENSOR_TOPIC
) -> ingest_jobs.PublishCounts:
    """Replay stored readings as JSON messages."""
    return ingest_jobs.publish(
        read_parquet(spark, readings, STORED_READING_SCHEMA), sink, topic
    )


def validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the .ndjson files in a folder (non-recursive). Invalid files are listed first."""
    return reading_jobs.validate_folder(spark, folder).orderBy("is_valid", "file_path")


def load(spark: SparkSession, folder: str, output: str) -> None:
    """Append new batch files from a folder to <output>/readings."""
    ingest_streams.load_files(
        stream_batch_folder(spark, folder, f"{output}/files"), output
    )


def merge(
    spark: SparkSession, readings: str, folder: str, delivery: str, output: str
) -> None:
    """Upsert a named delivery of batch files into <output>/readings, a copy of the readings."""
    files = reading_jobs.read_delivery_files(spark, folder)
    readings_df = read_parquet(spark, readings, STORED_READING_SCHEMA)
    reading_jobs.merge_delivery(readings_df, files, output, delivery)


def deduplicate(spark: SparkSession, readings: str, output: str) -> None:
    """Write the latest version of each reading to <output>/readings."""
    reading_jobs.deduplicate(
        read_parquet(spark, readings, STORED_READING_SCHEMA), output
    )


def build_features(
    spark: SparkSession, readings: str, output: str, rollups: bool = False
) -> None:
    """Write the hourly feature table, optionally with the six-hour and daily rollups."""
    build = (
        feature_jobs.build_multi_grain_features
        if rollups
        else feature_jobs.build_features
    )
    build(read_parquet(spark, readings, STORED_READING_SCHEMA), output)


def refresh_features(
    spark: SparkSession,
    readings: str,
    output: str,
    loaded_before: datetime | None = None,
) -> str | None:
    """Create a feature table, or update it with the readings loaded since the last refresh.

    Progress is tracked per load for tables written by the load command, otherwise by load time.
    """
    store = FeatureStore(spark, output)
    table = AppendTable(spark, readings, STORED_READING_SCHEMA)
    if not table.loads():
        readings_df = read_parquet(spark, readings, STORED_READING_SCHEMA)
        return feature_jobs.refresh_features(readings_df, store, loaded_before)
    if loaded_before:
        raise ValueError(
            f"{readings} is followed load by load, so it takes no time limit"
        )
    return feature_jobs.process_new_loads(table, store)


def _read_all_messages(spark: SparkSession, source: str, topic: str) -> DataFrame:
    topic_log = topics.open_topic(spark, source, topic)
    return topic_log.read(topic_log.extent())


def sensor_features(
    spark: SparkSession,
    source: str,
    sensor_types: str,
    output: str,
    topic: str = SENSOR_TOPIC,
) -> None:
    """Write the features and scaler for the sensors enabled in the configuration."""
    sensor_config = read_parquet(spark, sensor_types, SENSOR_TYPE_SCHEMA)
    sensors.build_features(
        _read_all_messages(spark, source, topic), sensor_config, output
    )


def sensor_clusters(
    spark: SparkSession,
    source: str,
    sensor_types: str,
    model: str,
    output: str,
    topic: str = SENSOR_TOPIC,
) -> None:
    """Cluster cow-hours on the sensors enabled in the configuration, and save the model."""
    sensor_config = read_parquet(spark, sensor_types, SENSOR_TYPE_SCHEMA)
    sensors.cluster(
        _read_all_messages(spark, source, topic), sensor_config, model, output
    )


def follow_files(spark: SparkSession, readings: str, folder: str, output: str) -> None:
    """Incrementally update <output>/features from stored readings and a folder's batch files."""
    readings_df = read_parquet(spark, readings, STORED_READING_SCHEMA)
    files = stream_batch_folder(spark, folder, f"{output}/files")
    health_streams.maintain_features(readings_df, files, output)


def follow_readings(
    spark: SparkSession, job: Literal[*_READING_STREAMS], readings: str, output: str
) -> None:
    """Incrementally update aggregates or alerts from new files in a readings table."""
    _READING_STREAMS[job](
        stream_parquet(spark, readings, STORED_READING_SCHEMA), output
    )


def follow_topic(
    spark: SparkSession,
    job: Literal[*_TOPIC_STREAMS],
    source: str,
    output: str,
    topic: str = SENSOR_TOPIC,
) -> None:
    """Incrementally update the ingestion counters or the deduplicated readings from a topic."""
    _TOPIC_STREAMS[job](topics.read_topic_stream(spark, source, topic), output)


def export_input(spark: SparkSession, readings: str, output: str) -> None:
    """Export readings as the NDJSON input for the scale command."""
    clustering.export_input(
        read_parquet(spark, readings, STORED_READING_SCHEMA), output
    )


def scale(spark: SparkSession, data: str, scaler: str, output: str) -> None:
    """Impute and standardise exported readings, and save the fitted scaler."""
    clustering.scale(spark, data, output, scaler)


def cluster(spark: SparkSession, data: str, model: str, output: str) -> None:
    """Cluster scaled readings, selecting k by silhouette score, and save the model."""
    clustering.cluster(spark, data, model, output)


def assign(
    spark: SparkSession, readings: str, scaler: str, model: str, output: str
) -> None:
    """Assign readings to clusters with a saved scaler and model."""
    clustering.assign(
        read_parquet(spark, readings, STORED_READING_SCHEMA), scaler, model, output
    )


def daily_models(
    spark: SparkSession,
    day: date,
    features: str,
    checks: str,
    root: str,
    retrain: bool = True,
) -> None:
    """Run the three prediction models for one day. Models and tables are stored under root."""
    table = feature_jobs.open_feature_table(spark, features)
    predictions.run_daily(
        table, read_parquet(spark, checks, FERTILITY_CHECK_SCHEMA), root, day, retrain
    )


def daily_flow(
    spark: SparkSession,
    day: date,
    source: str,
    readings: str,
    checks: str,
    root: str,
    retrain: bool = True,
    topic: str = SENSOR_TOPIC,
) -> DataFrame:
    """Run the daily pipeline from topic ingestion to predictions, and report counts per stage."""
    readings_df = read_parquet(spark, readings, STORED_READING_SCHEMA)
    labels = read_parquet(spark, checks, FERTILITY_CHECK_SCHEMA)
    topic_stream = topics.read_topic_stream(spark, source, topic)
    return flow.run_daily_flow(topic_stream, readings_df, labels, root, day, retrain)


def score_topic(
    spark: SparkSession, source: str, root: str, output: str, topic: str = SENSOR_TOPIC
) -> None:
    """Score a topic's cow-hours with the health model saved under root."""
    model_store = predictions.open_model_store(spark, root)
    health_streams.score_topic(
        topics.read_topic_stream(spark, source, topic), model_store, output
    )


def retrain_on_drift(
    spark: SparkSession, features: str, checks: str, log: str, root: str
) -> DataFrame:
    """Retrain the models whose logged predictions have degraded, and promote those that improve."""
    table = feature_jobs.open_feature_table(spark, features)
    history = History.of_features(
        table.read(), read_parquet(spark, checks, FERTILITY_CHECK_SCHEMA)
    )
    prediction_log = read_parquet(spark, log, LOGGED_PREDICTION_SCHEMA)
    return retrain_degraded(
        history, prediction_log, predictions.open_model_store(spark, root)
    )


def tune_models(
    spark: SparkSession,
    cutoff: date,
    features: str,
    checks: str,
    root: str,
    depths: Sequence[int] = DEPTHS,
) -> DataFrame:
    """Tune each model's tree depth by cross-validation, and save the refitted models."""
    table = feature_jobs.open_feature_table(spark, features)
    history = History.of_features(
        table.read(), read_parquet(spark, checks, FERTILITY_CHECK_SCHEMA)
    )
    return tune_depths(
        history, predictions.open_model_store(spark, root), cutoff, depths
    )


def upsert_predictions(spark: SparkSession, log: str, name: str, output: str) -> None:
    """Upsert a named load of logged predictions into one table per model."""
    tables = predictions.open_current_prediction_tables(spark, output)
    predictions.upsert_prediction_load(
        tables, name, read_parquet(spark, log, LOGGED_PREDICTION_SCHEMA)
    )


def export_predictions(spark: SparkSession, log: str, output: str) -> None:
    """Write each model's current predictions as NDJSON."""
    prediction_log = read_parquet(spark, log, LOGGED_PREDICTION_SCHEMA)
    predictions.export_labels(prediction_log, output)
    predictions.export_milk_forecasts(prediction_log, output)


def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    data_dir: str,
    output: str | None = None,
) -> DataFrame:
    """Run a predefined query on a folder of tables, and optionally write its result as Parquet."""
    result = QUERIES[name](spark, data_dir)
    return write_parquet(result, output) if output else result


COMMANDS = (
    ingest,
    ingest_runs,
    ingest_from_commits,
    peek,
    publish,
    validate,
    load,
    merge,
    deduplicate,
    build_features,
    refresh_features,
    sensor_features,
    sensor_clusters,
    follow_files,
    follow_readings,
    follow_topic,
    export_input,
    scale,
    cluster,
    assign,
    daily_models,
    daily_flow,
    score_topic,
    retrain_on_drift,
    tune_models,
    upsert_predictions,
    export_predictions,
    query,
)
