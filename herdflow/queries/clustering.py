"""Feature scaling and clustering queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from herdflow.functions.times import time_literal
from herdflow.ml import cluster_reports, kmeans, silhouette
from herdflow.ml.scaler import Scaler
from herdflow.operators.layout import spread
from herdflow.plans import clustering, sensors
from herdflow.queries.defaults import CUTOFF_TIME
from herdflow.queries.inputs import compute_feature_rows, read_sensor_topic
from herdflow.schemas import FLAGS, MEASURES, MODEL_INPUT_SCHEMA
from herdflow.sources.ndjson import should_compress, read_ndjson, write_ndjson
from herdflow.sources.storage import new_work_folder
from herdflow.sources.tables import materialize, read_table

# Initial centroids for low, normal and high activity. All other features are at the scaled mean (0).
ACTIVITY_CENTRES = tuple(
    tuple(level if name == "activity_level" else 0.0 for name in kmeans.COORDINATES)
    for level in (-1.0, 0.0, 1.0)
)


def _read_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings").select(*MODEL_INPUT_SCHEMA.names)


def _scale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    input_df = _read_model_input(spark, data_dir)
    return Scaler.fit(input_df).transform(input_df)


def _split_by_load_time(
    spark: SparkSession, data_dir: str, loaded_before: datetime
) -> tuple[DataFrame, DataFrame]:
    readings_df = read_table(spark, data_dir, "readings")
    is_before_cutoff = col("loaded_at") < time_literal(loaded_before)
    return readings_df.filter(is_before_cutoff), readings_df.filter(~is_before_cutoff)


def export_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nine-column NDJSON input for the scaling job and read it back."""
    output_dir = new_work_folder(spark, "model-input")
    clustering.export_input(read_table(spark, data_dir, "readings"), output_dir)
    return read_ndjson(spark, output_dir, MODEL_INPUT_SCHEMA)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the NDJSON scaling job and return readings with imputed, standardised measures."""
    work_dir = new_work_folder(spark, "scaling")
    clustering.export_input(
        read_table(spark, data_dir, "readings"), f"{work_dir}/input"
    )
    clustering.scale(
        spark, f"{work_dir}/input", f"{work_dir}/scaled", f"{work_dir}/scaler"
    )
    return read_ndjson(spark, f"{work_dir}/scaled", MODEL_INPUT_SCHEMA)


def scaler_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler; return each measure's exact median, mean and standard deviation."""
    scaler = Scaler.fit(read_table(spark, data_dir, "readings"))
    scaler.save(spark, new_work_folder(spark, "scaler"))
    return scaler.parameters(spark)


def scaler_parameters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaler parameters in a single pass using approximate medians."""
    return Scaler.fit_approximately(read_table(spark, data_dir, "readings")).parameters(
        spark
    )


def impute_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with their medians, keeping the original units."""
    readings_df = read_table(spark, data_dir, "readings")
    input_df = readings_df.select(
        "cow_id", "timestamp", "hour_ts", *MEASURES, "is_ruminating"
    )
    return Scaler.fit(input_df).impute(input_df)


def apply_stored_scaler(
    spark: SparkSession, data_dir: str, loaded_before: datetime = CUTOFF_TIME
) -> DataFrame:
    """Fit and save a scaler on historical readings, then reload it to scale new readings."""
    train_df, new_df = _split_by_load_time(spark, data_dir, loaded_before)
    scaler_dir = new_work_folder(spark, "scaler")
    Scaler.fit(train_df).save(spark, scaler_dir)
    return Scaler.load(spark, scaler_dir).transform(
        new_df.select(*MODEL_INPUT_SCHEMA.names)
    )


def cluster_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the scaled readings, selecting k from 2 to 10 by silhouette score."""
    scaled_df = _scale_readings(spark, data_dir)
    work_dir = new_work_folder(spark, "clustering")
    write_ndjson(
        spread(scaled_df), f"{work_dir}/scaled", compress=should_compress(scaled_df)
    )
    return clustering.cluster(
        spark, f"{work_dir}/scaled", f"{work_dir}/model", f"{work_dir}/clusters"
    )


def kmeans_sweep_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids, inertia and silhouette score for k from 2 to 10, flagging the best k."""
    candidates = kmeans.sweep_k(kmeans.as_points(_scale_readings(spark, data_dir)))
    return cluster_reports.scores_table(spark, candidates)


def kmeans_refine_centres(
    spark: SparkSession,
    data_dir: str,
    start: Sequence[Sequence[float]] = ACTIVITY_CENTRES,
    iterations: int = 20,
) -> DataFrame:
    """Retrain k-means on all readings, warm-starting from ``start`` to keep cluster IDs stable."""
    fit = kmeans.refine_centres(
        kmeans.as_points(_scale_readings(spark, data_dir)), start, iterations
    )
    return cluster_reports.centres_table(spark, fit)


def assign_fresh_readings_to_clusters(
    spark: SparkSession, data_dir: str, loaded_before: datetime = CUTOFF_TIME
) -> DataFrame:
    """Assign new readings to clusters using a saved scaler and model fitted on historical data."""
    train_df, new_df = _split_by_load_time(spark, data_dir, loaded_before)
    work_dir = new_work_folder(spark, "assignment")
    scaler, model = clustering.fit_models(train_df)
    scaler.save(spark, f"{work_dir}/scaler")
    model.save(spark, f"{work_dir}/model")
    return clustering.assign(
        new_df, f"{work_dir}/scaler", f"{work_dir}/model", f"{work_dir}/clusters"
    )


def cluster_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of readings across clusters for each health status."""
    readings_df = read_table(spark, data_dir, "readings")
    scaler, model = clustering.fit_models(readings_df)
    assignments_df = model.assign(kmeans.as_points(scaler.transform(readings_df)))
    features_df = compute_feature_rows(spark, data_dir)
    return cluster_reports.clusters_by_status(
        assignments_df, features_df, len(model.centres)
    )


def configured_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, rollups, herd benchmark and scaled value per cow-hour and enabled sensor."""
    sensor_types_df = read_table(spark, data_dir, "sensor_types")
    work_dir = new_work_folder(spark, "sensors")
    return sensors.build_features(
        read_sensor_topic(spark, data_dir), sensor_types_df, work_dir
    ).read()


def configured_sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cow-hours using the enabled sensors as features."""
    sensor_types_df = read_table(spark, data_dir, "sensor_types")
    work_dir = new_work_folder(spark, "sensors")
    messages_df = read_sensor_topic(spark, data_dir)
    return sensors.cluster(
        messages_df, sensor_types_df, f"{work_dir}/model", f"{work_dir}/clusters"
    )


def health_label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the hourly means separate health statuses, using silhouette scores."""
    features_df = materialize(
        compute_feature_rows(spark, data_dir).drop(*FLAGS), "cow-hours"
    )
    return silhouette.status_separation(features_df)
