"""The clustering pipeline: export, scale, cluster and assign, with NDJSON between stages."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.ml import kmeans
from herdflow.ml.scaler import Scaler
from herdflow.operators.layout import cached, spread
from herdflow.operators.readings import model_input
from herdflow.schemas import MODEL_INPUT_SCHEMA
from herdflow.sources.ndjson import should_compress, read_ndjson, write_ndjson
from herdflow.sources.tables import materialize


def export_input(readings: DataFrame, output: str) -> None:
    """Export the nine input columns of the scaling stage as NDJSON."""
    write_ndjson(
        spread(model_input(readings)), output, compress=should_compress(readings)
    )


def scale(spark: SparkSession, source: str, output: str, scaler_path: str) -> Scaler:
    """Fit a scaler on exported readings, write the scaled rows, then save and return the scaler."""
    with cached(read_ndjson(spark, source, MODEL_INPUT_SCHEMA)) as readings:
        scaler = Scaler.fit(readings)
        write_ndjson(
            scaler.transform(readings), output, compress=should_compress(readings)
        )
    scaler.save(spark, scaler_path)
    return scaler


def save_model_and_assignments(
    points: DataFrame, candidate: kmeans.Candidate, model_path: str, output: str
) -> DataFrame:
    """Save the model, write the cluster assignments and return the labelled points."""
    candidate.model.save(points.sparkSession, model_path)
    key_cols = ("cow_id", "hour_ts")
    result_cols = ("cluster_id", "silhouette_score")
    labelled = candidate.label(points).select(
        *key_cols, *candidate.coordinates, *result_cols
    )
    assignments = materialize(labelled, "clustered")
    write_ndjson(
        assignments.select(*key_cols, *result_cols),
        output,
        compress=should_compress(assignments),
    )
    return assignments


def cluster(
    spark: SparkSession, source: str, model_path: str, output: str
) -> DataFrame:
    """Cluster scaled readings with the best k, save the model, then write and return assignments."""
    with cached(
        kmeans.as_points(read_ndjson(spark, source, MODEL_INPUT_SCHEMA))
    ) as points:
        return save_model_and_assignments(
            points, kmeans.best(kmeans.sweep_k(points)), model_path, output
        )


def fit_models(readings: DataFrame) -> tuple[Scaler, kmeans.ClusterModel]:
    """Fit the scaler and the best cluster model directly from readings."""
    scaler = Scaler.fit(readings)
    best_candidate = kmeans.best(
        kmeans.sweep_k(kmeans.as_points(scaler.transform(readings)))
    )
    return scaler, best_candidate.model


def assign(
    readings: DataFrame, scaler_path: str, model_path: str, output: str
) -> DataFrame:
    """Write and return each reading's cluster and distance, using a saved scaler and model."""
    spark = readings.sparkSession
    scaled = Scaler.load(spark, scaler_path).transform(
        spread(readings.select(*MODEL_INPUT_SCHEMA.names))
    )
    assignments = kmeans.ClusterModel.load(spark, model_path).assign(
        kmeans.as_points(scaled)
    )
    assignments = assignments.select(
        "cow_id", "hour_ts", *kmeans.COORDINATES, "cluster_id", "distance"
    )
    write_ndjson(assignments, output, compress=should_compress(readings))
    return read_ndjson(spark, output, assignments.schema)
