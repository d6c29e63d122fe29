"""Clustering reports: model scores, cluster centres and cluster counts by health status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from herdflow.functions.numbers import snap_to_zero
from herdflow.functions.times import from_epoch_seconds, hour_of
from herdflow.ml.kmeans import COORDINATES, Candidate, KMeansFit, best, centres_schema
from herdflow.schemas import BIGINT, BOOLEAN, DOUBLE, INT, build_schema
from herdflow.sources.tables import create_local_df

_SCORES_SCHEMA = build_schema(
    k=INT,
    point_count=BIGINT,
    centres=ArrayType(ArrayType(DOUBLE)),
    inertia=DOUBLE,
    silhouette=DOUBLE,
    chosen=BOOLEAN,
)


def scores_table(spark: SparkSession, candidates: Sequence[Candidate]) -> DataFrame:
    """Return one row per candidate in a k sweep, with the best one flagged as ``chosen``."""
    rows = [
        (
            candidate.k,
            int(candidate.fit.sizes.sum()),
            candidate.fit.centres.tolist(),
            candidate.fit.inertia,
            candidate.silhouette,
            candidate is best(candidates),
        )
        for candidate in candidates
    ]
    return create_local_df(spark, rows, _SCORES_SCHEMA)


def centres_table(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """Return one row per cluster, with its centre and point count."""
    clusters = zip(fit.centres.tolist(), fit.sizes.tolist())
    rows = [
        (cluster_id, *centre, size)
        for cluster_id, (centre, size) in enumerate(clusters)
    ]
    centres = create_local_df(
        spark, rows, build_schema(centres_schema(), point_count=BIGINT)
    )
    return centres.withColumns({name: snap_to_zero(col(name)) for name in COORDINATES})


def clusters_by_status(
    assignments: DataFrame, features: DataFrame, k: int
) -> DataFrame:
    """Count readings in each of ``k`` clusters and find the most common cluster per health status.

    Each reading takes the status of its cow-hour, or 'unknown'. Readings are pre-aggregated by
    cow-hour so that a sensor sending excessive readings doesn't skew the join.
    """
    has_hour = col("hour_ts").isNotNull()
    count_exprs = (
        when(col("cluster_id") == i, col("count")).otherwise(0) for i in range(k)
    )
    cluster_counts = array(*map(F.sum, count_exprs))
    main_cluster = array_position("cluster_counts", array_max("cluster_counts")) - 1
    # Null out cow_id when hour_ts is null, so the placeholder hour can't match a feature row.
    return (
        assignments.select(
            when(has_hour, col("cow_id")).alias("cow_id"),
            hour_of(coalesce("hour_ts", from_epoch_seconds(lit(0)))).alias(
                "feature_hour"
            ),
            "cluster_id",
        )
        .groupBy("cow_id", "feature_hour", "cluster_id")
        .count()
        .join(features, ["cow_id", "feature_hour"], "left")
        .groupBy(coalesce("health_status", lit("unknown")).alias("health_status"))
        .agg(
            F.sum("count").alias("reading_count"),
            cluster_counts.alias("cluster_counts"),
        )
        .withColumn("main_cluster", main_cluster.cast("int"))
    )
