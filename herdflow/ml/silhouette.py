"""Linear-time estimation of the silhouette score using Euclidean distance.

The exact score needs all pairwise distances, and Spark's evaluator offers only squared distances,
which can favour a different grouping. This module draws a fixed-size weighted sample from every
group in a single pass. Half of a group's sample is drawn uniformly and half in proportion to the
squared distance from its centroid (Bachem, Lucic and Krause, "Scalable k-Means Clustering via
Lightweight Coresets", 2018), so rare outliers are weighted correctly. Small groups are included in
full, so the score is exact for small datasets.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    var_pop,
)

from herdflow.ml import blocks, kernels
from herdflow.operators.order_statistics import summarize
from herdflow.schemas import BIGINT, DOUBLE, HOURLY_MEANS, INT, STRING, build_schema
from herdflow.sources.tables import create_local_df

# Sampled points per grouping. Gives the overall score a standard error of about 0.003.
SAMPLE_SIZE = 9_000
# Per-group scores need a larger sample because their errors don't average out across groups.
PER_GROUP_SAMPLE_SIZE = 24_000
MIN_SCORING_TASKS = 8
SEED = 0

_SAMPLE_SCHEMA = build_schema(grouping=INT, label=INT, weight=DOUBLE)
_SEPARATION_SCHEMA = build_schema(
    health_status=STRING, point_count=BIGINT, silhouette=DOUBLE
)


def group_silhouettes(
    packed_points: DataFrame,
    feature_cols: Sequence[str],
    groupings: Sequence[kernels.GroupStats],
    sample_size: int = SAMPLE_SIZE,
) -> list[np.ndarray]:
    """Estimate the mean silhouette score per group for each grouping. Empty groups score 0.

    Points are assigned by the ``label`` column if present, otherwise to the nearest centroid.
    """
    sample = blocks.scan(
        packed_points,
        partial(kernels.weighted_sample, feature_cols, groupings, sample_size),
        build_schema(_SAMPLE_SCHEMA, **dict.fromkeys(("draw", *feature_cols), DOUBLE)),
    )
    mean_scores = (
        _score_sample(sample, feature_cols, len(groupings))
        .groupBy("grouping", "label")
        .agg(F.sum(col("score") * col("weight")) / F.sum("weight"))
    )
    silhouettes = [np.zeros(len(group_stats.sizes)) for group_stats in groupings]
    for grouping, label, mean_score in mean_scores.collect():
        silhouettes[grouping][label] = mean_score
    return silhouettes


def _score_sample(
    sample: DataFrame, feature_cols: Sequence[str], num_groupings: int
) -> DataFrame:
    """Score the sample, replicating each grouping's points to tasks that each score one shard."""
    num_shards = max(1, MIN_SCORING_TASKS // num_groupings)
    shard = col("shard")
    return (
        sample.withColumn("shard", explode(lit(list(range(num_shards)))))
        .withColumn("is_target", floor(col("draw") * num_shards) == shard)
        .withColumn("task", col("grouping") * num_shards + shard)
        .repartitionById(num_groupings * num_shards, col("task"))
        .groupBy("task")
        .applyInArrow(
            lambda table: kernels.silhouette_scores(feature_cols, table),
            build_schema(_SAMPLE_SCHEMA, score=DOUBLE),
        )
    )


def status_separation(features: DataFrame) -> DataFrame:
    """Estimate silhouette scores on standardised hourly means, per health status and for 'all'.

    ``features`` is scanned three times, so it should be materialized.
    """
    standardised = [
        ((col(name) - s.mean) / s.variance**0.5 if s.varies else lit(0.0)).alias(name)
        for name, s in summarize(features, HOURLY_MEANS).items()
    ]
    points = features.select("health_status", *standardised)
    moments = points.groupBy("health_status").agg(
        array(*map(avg, HOURLY_MEANS)),
        count("*"),
        count("*") * sum(map(var_pop, HOURLY_MEANS)),
    )
    status_rows = sorted(moments.collect())
    statuses, centroids, sizes, sse = (
        [row[i] for row in status_rows] for i in range(4)
    )
    scores = [None] * (len(status_rows) + 1)
    if len(status_rows) > 1:
        label = array_position(lit(statuses), col("health_status")) - 1
        labelled = blocks.pack_points(
            points.select(label.alias("label"), *HOURLY_MEANS), SEED
        )
        group_stats = kernels.GroupStats(
            np.array(centroids), np.array(sizes), np.array(sse)
        )
        (status_scores,) = group_silhouettes(
            labelled, HOURLY_MEANS, [group_stats], PER_GROUP_SAMPLE_SIZE
        )
        scores = [
            *status_scores.tolist(),
            float(np.average(status_scores, weights=sizes)),
        ]
    rows = zip([*statuses, "all"], [*sizes, sum(sizes)], scores)
    return create_local_df(features.sparkSession, rows, _SEPARATION_SCHEMA)
