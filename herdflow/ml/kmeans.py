"""K-means for multiple values of k at once.

Each pass over the points updates all models, so comparing nine values of k takes about as many
scans as fitting one. Unlike ``pyspark.ml``, a fit can also be warm-started from given centres.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    expr,
    lit,
    sqrt,
    zeroifnull,
)
from pyspark.sql.types import StructType

from herdflow.errors import NotEnoughDataError
from herdflow.ml import blocks, kernels
from herdflow.ml.silhouette import group_silhouettes
from herdflow.operators.layout import cached
from herdflow.schemas import DOUBLE, INT, MEASURES, build_schema
from herdflow.sources.tables import create_local_df, write_parquet

log = logging.getLogger(__name__)

COORDINATES = (*MEASURES, "is_ruminating")
CLUSTER_COUNTS = range(2, 11)
SEED = 42

# Minimum number of initialization passes, and the number of candidate centres sampled per pass.
SEEDING_PASSES, CANDIDATES_PER_PASS = 3, 64
# A fit has converged when updating the centres would reduce inertia by at most this fraction.
MIN_GAIN = 5e-4
MAX_ITERATIONS = 300


def _double_schema(*names: str) -> StructType:
    return build_schema(**dict.fromkeys(names, DOUBLE))


def centres_schema(coordinates: Sequence[str] = COORDINATES) -> StructType:
    """Return the schema of a table of cluster centres."""
    return build_schema(build_schema(cluster_id=INT), _double_schema(*coordinates))


def as_points(scaled: DataFrame) -> DataFrame:
    """Encode ``is_ruminating`` as the seventh coordinate of scaled readings: 1 if true, else 0."""
    return scaled.withColumn(
        "is_ruminating", zeroifnull(col("is_ruminating").cast("int"))
    )


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres, with rows indexed by cluster ID and columns named by ``coordinates``."""

    centres: np.ndarray
    coordinates: Sequence[str] = COORDINATES

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from Parquet."""
        df = spark.read.parquet(path)
        return cls(np.array(sorted(df.collect()))[:, 1:], df.columns[1:])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres to Parquet, overwriting any existing model."""
        rows = [
            (cluster_id, *centre)
            for cluster_id, centre in enumerate(self.centres.tolist())
        ]
        write_parquet(
            create_local_df(spark, rows, centres_schema(self.coordinates)).coalesce(1),
            path,
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``distance`` of the nearest centre. Ties go to the lowest ID."""
        sq_dist_exprs = [
            " + ".join(
                f"pow({name} - ({value!r}D), 2)"
                for name, value in zip(self.coordinates, centre)
            )
            for centre in self.centres.tolist()
        ]
        min_sq_dist = array_min("_squared")
        cluster_id = (array_position("_squared", min_sq_dist) - 1).cast("int")
        return (
            points.withColumn("_squared", array(*map(expr, sq_dist_exprs)))
            .withColumns({"cluster_id": cluster_id, "distance": sqrt(min_sq_dist)})
            .drop("_squared")
        )


class KMeansFit(NamedTuple):
    """Centres and per-cluster statistics from one assignment pass."""

    centres: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray
    means: np.ndarray

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its nearest centre."""
        return float(self.errors.sum())

    @property
    def is_at_rest(self) -> bool:
        """Whether every centre already equals its cluster mean."""
        return np.allclose(self.means, self.centres, rtol=0, atol=1e-13)

    @property
    def gain(self) -> float:
        """The reduction in inertia from updating every centre to its cluster mean."""
        return float(self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1))


class Candidate(NamedTuple):
    """A completed fit with its mean silhouette score."""

    fit: KMeansFit
    silhouette: float
    coordinates: Sequence[str] = COORDINATES

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.fit.centres)

    @property
    def model(self) -> ClusterModel:
        """The fitted centres as a ``ClusterModel`` that can be saved."""
        return ClusterModel(self.fit.centres, self.coordinates)

    def label(self, points: DataFrame) -> DataFrame:
        """Assign points to clusters and add the model's ``silhouette_score`` to each row."""
        return self.model.assign(points).withColumn(
            "silhouette_score", lit(self.silhouette)
        )


def _fit_from_totals(centres: np.ndarray, totals: np.ndarray) -> KMeansFit:
    sizes = totals[:, 1:2]
    sum_squares = totals[:, 2]
    sums = totals[:, 3:]
    errors = np.maximum(
        sum_squares + (centres * (sizes * centres - 2 * sums)).sum(axis=1), 0
    )
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return KMeansFit(centres, sizes.ravel().astype(int), errors, means)


class _PackedPoints(NamedTuple):
    """All points, serialized into blocks for repeated scans."""

    packed: DataFrame
    coordinates: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, coordinates: Sequence[str], seed: int) -> Self:
        points = df.select(*(col(name).cast("double") for name in coordinates))
        return cls(blocks.pack_points(points, seed), coordinates)

    def measure(self, models: Sequence[np.ndarray]) -> list[KMeansFit]:
        """Compute cluster statistics for all models in a single pass.

        Each partition returns one row per cluster, regardless of its size.
        """
        sum_cols = ("size", "squares", *self.coordinates)
        kernel = partial(kernels.cluster_totals, self.coordinates, models)
        partial_totals = blocks.scan(
            self.packed, kernel, _double_schema("slot", *sum_cols)
        )
        totals = np.array(
            sorted(partial_totals.groupBy("slot").sum(*sum_cols).collect())
        )
        totals_by_model = np.split(
            totals, np.cumsum([len(centres) for centres in models])
        )
        return list(map(_fit_from_totals, models, totals_by_model))

    def candidates(self, min_count: int) -> np.ndarray:
        """Sample distinct, well-separated candidate centres with k-means|| (Bahmani et al., 2012).

        Returns fewer than ``min_count`` only if there are not enough distinct points.
        """
        centres = np.empty((0, len(self.coordinates)))
        passes = 0
        while passes < SEEDING_PASSES or len(centres) < min_count:
            kernel = partial(
                kernels.draw_far_points, self.coordinates, centres, CANDIDATES_PER_PASS
            )
            samples = blocks.scan(
                self.packed, kernel, _double_schema("priority", *self.coordinates)
            )
            top_rows = samples.orderBy(desc("priority")).take(CANDIDATES_PER_PASS)
            updated_centres = np.unique(
                np.vstack([centres, *(row[1:] for row in top_rows)]), axis=0
            )
            if len(updated_centres) == len(centres):
                break
            centres, passes = updated_centres, passes + 1
        return centres


def refine_centres(
    df: DataFrame, start: Sequence[Sequence[float]], iterations: int
) -> KMeansFit:
    """Run up to ``iterations`` Lloyd updates from ``start``. Empty clusters keep their centres."""
    points = _PackedPoints.of(df, COORDINATES, SEED)
    with cached(points.packed):
        (fit,) = points.measure([np.asarray(start, dtype=float)])
        for _ in range(iterations):
            if fit.is_at_rest:
                break
            (fit,) = points.measure([fit.means])
        return fit


def _merge_cells(seed_fit: KMeansFit, counts: Sequence[int]) -> list[np.ndarray]:
    """Return initial centres for each k by merging the pairs that add the least inertia (Ward)."""
    sizes = np.maximum(seed_fit.sizes, 1.0)
    means = seed_fit.means
    centres_by_k = {}
    while len(means) > min(counts):
        costs = ((means[:, None] - means) ** 2).sum(axis=2) / (
            1 / sizes[:, None] + 1 / sizes
        )
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        means = np.vstack(
            [np.delete(means, pair, 0), np.average(means[pair], 0, sizes[pair])]
        )
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
        centres_by_k[len(means)] = means
    return [centres_by_k[k] for k in counts]


def _fit_until_converged(
    points: _PackedPoints, initial_centres: Sequence[np.ndarray]
) -> list[KMeansFit]:
    """Run Lloyd updates on all models, at least once, until convergence or ``MAX_ITERATIONS``."""
    fits, active_indices = points.measure(initial_centres), range(len(initial_centres))
    for _ in range(MAX_ITERATIONS):
        for index, fit in zip(
            active_indices, points.measure([fits[i].means for i in active_indices])
        ):
            fits[index] = fit
        active_indices = [
            index
            for index, fit in enumerate(fits)
            if fit.gain > MIN_GAIN * fit.inertia and not fit.is_at_rest
        ]
        if not active_indices:
            return fits
    unconverged_ks = [len(fits[index].centres) for index in active_indices]
    log.warning(
        "After %d passes, k-means is still moving for k in %s",
        MAX_ITERATIONS,
        unconverged_ks,
    )
    return fits


def sweep_k(
    df: DataFrame,
    counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = SEED,
    coordinates: Sequence[str] = COORDINATES,
) -> list[Candidate]:
    """Fit and score a model for each k in ``counts`` that is below the number of distinct points.

    Initialization and fitting both use the full dataset. Only the silhouette scores are estimates.
    """
    points = _PackedPoints.of(df, coordinates, seed)
    with cached(points.packed):
        seed_centres = points.candidates(max(counts) + 1)
        if not (counts := [k for k in counts if k < len(seed_centres)]):
            return []
        fits = _fit_until_converged(
            points, _merge_cells(*points.measure([seed_centres]), counts)
        )
        groupings = [
            kernels.GroupStats(fit.centres, fit.sizes, fit.errors) for fit in fits
        ]
        scores = group_silhouettes(points.packed, coordinates, groupings)
    return [
        Candidate(
            fit, float(np.average(cluster_scores, weights=fit.sizes)), coordinates
        )
        for fit, cluster_scores in zip(fits, scores)
    ]


def best(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the highest silhouette score, breaking ties by smallest k."""
    if not candidates:
        raise NotEnoughDataError("clustering needs at least three distinct points")
    return max(candidates, key=lambda candidate: (candidate.silhouette, -candidate.k))
