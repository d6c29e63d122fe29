"""Vectorized NumPy kernels that clustering jobs run on each partition."""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BLOCK = 128
_DISTANCE_EPSILON = 1e-9


class GroupStats(NamedTuple):
    """Per-group centre, size and sum of squared distances to the centre."""

    centres: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to a single binary value in Arrow IPC format."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def unpack_batches(
    packed_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of ``pack`` into the original batches."""
    for batch in packed_batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def _to_matrix(data: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.array([data[name].to_numpy() for name in columns], dtype=float).T


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - points @ (2 * centres.T)).argmin(axis=1)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = points - others
    return np.einsum("ij,ij->i", diffs, diffs)


def _cluster_sums(
    columns: Sequence[np.ndarray], labels: np.ndarray, k: int
) -> np.ndarray:
    """Return one row per cluster: its size, followed by the sum of each column."""
    sums = (np.bincount(labels, column, k) for column in columns)
    return np.column_stack([np.bincount(labels, minlength=k), *sums])


def _exponential_draws(draws: np.ndarray, salt: int) -> np.ndarray:
    """Hash uniform ``draws`` into exponential variates that differ for each ``salt``."""
    bits = draws.view(np.uint64) + np.uint64(salt)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        bits = (bits ^ (bits >> np.uint64(31))) * np.uint64(multiplier)
    return -np.log(((bits >> np.uint64(12)) + 0.5) / 2**52)


def draw_far_points(
    coordinates: Sequence[str],
    chosen: np.ndarray,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top ``count`` points by ``priority``, excluding those in ``chosen``.

    The top points across all partitions form a sample weighted by the squared distance to the
    nearest chosen point (Efraimidis and Spirakis, 2006).
    """
    reservoir = np.empty((0, 1 + len(coordinates)))
    for batch in batches:
        points = _to_matrix(batch, coordinates)
        weights = (
            _squared_distances(points, chosen[_nearest_centres(points, chosen)])
            if len(chosen)
            else 1
        )
        priorities = weights / _exponential_draws(batch["draw"].to_numpy(), len(chosen))
        reservoir = np.vstack(
            [reservoir, np.column_stack([priorities, points])[priorities > 0]]
        )
        reservoir = reservoir[np.argsort(-reservoir[:, 0])[:count]]
    yield pa.record_batch(list(reservoir.T), names=["priority", *coordinates])


def cluster_totals(
    coordinates: Sequence[str],
    models: Sequence[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's size, sum of squares and coordinate sums per model and cluster.

    ``slot`` is the cluster's index across all models.
    """
    totals = np.zeros((sum(map(len, models)), 2 + len(coordinates)))
    for batch in batches:
        points = _to_matrix(batch, coordinates)
        columns = [(points**2).sum(axis=1), *points.T]
        totals += np.vstack(
            [
                _cluster_sums(columns, _nearest_centres(points, m), len(m))
                for m in models
            ]
        )
    slots = np.arange(len(totals), dtype=float)
    yield pa.record_batch(
        [slots, *totals.T], names=["slot", "size", "squares", *coordinates]
    )


def weighted_sample(
    coordinates: Sequence[str],
    groupings: Sequence[GroupStats],
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a stratified sample per grouping, with group labels and inverse-probability weights.

    A point is sampled if its ``draw`` is below its inclusion probability. Its group comes from
    the ``label`` column if present, otherwise from the nearest centre.
    """
    for batch in batches:
        points = _to_matrix(batch, coordinates)
        draws = batch["draw"].to_numpy()
        input_labels = (
            batch["label"].to_numpy() if "label" in batch.schema.names else None
        )
        for grouping_id, (centres, sizes, errors) in enumerate(groupings):
            labels = (
                _nearest_centres(points, centres)
                if input_labels is None
                else input_labels
            )
            quota = size / np.count_nonzero(sizes)
            uniform_probs = 1 / np.maximum(sizes[labels], 1)
            sq_dists = _squared_distances(points, centres[labels])
            sse = errors[labels]
            distance_probs = np.divide(
                sq_dists, sse, out=uniform_probs.copy(), where=sse > _DISTANCE_EPSILON
            )
            inclusion_probs = np.minimum(
                quota * (uniform_probs + distance_probs) / 2, 1
            )
            inclusion_probs[sizes[labels] <= quota] = 1
            sample_indices = np.flatnonzero(draws < inclusion_probs)
            yield pa.record_batch(
                {
                    "grouping": np.full(len(sample_indices), grouping_id, np.int32),
                    "label": labels[sample_indices].astype(np.int32),
                    "weight": 1 / inclusion_probs[sample_indices],
                    "draw": draws[sample_indices] / inclusion_probs[sample_indices],
                    **dict(zip(coordinates, points[sample_indices].T)),
                }
            )


def _weighted_distances(
    targets: np.ndarray, group: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum each target's weighted distances to a group, in blocks that fit the CPU cache."""
    targets = targets - group[0]
    group = group - group[0]
    left = np.column_stack([targets, (targets**2).sum(axis=1), np.ones(len(targets))])
    right = np.vstack([-2 * group.T, np.ones(len(group)), (group**2).sum(axis=1)])
    sums = np.empty(len(targets))
    for start in range(0, len(targets), _ROWS_PER_BLOCK):
        block = left[start : start + _ROWS_PER_BLOCK] @ right
        sums[start : start + _ROWS_PER_BLOCK] = (
            np.sqrt(np.abs(block, block), block) @ weights
        )
    return sums


def silhouette_scores(coordinates: Sequence[str], sample: pa.Table) -> pa.Table:
    """Compute silhouette scores for ``is_target`` rows against one grouping's weighted sample."""
    points = _to_matrix(sample, coordinates)
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    is_target = sample["is_target"].to_numpy()
    targets = points[is_target]
    target_labels = labels[is_target]
    intra_dists = np.full(len(targets), np.nan)
    inter_dists = np.full(len(targets), np.inf)
    for label in np.unique(labels):
        in_group = labels == label
        target_in_group = target_labels == label
        dist_sums = _weighted_distances(targets, points[in_group], weights[in_group])
        weight_sums = weights[in_group].sum() - np.where(
            target_in_group, weights[is_target], 0
        )
        mean_dists = np.divide(
            dist_sums,
            weight_sums,
            out=np.full(len(targets), np.nan),
            where=weight_sums > 0,
        )
        intra_dists = np.where(target_in_group, mean_dists, intra_dists)
        inter_dists = np.where(
            target_in_group, inter_dists, np.minimum(inter_dists, mean_dists)
        )
    scale = np.maximum(intra_dists, inter_dists)
    is_defined = np.isfinite(scale) & (scale > _DISTANCE_EPSILON)
    scores = np.divide(
        inter_dists - intra_dists, scale, out=np.zeros(len(targets)), where=is_defined
    )
    target_rows = sample.filter(is_target).select(["grouping", "label", "weight"])
    return target_rows.append_column("score", [scores])
