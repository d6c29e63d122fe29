"""Tests for k-means and silhouette scores against brute-force NumPy implementations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from herdflow import commands
from herdflow.errors import NotEnoughDataError
from herdflow.ml import kmeans
from herdflow.ml.scaler import Scaler
from herdflow.queries import clustering as queries
from herdflow.queries.clustering_sql import CONFIGURED_SENSOR_FEATURES
from herdflow.queries.defaults import CUTOFF_TIME
from herdflow.queries.features_sql import HEALTH_FEATURES
from herdflow.schemas import HOURLY_MEANS, MEASURES
from tests.helpers import (
    add_part_file,
    matrix,
    message,
    make_reading,
    read_json_records,
    collect_rows,
    run_sql,
    read_input_rows,
    wire,
)

FEATURE_COLUMNS = (*MEASURES, "is_ruminating")
# Typical measurements for three cow profiles: healthy, feverish and lethargic.
CLUSTER_CENTERS = np.array(
    [[38.2, 55, 5, 70, 120, 25], [41.0, 65, 8, 95, 90, 18], [37.4, 78, 1, 60, 30, 11]]
)


@pytest.fixture(scope="module")
def herd_dir(tmp_path_factory):
    """Three clusters of readings, one third duplicates, exceeding the silhouette sample size."""
    rng = np.random.default_rng(7)
    data_dir = tmp_path_factory.mktemp("herd")
    measures = (
        CLUSTER_CENTERS[np.arange(8000) % 3]
        + rng.normal(size=(8000, 6)) * CLUSTER_CENTERS.std(axis=0) / 3
    )
    rows = [
        make_reading(
            index % 12,
            index // 12,
            **dict(zip(MEASURES, values)),
            is_ruminating=index % 5 > 0,
        )
        for index, values in enumerate(measures)
    ]
    edge_case_rows = [
        make_reading(None, humidity=math.nan),
        make_reading(hour_ts=None, is_ruminating=None),
    ]
    add_part_file(data_dir, "readings", rows[::2] + edge_case_rows)
    add_part_file(data_dir, "readings", rows[1::2] + rows[:1] * 4000)
    return str(data_dir)


def build_feature_matrix(rows: list[dict], training_rows: list[dict]) -> np.ndarray:
    medians = np.nanmedian(matrix(training_rows), axis=0)
    train, values = (
        np.where(np.isnan(m), medians, m) for m in map(matrix, (training_rows, rows))
    )
    ruminating = [bool(row["is_ruminating"]) for row in rows]
    return np.column_stack(
        [(values - train.mean(axis=0)) / train.std(axis=0), ruminating]
    )


@pytest.fixture(scope="module")
def points(herd_dir):
    rows = read_input_rows(herd_dir, "readings")
    return build_feature_matrix(rows, rows)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared, 0))


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_silhouette_scores(
    points: np.ndarray, *clusterings: np.ndarray
) -> list[np.ndarray]:
    """Return the exact silhouette score of every point for each clustering."""
    masks = [labels[:, None] == np.unique(labels) for labels in clusterings]
    one_hot = np.hstack(masks).astype(float)
    sums = np.vstack(
        [
            pairwise_distances(chunk, points) @ one_hot
            for chunk in np.array_split(points, 100)
        ]
    )
    scores = []
    for mask, cluster_sums in zip(
        masks, np.hsplit(sums, np.cumsum([m.shape[1] for m in masks]))
    ):
        sizes = mask.sum(axis=0)
        intra_dist = (cluster_sums / np.maximum(sizes - 1, 1))[mask]
        inter_dist = np.where(mask, np.inf, cluster_sums / sizes).min(axis=1)
        scores.append(
            (mask @ sizes > 1)
            * (inter_dist - intra_dist)
            / np.maximum(intra_dist, inter_dist)
        )
    return scores


def test_refinement_matches_lloyds_algorithm(spark, herd_dir, points):
    centroids = np.array(
        [*queries.ACTIVITY_CENTRES, queries.ACTIVITY_CENTRES[0], [99.0] * 7]
    )
    actual = collect_rows(
        queries.kmeans_refine_centres(spark, herd_dir, centroids.tolist(), iterations=4)
    )
    for _ in range(4):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        centroids[np.unique(labels)] = compute_centroids(points, labels)
    sizes = np.bincount(
        pairwise_distances(points, centroids).argmin(axis=1), minlength=len(centroids)
    )
    assert matrix(actual, FEATURE_COLUMNS) == pytest.approx(centroids, abs=1e-9)
    assert [row["point_count"] for row in actual] == sizes.tolist()


def test_refinement_defaults_to_twenty_iterations(spark, sample_dir):
    rows = read_input_rows(sample_dir, "readings")
    centroids = np.array(queries.ACTIVITY_CENTRES)
    points = build_feature_matrix(rows, rows)
    for _ in range(20):
        centroids = compute_centroids(
            points, pairwise_distances(points, centroids).argmin(axis=1)
        )
    actual = collect_rows(queries.kmeans_refine_centres(spark, sample_dir))
    assert matrix(actual, FEATURE_COLUMNS) == pytest.approx(centroids, abs=1e-9)


def test_fit_uses_all_points_and_finds_small_outlier_cluster(spark, tmp_path):
    labels = np.repeat([0, 1, 2, 3], [70_000, 50_000, 30_000, 3])
    points = np.random.default_rng(1).normal(size=(len(labels), 2))
    points += np.array([[0, 0], [30, 0], [0, 30], [900, 900]])[labels]
    df = spark.createDataFrame(pa.table({"x": points[:, 0], "y": points[:, 1]}))
    kmeans.best(kmeans.sweep_k(df, [4], coordinates=("x", "y"))).model.save(
        spark, str(tmp_path)
    )
    centroids = sorted(kmeans.ClusterModel.load(spark, str(tmp_path)).centres.tolist())
    assert centroids == pytest.approx(
        np.array(sorted(compute_centroids(points, labels).tolist())), abs=1e-9
    )


def test_fit_logs_non_convergence_at_max_iterations(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(kmeans, "MIN_GAIN", 0)
    kmeans.sweep_k(spark.range(5_000), [7], coordinates=("id",))
    assert "still moving for k in [7]" in caplog.text


def test_sensor_clusters_use_scaled_sensor_features(spark, sample_dir):
    rows = collect_rows(queries.configured_sensor_clusters(spark, sample_dir))
    actual = {
        (row["cow_id"], row["hour_ts"], sensor): value
        for row in rows
        for sensor, value in zip(row["sensor_names"], row["coordinates"])
    }
    features = collect_rows(run_sql(sample_dir, CONFIGURED_SENSOR_FEATURES))
    assert actual == pytest.approx(
        {tuple(f.values())[:3]: f["scaled_value"] for f in features}
    )
    points = np.array([row["coordinates"] for row in rows])
    labels = np.array([row["cluster_id"] for row in rows])
    assert (
        np.mean(
            pairwise_distances(points, compute_centroids(points, labels)).argmin(axis=1)
            == labels
        )
        >= 0.95
    )
    (exact_scores,) = compute_silhouette_scores(points, labels)
    assert rows[0]["silhouette_score"] == pytest.approx(exact_scores.mean(), abs=0.02)


def test_new_sensor_requires_only_configuration(spark, tmp_path):
    def enable_sensors(*sensors: str) -> None:
        add_part_file(
            tmp_path,
            "sensor_types",
            [{"sensor_name": s, "enabled": True} for s in sensors],
        )

    cow_ids = [i % 20 for i in range(50)]
    payloads = (
        wire(cow_id, **{"Rumen.pH `x`": cow_id % 2 * 900 + cow_id, "draw": 0.1})
        for cow_id in cow_ids
    )
    add_part_file(
        tmp_path, "sensor_messages", [message(*pair) for pair in enumerate(payloads)]
    )
    enable_sensors("silent")
    assert queries.configured_sensor_features(spark, str(tmp_path)).isEmpty()
    with pytest.raises(NotEnoughDataError, match="three distinct points"):
        queries.configured_sensor_clusters(spark, str(tmp_path))

    enable_sensors("draw", "Rumen.pH `x`")
    table_paths = (
        f"{tmp_path}/{table}.parquet" for table in ("sensor_messages", "sensor_types")
    )
    commands.sensor_clusters(
        spark, *table_paths, f"{tmp_path}/model", f"{tmp_path}/out"
    )
    scales = Scaler.load(spark, f"{tmp_path}/model/scaler").scales
    assert [(s.feature, s.std > 0) for s in scales] == [
        ("Rumen.pH `x`", True),
        ("draw", False),
    ]
    assignments = {
        (row["cow_id"] % 2, row["cluster_id"])
        for row in read_json_records(tmp_path / "out")
    }
    assert assignments in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def test_sweep_returns_converged_models_with_accurate_scores(spark, herd_dir, points):
    models = queries.kmeans_sweep_scores(spark, herd_dir).collect()
    assert [(model.k, len(model.centres)) for model in models] == [
        (k, k) for k in range(2, 11)
    ]
    assert [model for model in models if model.chosen] == [
        max(models, key=lambda m: m.silhouette)
    ]
    distances = [
        pairwise_distances(points, np.array(model.centres)) for model in models
    ]
    clusterings = [dist.argmin(axis=1) for dist in distances]
    for model, dist, labels, exact_scores in zip(
        models, distances, clusterings, compute_silhouette_scores(points, *clusterings)
    ):
        next_inertia = (
            pairwise_distances(points, compute_centroids(points, labels)).min(axis=1)
            ** 2
        ).sum()
        assert model.point_count == len(points)
        assert model.inertia == pytest.approx((dist.min(axis=1) ** 2).sum())
        assert next_inertia > 0.99 * model.inertia
        assert model.silhouette == pytest.approx(exact_scores.mean(), abs=0.02)


def test_clustering_recovers_three_cow_profiles(spark, herd_dir, points):
    rows = collect_rows(queries.cluster_readings(spark, herd_dir))
    actual = matrix(rows, FEATURE_COLUMNS)
    labels = np.array([row["cluster_id"] for row in rows])
    assert np.sort(actual, axis=0) == pytest.approx(np.sort(points, axis=0), abs=1e-9)
    (score,) = {row["silhouette_score"] for row in rows}
    assert score == pytest.approx(
        compute_silhouette_scores(actual, labels)[0].mean(), abs=0.02
    )
    pair_counts = Counter(
        (row["cow_id"] % 3, row["cluster_id"]) for row in rows if row["cow_id"]
    )
    assert (
        sum(count for _, count in pair_counts.most_common(3))
        > 0.99 * pair_counts.total()
    )
    assert set(labels) == {0, 1, 2}


def test_new_readings_are_assigned_with_model_fitted_before_cutoff(spark, herd_dir):
    readings = read_input_rows(herd_dir, "readings")
    training_rows = [row for row in readings if row["loaded_at"] < CUTOFF_TIME]
    new_rows = [row for row in readings if row["loaded_at"] >= CUTOFF_TIME]
    rows = collect_rows(queries.assign_fresh_readings_to_clusters(spark, herd_dir))
    actual = matrix(rows, FEATURE_COLUMNS)
    assert np.sort(actual, axis=0) == pytest.approx(
        np.sort(build_feature_matrix(new_rows, training_rows), axis=0)
    )
    labels = np.array([(row["cow_id"] or 0) % 3 for row in training_rows])
    min_distances = pairwise_distances(
        actual,
        compute_centroids(build_feature_matrix(training_rows, training_rows), labels),
    ).min(axis=1)
    assert [row["distance"] for row in rows] == pytest.approx(min_distances, abs=0.02)


def test_health_profile_counts_every_reading_by_hourly_status(spark, herd_dir):
    features = collect_rows(run_sql(herd_dir, HEALTH_FEATURES))
    status_by_key = {
        (row["cow_id"], row["feature_hour"]): row["health_status"] for row in features
    }
    keys = (
        (row["cow_id"], row["hour_ts"]) for row in read_input_rows(herd_dir, "readings")
    )
    profile = {
        row[0]: row for row in queries.cluster_health_profile(spark, herd_dir).collect()
    }
    expected = Counter(status_by_key.get(key, "unknown") for key in keys)
    assert {status: row.reading_count for status, row in profile.items()} == expected
    for row in profile.values():
        assert (len(row.cluster_counts), sum(row.cluster_counts)) == (
            3,
            row.reading_count,
        )
        assert row.main_cluster == np.argmax(row.cluster_counts)
    assert {
        profile[status].main_cluster for status in ("healthy", "at-risk", "unwell")
    } == {0, 1, 2}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_status_silhouettes_approximate_exact_scores(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features = collect_rows(run_sql(data_dir, HEALTH_FEATURES))
    means = matrix(features, HOURLY_MEANS)
    labels = np.array([r["health_status"] for r in features])
    (exact_scores,) = compute_silhouette_scores(
        (means - means.mean(axis=0)) / means.std(axis=0), labels
    )
    actual = queries.health_label_silhouette(spark, data_dir).collect()
    assert {row.health_status for row in actual} == {*labels, "all"}
    for status, count, score in actual:
        status_scores = (
            exact_scores if status == "all" else exact_scores[labels == status]
        )
        assert (count, score) == (
            len(status_scores),
            pytest.approx(status_scores.mean(), abs=0.02),
        )


def test_silhouette_is_null_for_single_status(spark, tmp_path):
    add_part_file(tmp_path, "readings", [make_reading(1), make_reading(2)])
    actual = queries.health_label_silhouette(spark, str(tmp_path)).collect()
    assert actual == [("healthy", 2, None), ("all", 2, None)]


def test_finds_rare_distinct_points_among_duplicates(spark, tmp_path):
    add_part_file(
        tmp_path, "readings", [make_reading()] * 90_000 + [make_reading(humidity=61.0)]
    )
    with pytest.raises(NotEnoughDataError, match="three distinct points"):
        queries.cluster_health_profile(spark, str(tmp_path))
    add_part_file(
        tmp_path, "readings", [make_reading(humidity=70.0), make_reading(humidity=75.0)]
    )
    assert [
        row.k for row in queries.kmeans_sweep_scores(spark, str(tmp_path)).collect()
    ] == [2, 3]
