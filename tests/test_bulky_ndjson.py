"""Test that large NDJSON datasets are written as gzip files of bounded size without losing lines."""

import gzip
import json
import math
import random
from pathlib import Path

import pytest

from herdflow.ml.scaler import Scaler
from herdflow.plans import clustering
from herdflow.queries import clustering as queries
from herdflow.schemas import MEASURES, MODEL_INPUT_SCHEMA
from herdflow.sources import ndjson
from herdflow.sources.tables import read_table
from tests.helpers import add_part_file, assert_same_rows, make_reading

COUNT, LINES_PER_FILE = 3000, 200


@pytest.fixture(scope="module")
def herd_dir(tmp_path_factory):
    """Write two well-separated clusters of readings, a duplicate, and a row with missing values."""
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("herd")
    rows = [
        make_reading(
            cow_id,
            **{
                name: round(rng.gauss(40 + 30 * (cow_id % 2), 1), 1)
                for name in MEASURES
            },
        )
        for cow_id in range(COUNT - 2)
    ]
    incomplete_row = {
        **rows[0],
        "humidity": math.nan,
        "hour_ts": None,
        "is_ruminating": None,
    }
    add_part_file(data_dir, "readings", [*rows, rows[0], incomplete_row])
    return str(data_dir)


def force_gzip_output(monkeypatch) -> None:
    monkeypatch.setattr(ndjson, "MAX_PLAIN_LINES", COUNT - 1)
    monkeypatch.setattr(ndjson, "LINES_PER_GZIP_FILE", LINES_PER_FILE)


def read_plain_lines(directory: Path) -> list[bytes]:
    return sorted(
        line
        for file in directory.glob("*.json")
        for line in file.read_bytes().splitlines()
    )


def read_gzipped_lines(directory: Path) -> list[bytes]:
    """Return sorted lines, asserting the total count, per-file limit and compression above 3:1."""
    compressed_files = [file.read_bytes() for file in directory.glob("part-*")]
    lines_by_file = [
        gzip.decompress(content).splitlines() for content in compressed_files
    ]
    lines = sorted(line for file_lines in lines_by_file for line in file_lines)
    assert len(lines) == COUNT
    assert max(map(len, lines_by_file)) <= LINES_PER_FILE
    assert sum(map(len, compressed_files)) < sum(map(len, lines)) / 3
    return lines


def test_scaling_large_dataset_overwrites_plain_files_with_gzip(
    spark, herd_dir, tmp_path, monkeypatch
):
    directories = input_dir, output_dir = tmp_path / "input", tmp_path / "scaled"

    def export_and_scale():
        clustering.export_input(read_table(spark, herd_dir, "readings"), str(input_dir))
        clustering.scale(spark, str(input_dir), str(output_dir), f"{tmp_path}/scaler")
        return ndjson.read_ndjson(spark, str(output_dir), MODEL_INPUT_SCHEMA).toArrow()

    scaled_table = export_and_scale()
    exported_lines = read_plain_lines(input_dir)
    assert [len(read_plain_lines(directory)) for directory in directories] == [
        COUNT,
        COUNT,
    ]

    force_gzip_output(monkeypatch)
    assert_same_rows(export_and_scale(), scaled_table)
    assert read_gzipped_lines(input_dir) == exported_lines
    assert all(
        list(json.loads(line)) == MODEL_INPUT_SCHEMA.names
        for line in read_gzipped_lines(output_dir)
    )


def test_clustering_large_dataset_gzips_points_and_assignments(
    spark, herd_dir, tmp_path, monkeypatch
):
    def read_assignments(directory: Path) -> list[tuple[int, int]]:
        records = map(json.loads, read_gzipped_lines(directory))
        return sorted((record["cow_id"], record["cluster_id"]) for record in records)

    force_gzip_output(monkeypatch)
    monkeypatch.setattr(queries, "new_work_folder", lambda *_: str(tmp_path))
    rows = queries.cluster_readings(spark, herd_dir).collect()
    assignments = sorted((row.cow_id, row.cluster_id) for row in rows)
    assert {(cow_id % 2, cluster_id) for cow_id, cluster_id in assignments} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )
    assert len(read_gzipped_lines(tmp_path / "scaled")) == len(rows)
    assert read_assignments(tmp_path / "clusters") == assignments

    readings_df = read_table(spark, herd_dir, "readings")
    Scaler.fit(readings_df).save(spark, f"{tmp_path}/scaler")
    clustering.assign(
        readings_df, f"{tmp_path}/scaler", f"{tmp_path}/model", f"{tmp_path}/assigned"
    )
    assert read_assignments(tmp_path / "assigned") == assignments
