"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from herdflow.schemas import INPUT_TABLE_SCHEMAS, MEASURES

START = datetime(2025, 3, 3)


def hour(offset_hours: float) -> datetime:
    """Return the timestamp ``offset_hours`` hours after ``START``."""
    return START + timedelta(hours=offset_hours)


def make_reading(cow: int | None = 1, at: float = 0, **overrides) -> dict:
    """Build a valid, on-time reading for a cow at hour offset ``at``, with optional overrides."""
    return {
        "cow_id": cow,
        "temperature": 38.5,
        "humidity": 60.0,
        "timestamp": 1740960000.0 + at * 3600,
        "hour_ts": hour(at),
        "activity_level": 5.0,
        "heart_rate": 70.0,
        "rumination_minutes": 100.0,
        "location_x": 1.0,
        "location_y": 2.0,
        "milk_yield": 20.0,
        "is_ruminating": True,
        "sensor_id_transformed": cow,
        "temperature_unit": None,
        "loaded_at": hour(at + 1),
        **overrides,
    }


def wire(cow: int = 1, at: float = 0, **overrides) -> str:
    """Serialize a ``make_reading`` record as the JSON payload its sensor would send."""
    fields = make_reading(cow, at, hour_ts=f"{hour(at):%Y-%m-%d %H:00:00}")
    del fields["loaded_at"], fields["temperature_unit"]
    return json.dumps(fields | overrides)


def message(offset: int, payload: str | bytes | None, **overrides) -> dict:
    """Build a message record for the sensor topic."""
    return {
        "topic": "sensor-data",
        "partition_id": 0,
        "msg_offset": offset,
        "broker_time": START + timedelta(seconds=offset),
        "payload": payload.encode() if isinstance(payload, str) else payload,
        **overrides,
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLE_SCHEMAS[table_name]))


def make_input_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLE_SCHEMAS[table_name]
    )


def add_part_file(data_dir, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet part file to an input table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_input_rows(data_dir, table_name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_json_records(data_dir, pattern: str = "*.json") -> list[dict]:
    """Read JSON Lines records from all matching files under a directory."""
    files = sorted(Path(data_dir).rglob(pattern))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def matrix(rows: list[dict], names=MEASURES) -> np.ndarray:
    """Return the named columns as a float matrix, with NaN for null or non-finite values."""
    values = np.array([[row[name] for name in names] for row in rows], dtype=float)
    return np.where(np.isfinite(values), values, np.nan)


def assert_near_quantile(actual: float, values, quantile: float, error: float) -> None:
    """Assert that ``actual`` is in ``values``, ranked within ``error`` of ``quantile``."""
    values = np.asarray(values)
    assert actual in values
    assert (values < actual).sum() <= (quantile + error) * len(values) + 1
    assert (values <= actual).sum() >= (quantile - error) * len(values) - 1


@contextmanager
def stopped_at(owner, name: str, call: int = 1):
    """Inject a failure before the given call to a function or method and expect it to propagate."""
    original, calls = getattr(owner, name), []

    def inject_failure(*args, **kwargs):
        calls.append(args)
        if len(calls) >= call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect a result as a list of dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def _row_sort_key(row: dict) -> tuple:
    exact = [repr(value) for value in row.values() if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.7g}" if isinstance(value, float) else ""
        for value in row.values()
    ]
    return exact, rounded


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)
