"""Test helpers for reading, writing and comparing rows."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidlens.plans.sql import build_duckdb_sql
from bidlens.sources.tables import SCHEMAS

START = datetime(2025, 1, 31, 23, 0, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parametrize_queries(*names: str, on: tuple[str, ...] = ("sample", "odd")):
    """Parametrize a test by query and table set, providing `name`, `tables` and `answer`."""
    return pytest.mark.parametrize(
        ("table_set", "name"), [(s, n) for s in on for n in names]
    )


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START, which is one hour before a month boundary."""
    return START + timedelta(seconds=seconds)


def append_rows(base_dir, table: str, rows: list[dict]) -> str:
    """Append rows to a table as a new Parquet part file; omitted columns are null."""
    columns = (column.replace("`", "").split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    table_dir = Path(base_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
    return str(base_dir)


def read_table_rows(base_dir, table: str) -> list[dict]:
    """Read all rows of a table without Spark."""
    return pq.read_table(Path(base_dir) / f"{table}.parquet").to_pylist()


def run_duckdb_query(base_dir, query: str) -> list[dict]:
    """Run a query's DuckDB SQL against the tables in `base_dir` and return the rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (path := Path(base_dir) / f"{table}.parquet").exists():
                connection.register(table, pq.read_table(path))
        return connection.sql(build_duckdb_sql(query)).to_arrow_table().to_pylist()


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def apply_column_function(spark, function, values, data_type: str = "string") -> list:
    """Apply a column function to the values and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(df["value"])).collect())
    ]


def assert_same_rows(actual, expected: list[dict], tolerance: float = 1e-9) -> None:
    """Assert that rows and columns match, ignoring row order; floats use a relative tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatches = {
            k: (row[k], expected_row[k])
            for k in row
            if not _values_match(row[k], expected_row[k], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _sort_key(row: dict) -> tuple:
    normalized = [v.timestamp() if isinstance(v, datetime) else v for v in row.values()]
    floats = [f"{value:.5e}" for value in row.values() if isinstance(value, float)]
    return (
        repr([n for n, v in zip(normalized, row.values()) if not isinstance(v, float)]),
        floats,
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        is_close = math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return type(actual) is type(expected) and actual == expected


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
