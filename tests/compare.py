"""Compare Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database and load each known Parquet input table found in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name in (
        "yellow_trips trip_files weather weather_responses taxi_zones zone_csv permits poi_extracts areas"
    ).split():
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    """Return the rows as dictionaries. Unlike ``collect``, this doesn't depend on the system time zone."""
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted((tuple(row.values()) for row in records(df)), key=_sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, and NaN equals NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame matches the query result in column names, column order, types and rows."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (f.name, f.type.id if pa.types.is_nested(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 5))
    if isinstance(value, datetime) and value.tzinfo:
        return (1, value.astimezone(UTC))
    return (1, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and all(
            map(_is_close, found.values(), wanted.values())
        )
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return found == wanted
