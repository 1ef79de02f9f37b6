"""Helpers for comparing query results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in their original order, with timezone-aware UTC datetimes."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    return [tuple(map(_normalize_value, row.values())) for row in data.to_pylist()]


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values as a sorted list."""
    return [value for (value,) in sorted(rows(df, column), key=_sort_key)]


def assert_rows(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that rows match, ignoring order and comparing floats with a small tolerance."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"[:2000]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows(rows(actual), rows(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _normalize_value(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return [
        (
            type(value).__name__,
            value if isinstance(value, int | float | str) else repr(value),
        )
        for value in non_floats + floats
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
