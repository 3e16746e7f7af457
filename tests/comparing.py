"""Helpers for comparing DataFrames with independently computed expected results."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillmark.sources.raw import REQUIRED_TABLES

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_duckdb_sql(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return Spark-style dtypes and the rows."""
    with duckdb.connect() as conn:
        for table in REQUIRED_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        types = [_SPARK_TYPES.get(dtype, dtype) for dtype in types]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-13)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match, including duplicate counts, using a relative tolerance for floats."""
    collected = [
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    actual_rows, expected_rows = (
        list(rows) if ordered else sorted(rows, key=_sort_key) for rows in collected
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert is_match, f"{tuple(row)}, expected {tuple(expected_row)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, in order if the query ends in ORDER BY."""
    dtypes, rows = run_duckdb_sql(sql, data_dir)
    assert actual.dtypes == dtypes, f"{actual.dtypes}, expected {dtypes}"
    assert_rows_equal(
        actual, rows, ordered=bool(re.search(r"\nORDER BY .*\n\)?\Z", sql))
    )
