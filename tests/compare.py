"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from earshot.statements import all_statements, with_shared_ctes
from tests.datasets import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT[]": "array<float>",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `folder` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        path_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(path_glob)).create_view(name)
    return connection


def select(folder: str, sql: str) -> list[tuple]:
    """Run `sql`, which may use the shared CTEs, against a data folder and return the rows."""
    return connect(folder).sql(with_shared_ctes(sql)).fetchall()


def assert_matches_sql(result: DataFrame, query_name: str, folder: str) -> None:
    """Assert that `result` has the same schema and rows as the reference SQL for `query_name`."""
    expected = connect(folder).sql(all_statements()[query_name])
    expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (sorted(rows(side), key=_order) for side in (actual, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def rows(result) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to a list of tuples, preserving order."""
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def read_csv_lines(folder) -> list[str]:
    """Read the lines of all CSV part files in `folder`, in file name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def _order(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not _contains_float(value)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        all_close = all(_is_close(*pair, tolerance) for pair in zip(actual, expected))
        return all_close and len(actual) == len(expected)
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
