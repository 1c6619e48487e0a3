"""Helpers for inspecting Spark results and query plans, and comparing results with DuckDB."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a relative tolerance of 1e-9 on floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _rows(table: pa.Table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by exact values first, so that floating-point error cannot change the order."""

    def format_rounded(value) -> str:
        if isinstance(value, list):
            return ",".join(map(format_rounded, value))
        return f"{value + 0.0:.6e}" if isinstance(value, float) else ""

    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), format_rounded(list(row))


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
