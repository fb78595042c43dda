"""Helpers for running the SQL specifications and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cashloom.sources.schemas import SCHEMAS


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with open_tables(data_dir) as connection:
        return pa.table(connection.sql(sql))


def physical_plan(frame: DataFrame) -> str:
    """Return a DataFrame's physical plan. After it has been collected, this is the final executed plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        floats_last = sorted(zip(float_mask, range(len(row)), row, strict=True))
        values = (
            round(value, 6) if is_float and value else value
            for is_float, _, value in floats_last
        )
        return tuple((value is not None, value) for value in values)

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows. Decimals must match exactly; only floats are compared with a tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_match, left, right)), f"got {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as a sorted list of tuples, nulls first."""
    return _sorted_rows(frame.selectExpr(*columns or ["*"]).toArrow())
