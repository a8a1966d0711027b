"""Assertions that compare a DataFrame with expected rows or a SQL query result, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trackterm.sources.tables import TABLE_SCHEMAS, table_path

RELATIVE_TOLERANCE = 1e-9
# Distances of a few metres lose precision when nearly equal coordinates are subtracted.
ABSOLUTE_TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(frame: DataFrame) -> list[tuple]:
    return arrow_to_rows(frame.toArrow())


def _is_non_nan_float(value: object) -> bool:
    return isinstance(value, float) and not math.isnan(value)


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if _is_non_nan_float(value) else value for value in row]
    return repr(exact_values), [
        round(value, 6) for value in row if _is_non_nan_float(value)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if _is_non_nan_float(actual) and _is_non_nan_float(expected):
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return repr(actual) == repr(expected)


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within a tolerance."""
    actual_rows = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    actual_table = actual.toArrow()
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1]
    assert_rows(arrow_to_rows(actual_table), arrow_to_rows(expected_table))
