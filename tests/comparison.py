"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet file in `data_dir` registered as a view named after the file."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing floats last so that rounding error does not affect the order."""

    def sort_key(row: tuple) -> list[str]:
        return [
            repr(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, column types and rows all match, ignoring row order."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert table.column_names == expected.column_names, (
        table.column_names,
        expected.column_names,
    )
    assert table.schema.types == expected.schema.types, (
        table.schema.types,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(
        _sorted_rows(table), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert table.num_rows == expected.num_rows, (table.num_rows, expected.num_rows)
