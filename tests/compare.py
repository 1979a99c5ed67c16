"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

from __future__ import annotations

import contextlib
import io
import math

import pyarrow as pa
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def is_close(left: object, right: object) -> bool:
    """Compare nested values with floating-point tolerance, treating NaN as equal to NaN."""
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-9
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    return left == right


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a list of tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.8g}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)
