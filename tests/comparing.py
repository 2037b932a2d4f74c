"""Assertion helpers that compare results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point rounding differences can't misalign rows."""
    exact_key = repr([value for value in row if not isinstance(value, float)])
    return exact_key, [
        (index, math.isnan(value), value)
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(left, right)
        if not _values_match(actual_row, expected_row)
    ]
    assert (len(left), mismatches[:2]) == (
        len(right),
        [],
    ), f"{len(left)} rows for {len(right)}; first: {mismatches[:2]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())
