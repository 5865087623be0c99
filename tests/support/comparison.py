"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyetl import crosscheck
from skyetl.sources.raw import RAW_DATASETS


def run_sql(raw_dir: str, statement: str) -> pa.Table:
    """Run SQL against a raw zone in DuckDB, expanding each ``${name}`` to the named cross-check query."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in RAW_DATASETS:
            connection.execute(
                f"CREATE VIEW {dataset.name} AS FROM '{dataset.path(raw_dir)}'"
            )
        return pa.table(connection.sql(crosscheck.expand_subqueries(statement)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Timestamps keep their time zone, so the system time zone has no effect."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def collect_unique_rows(df: DataFrame, *columns: str) -> set[tuple]:
    """Collect the given columns as a set of tuples, asserting that there are no duplicates."""
    rows = collect_rows(df.select(*columns))
    assert len(set(rows)) == len(rows), f"repeated rows in {rows}"
    return set(rows)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        (index, value)
        for index, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    return exact_values, [
        (index, round(value, 4))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def assert_matches_sql(
    result: DataFrame | pa.Table, raw_dir: str, statement: str
) -> int:
    """Assert that the result has the same schema and rows as the SQL output, and return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(raw_dir, statement)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    return actual.num_rows


def assert_matches(result: DataFrame | pa.Table, raw_dir: str, query_name: str) -> int:
    """Run ``assert_matches_sql`` with the named cross-check query."""
    return assert_matches_sql(result, raw_dir, crosscheck.load_statement(query_name))
