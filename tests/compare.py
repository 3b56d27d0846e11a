"""Helpers for comparing results against DuckDB or plain Python reference implementations."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staylake.statements import statement

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_reference_sql(source: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run one of the library's SQL statements in DuckDB against a source directory."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(statement(name))


def get_reference_records(source: str, name: str) -> list[dict]:
    result = run_reference_sql(source, name)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def latest_records(records: Iterable[dict]) -> dict[str, dict]:
    """Return the latest record for each key, using the first field as the key."""

    def sort_key(row: dict) -> list:
        values = (row["ingestion_date"], row["arrived_at"], *row.values())
        return [(value is not None, value) for value in values]

    return {next(iter(row.values())): row for row in sorted(records, key=sort_key)}


def spark_types(result: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    type_names = (str(dtype).lower() for dtype in result.types)
    return list(
        zip(result.columns, (_SPARK_TYPES.get(name, name) for name in type_names))
    )


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so the order is robust to floating-point error."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
        return actual_value == expected_value

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
