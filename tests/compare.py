"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from changelake.sources.exports import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the exports in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    return sort_nulls_first(
        tuple(record[name] for name in columns or record)
        for record in to_records(result)
    )


def sort_nulls_first(tuples) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(
        tuples,
        key=lambda row: [(value is not None, _to_sortable(value)) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    assert list(actual.schema.names) == list(expected.schema.names)
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _to_sortable(value: object) -> object:
    return repr(value) if isinstance(value, dict | list) else value


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other and type(one) is type(other)
