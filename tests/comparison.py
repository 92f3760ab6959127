"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.plans.registry import build_check_sql


def run_sql(extract_dir: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables of an extract."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(extract_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def get_expected_result(name: str, extract_dir: Path | str) -> pa.Table:
    """Run the named reference SQL file and return its result."""
    return run_sql(extract_dir, build_check_sql(name))


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts with timezone-aware timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples of the given columns (all columns by default)."""
    projected_rows = (
        tuple(row[name] for name in columns or row) for row in records(data)
    )
    return sorted(projected_rows, key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_schema_signature(actual.schema) == _get_schema_signature(
        expected.schema
    )
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_schema_signature(fields) -> list:
    return [(field.name, _normalize_type(field.type)) for field in fields]


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return _get_schema_signature(data_type)
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12)
    return got == want


def _sort_key(row: tuple) -> list:
    def to_comparable(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is not None, to_comparable(value)) for value in row]
