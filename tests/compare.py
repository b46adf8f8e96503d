"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from collections.abc import Iterable
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from streamledger.sources.tables import SCHEMAS


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).to_view(name)
        return connection.sql(statement).to_arrow_table()


def normalize_timestamps(result: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamp columns to epoch microseconds so comparisons are time zone independent."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def sort_nulls_first(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    table = normalize_timestamps(result)
    return sort_nulls_first(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same(result: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual = normalize_timestamps(result)
    expected = normalize_timestamps(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip_longest(
        rows(actual), rows(expected), fillvalue=()
    ):
        assert actual_row == tuple(_approx_if_float(value) for value in expected_row)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-6) if isinstance(value, float) else value
    )
