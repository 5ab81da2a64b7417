"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from farehouse.crosscheck import with_shared_tables


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with each Parquet table in ``data_dir`` loaded under its name."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        # Load through Arrow: Parquet statistics exclude NaN, and a direct scan would use them to evaluate predicates.
        connection.from_arrow(pq.read_table(path)).create(path.stem)
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query and return its rows. The query may reference shared tables such as ``accepted``."""
    return connect(data_dir).sql(with_shared_tables(query)).fetchall()


def assert_matches_sql(found: pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, order, types and rows match, ignoring row order and comparing doubles to 11 digits."""
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert _get_column_types(found) == _get_column_types(expected)
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(
        _to_sorted_rows(found), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-9)
    return found == expected
