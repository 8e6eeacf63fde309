"""Compare a Spark result with a DuckDB query over the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chargemart.model import SCHEMAS


def run_sql(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(
    result_df: DataFrame, source_dir: str, query: str, ordered=False
) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    actual = result_df.toArrow()
    expected = run_sql(source_dir, query)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _iter_rows(actual, ordered), _iter_rows(expected, ordered)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _iter_rows(table: pa.Table, ordered: bool) -> zip:
    if not ordered:
        sort_columns = [
            field.name for field in table.schema if not pa.types.is_floating(field.type)
        ]
        table = table.sort_by([(name, "ascending") for name in sort_columns])
    return zip(*(column.to_pylist() for column in table.columns))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
