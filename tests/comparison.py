"""Helpers for comparing Spark results with their reference SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.plans.definitions import build_definition_sql
from fleetgauge.sources.schemas import INPUT_SCHEMAS


def compute_reference_result(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition of `name` in DuckDB against the tables in `data_dir`."""
    return run_duckdb_query(build_definition_sql(name), data_dir)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect(config={"memory_limit": "3GB"}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance: float = 0.0
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles may differ by `tolerance`."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        if actual_row != expected_row:
            assert all(
                _values_match(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            ), (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows
