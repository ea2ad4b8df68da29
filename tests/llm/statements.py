"""Runs the reference SQL that defines the expected results of the corpus queries."""

import zlib
from importlib.resources import files

import duckdb
import pyarrow as pa


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the file `name`.sql in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            files("fleetgauge.llm").joinpath(f"{name}.sql").read_text("utf-8")
        ).to_arrow_table()
