"""Helpers for comparing Spark results against DuckDB reference queries."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattshed.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            table_path = Path(data_dir, f"{table_name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert [field.type.id for field in actual_table.schema] == [
        field.type.id for field in expected.schema
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual_table),
        _to_sorted_pandas(expected),
        rtol=1e-9,
        atol=1e-9,
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = [repr(value) for value in table[field.name].to_pylist()]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pdf.sort_values([field.name for field in sort_fields], ignore_index=True)
