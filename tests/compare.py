"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lineweave.jobs.sql import load_statement
from lineweave.sources.schemas import SCHEMAS


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return sorted rows, optionally limited to ``columns``, with floats rounded to nine significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[column].to_pylist() for column in columns or table.column_names]
    rows = [
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in zip(*values)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(name: str, input_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{input_dir}/{table}.parquet'"
            )
        return connection.sql(load_statement(name)).to_arrow_table()


def assert_rows_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_counts = Counter(to_sorted_rows(actual))
    expected_counts = Counter(to_sorted_rows(expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "(unexpected rows, missing rows)"
