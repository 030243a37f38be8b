"""Compare Spark results against reference SQL run in DuckDB on the same files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from topicweir.plain_sql import get_job_sql, prepend_shared_ctes


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a self-contained SQL query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_with_shared_steps(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL query that may reference the shared CTEs."""
    return run_sql(data_dir, prepend_shared_ctes(sql))


def to_row_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return a row multiset with timestamps as epoch microseconds and floats to nine decimals."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return Counter(zip(*map(_normalize_values, table.columns)))


def assert_tables_equal(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual_df.toArrow()
    assert _get_schema_signature(actual_table) == _get_schema_signature(expected_table)
    actual_rows = to_row_multiset(actual_table)
    expected_rows = to_row_multiset(expected_table)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra rows such as {extra[:3]}, {len(missing)} missing such as {missing[:3]}"


def assert_matches_sql(
    actual_df: DataFrame, job: Callable, data_dir: str | Path
) -> None:
    """Assert that ``actual_df`` matches the result of the job's reference SQL on ``data_dir``."""
    assert_tables_equal(actual_df, run_sql(data_dir, get_job_sql(job)))


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            None if value is None else f"{value:.9f}" for value in column.to_pylist()
        ]
    return column.to_pylist()
