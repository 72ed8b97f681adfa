"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when


class SimulatedKill(BaseException):
    """Simulates the process being killed, so no job catches it or retries."""


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each row as a tuple, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    return [value for (value,) in df.select(column).orderBy(column).collect()]


def inject_task_failure(df: DataFrame, column: str, trigger_value: object) -> DataFrame:
    """Return a DataFrame that fails any task where `column` equals `trigger_value`."""
    error_expr = when(col(column) == trigger_value, raise_error(lit("made-up failure")))
    return df.withColumn(column, error_expr.otherwise(col(column)))


def data_files(root: str | Path) -> dict[str, int]:
    """Map the relative path of each data file under `root` to its modification time."""
    files = Path(root).rglob("part-*")
    return {str(file.relative_to(root)): file.stat().st_mtime_ns for file in files}


def data_folders(root: str | Path) -> list[str]:
    """Return the relative parent directory of each data file under `root`, sorted."""
    return sorted(name.rpartition("/")[0] for name in data_files(root))


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a query in DuckDB with each exported table registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(expected)
    actual_rows, actual_doubles = _separate_doubles(actual)
    expected_rows, expected_doubles = _separate_doubles(expected)
    assert actual_rows == expected_rows
    assert actual_doubles == pytest.approx(expected_doubles, rel=1e-9, abs=1e-12)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _separate_doubles(table: pa.Table) -> tuple[list[str], list[float]]:
    """Return sorted rows with a placeholder for each double, and the doubles in the same order."""
    rows = sorted(
        (
            repr([float if isinstance(value, float) else value for value in row]),
            [value for value in row if isinstance(value, float)],
        )
        for row in to_tuples(table)
    )
    return [text for text, _ in rows], [
        number for _, doubles in rows for number in doubles
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
