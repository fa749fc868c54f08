"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import csv
import math
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadtally.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    actual_keys = Counter(map(_row_sort_key, actual_rows))
    expected_keys = Counter(map(_row_sort_key, expected_rows))
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
        )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    if mismatches:
        raise AssertionError(f"{len(mismatches)} rows differ: {mismatches[:3]}")


def make_dataframe(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Return the header followed by the data rows of all CSV files in a folder, in filename order."""
    rows_per_file = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows_per_file.append(list(csv.reader(csv_file)))
    return [rows_per_file[0][0], *(row for rows in rows_per_file for row in rows[1:])]
