"""Column-level profiling of the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators.reshape import count_column_values, summarize, union_all
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources.tables import TableFolder, Tables

COLUMN_KEY = ["table_name", "column_name"]


def raw_columns(spark: SparkSession) -> DataFrame:
    """Return ``table_name`` and ``column_name`` for each of the sixty raw columns."""
    values_sql = ", ".join(
        f"('{table}', '{name}')"
        for table, columns in RAW_COLUMNS.items()
        for name in columns
    )
    return spark.sql(f"VALUES {values_sql} AS raw_columns(table_name, column_name)")


def value_counts(
    tables: Tables, row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` in each raw column.

    Every column also gets a null placeholder row with a count of 0, so that the columns of empty tables still appear.
    Each table is counted first unless ``row_counts`` provides its approximate size.
    """
    counts = union_all(
        count_column_values(
            tables[table],
            table,
            columns,
            few_values=False,
            n_rows=(row_counts or {}).get(table),
        )
        for table, columns in RAW_COLUMNS.items()
    )
    return union_all(
        [counts, raw_columns(counts.sparkSession).selectExpr("*", "0L AS n")]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: missing values, cardinality, maximum length and most frequent value."""
    profile = summarize(
        value_counts(TableFolder(spark, data_dir)),
        COLUMN_KEY,
        n_rows="sum(n)",
        n_null="sum(if(value IS NULL, n, 0))",
        n_unrecorded="sum(if(trim(value) IN ('', '-1', 'N/A'), n, 0))",
        n_distinct="count(value)",
        max_length="max(length(value))",
        top="min(struct(-n AS fewer, value)) FILTER (WHERE value IS NOT NULL)",
    )
    return profile.selectExpr(
        "* EXCEPT (top)",
        "top.value AS top_value",
        "coalesce(-top.fewer, 0) AS top_count",
    )
