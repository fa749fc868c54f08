"""Validate the coded columns of the raw tables against the code lists in ``nomenclature``."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.operators.reshape import count_column_values, cells, summarize, union_all
from roadtally.operators.skew import salted_join
from roadtally.plans.facts.accidents import accidents_with
from roadtally.plans.quality.profile import COLUMN_KEY, raw_columns
from roadtally.sources.tables import TableFolder, Tables, stage_table
from roadtally.sources.workspace import run_concurrently, materialize


def get_coded_columns(nomenclature: DataFrame) -> dict[str, list[str]]:
    """Return the raw columns that have a code list, by table, so that only those columns are read.

    At most sixty rows are collected to the driver.
    """
    matched_columns = raw_columns(nomenclature.sparkSession).join(
        nomenclature, COLUMN_KEY, "left_semi"
    )
    columns_by_table = defaultdict(list)
    for table, column in sorted(matched_columns.collect()):
        columns_by_table[table].append(column)
    return dict(columns_by_table)


def find_unknown_codes(tables: Tables) -> DataFrame:
    """Find the trimmed, non-null values of coded columns that are missing from their code list."""
    nomenclature = tables["nomenclature"]
    coded_columns = get_coded_columns(nomenclature)
    allowed = nomenclature.selectExpr(*COLUMN_KEY, "code AS bad_value")
    if not coded_columns:
        return allowed.limit(0).selectExpr(
            "*", "0L AS n_rows", "string(NULL) AS first_num_acc"
        )
    values = union_all(
        cells(
            tables[table].selectExpr("*", "num_acc AS accident"),
            table,
            columns,
            keep=["accident"],
        )
        for table, columns in coded_columns.items()
    )
    key = [*COLUMN_KEY, "bad_value"]
    unknown = (
        values.filter("value IS NOT NULL")
        .withColumn("bad_value", F.trim("value"))
        .join(allowed, key, "left_anti")
    )
    return summarize(unknown, key, n_rows="count(*)", first_num_acc="min(accident)")


def count_values_by_year(
    tables: Tables, coded_columns: dict[str, list[str]]
) -> DataFrame:
    """Count rows per accident year and trimmed ``code``, including null, for each of the ``coded_columns``."""
    accidents = accidents_with(tables, required=["acc_date"])
    spark = accidents.sparkSession
    if not coded_columns:
        return spark.createDataFrame(
            [],
            "table_name string, column_name string, year int, code string, n_rows long",
        )
    years = stage_table(accidents.selectExpr("num_acc", "year(acc_date) AS year"))

    def count_by_year(table: str) -> DataFrame:
        df = tables[table].select(sorted({"num_acc", *coded_columns[table]}))
        return count_column_values(
            salted_join(df, years, ["num_acc"]),
            table,
            coded_columns[table],
            by=["year"],
        )

    counts = union_all(run_concurrently(spark, count_by_year, coded_columns))
    return summarize(
        counts, [*COLUMN_KEY, "year", F.trim("value").alias("code")], n_rows="sum(n)"
    )


def compute_code_shares(tables: Tables) -> DataFrame:
    """Compute the yearly row count, share and previous year's share of every listed code, including unused codes."""
    nomenclature = tables["nomenclature"]
    counts = materialize(count_values_by_year(tables, get_coded_columns(nomenclature)))
    totals = summarize(counts, [*COLUMN_KEY, "year"], table_rows="sum(n_rows)")
    code_key = [*COLUMN_KEY, "code"]
    shares = (
        nomenclature.join(totals, COLUMN_KEY)
        .join(counts, [*code_key, "year"], "left")
        .fillna(0, subset=["n_rows"])
        .selectExpr(
            *code_key, "year", "libelle", "n_rows", "n_rows / table_rows AS share"
        )
    )
    previous_year_window = (
        Window.partitionBy(*code_key).orderBy("year").rangeBetween(-1, -1)
    )
    return shares.withColumn(
        "previous_share", F.max("share").over(previous_year_window)
    )


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values of coded columns that are missing from their code list."""
    return find_unknown_codes(TableFolder(spark, data_dir))


def yearly_code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's label and yearly frequency, to detect drift in accident patterns or coding practice."""
    return compute_code_shares(TableFolder(spark, data_dir))
