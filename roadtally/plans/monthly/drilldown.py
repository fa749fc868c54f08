"""Intermediate tables of the monthly batch, for tracing a published metric back to raw rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators.reshape import summarize
from roadtally.operators.skew import salted_join
from roadtally.plans.monthly.stats import (
    count_persons,
    count_vehicles,
    select_counted_accidents,
)
from roadtally.schemas import MONTHS
from roadtally.sources.monthly_folders import normalize_months
from roadtally.sources.tables import TableFolder

Months = Iterable[int | str]


def distinct_accident_ids(
    spark: SparkSession, data_dir: str, months: Months = MONTHS
) -> DataFrame:
    """Return the distinct (month, accident ID) pairs counted in the monthly statistics."""
    accidents = select_counted_accidents(
        TableFolder(spark, data_dir)["caract"], normalize_months(months)
    )
    return accidents.filter("num_acc IS NOT NULL").select("mois", "num_acc").distinct()


def _get_counted_children(
    spark: SparkSession, data_dir: str, table: str, months: Months
) -> DataFrame:
    accident_ids = distinct_accident_ids(spark, data_dir, months)
    return salted_join(
        TableFolder(spark, data_dir)[table], accident_ids, ["num_acc"], "left_semi"
    )


def vehicles_of_accidents(
    spark: SparkSession, data_dir: str, months: Months = MONTHS
) -> DataFrame:
    """Return the raw vehicle rows that contribute to the statistics for ``months``."""
    return _get_counted_children(spark, data_dir, "vehicules", months)


def persons_of_accidents(
    spark: SparkSession, data_dir: str, months: Months = MONTHS
) -> DataFrame:
    """Return the raw person rows that contribute to the statistics for ``months``."""
    return _get_counted_children(spark, data_dir, "usagers", months)


def vehicles_per_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows per accident ID, including duplicates and orphan rows."""
    return count_vehicles(TableFolder(spark, data_dir)["vehicules"])


def persons_per_accident_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person rows per accident ID and raw sex code, including codes excluded from the published counts."""
    persons = TableFolder(spark, data_dir)["usagers"].filter("num_acc IS NOT NULL")
    return summarize(persons, ["num_acc", "sexe"], n_persons="count(*)")


def pivot_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person rows per accident ID, pivoted into male, female and other columns."""
    return count_persons(TableFolder(spark, data_dir)["usagers"]).drop("grav_max")


def max_severity_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicographically largest severity code for each accident ID that has person rows."""
    return count_persons(TableFolder(spark, data_dir)["usagers"]).select(
        "num_acc", "grav_max"
    )
