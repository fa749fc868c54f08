"""Reconcile raw accident rows with the monthly report to find where rows are dropped or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import commune_code
from roadtally.functions.text import ascii_lower
from roadtally.functions.values import month_label
from roadtally.operators.reshape import summarize
from roadtally.plans.boundaries.shapes import project_communes
from roadtally.plans.monthly.stats import compute_monthly_counts
from roadtally.sources.tables import TableFolder


def count_rows_by_disposition(caract: DataFrame, communes: DataFrame) -> DataFrame:
    """Count raw accident rows and their contribution to the report total, by month and disposition (``fate``)."""
    keys = [
        month_label("mois").alias("mois"),
        commune_code("com").alias("com_insee"),
        F.isnotnull("num_acc").alias("has_key"),
    ]
    feature_counts = summarize(
        project_communes(communes), ["com_insee"], n_features="count(*)"
    )
    disposition = F.expr("""CASE WHEN mois IS NULL THEN 'bad_month'
                WHEN com_insee IS NULL THEN 'no_commune'
                WHEN NOT has_key THEN 'no_key'
                WHEN n_features IS NULL THEN 'no_boundary'
                WHEN n_features > 1 THEN 'multiplied'
                ELSE 'reported' END AS fate""")
    return summarize(
        summarize(caract, keys, n="count(*)").join(feature_counts, "com_insee", "left"),
        ["mois", disposition],
        n_rows="sum(n)",
        n_counted="sum(if(mois IS NOT NULL AND has_key, n * coalesce(n_features, 0), 0))",
    )


def find_unmapped_codes(
    caract: DataFrame, communes: DataFrame, fusions: DataFrame
) -> DataFrame:
    """Find commune codes that have accidents but no boundary feature, with the likely ``cause``."""
    accident_counts = summarize(
        compute_monthly_counts(caract).filter("nbr_accidents >= 1"),
        ["com_insee"],
        n_months="int(count(*))",
        n_accidents="sum(nbr_accidents)",
    )
    boundary_codes = project_communes(communes).select("com_insee")
    retired_codes = fusions.selectExpr(
        "ancien_code AS com_insee", "'retired' AS merged"
    ).distinct()
    lowercase_code = ascii_lower("com_insee").alias("folded")
    case_insensitive_lookup = boundary_codes.select(
        lowercase_code, F.lit("letter_case").alias("misspelt")
    ).distinct()
    return (
        accident_counts.join(boundary_codes, "com_insee", "left_anti")
        .join(retired_codes, "com_insee", "left")
        .select("*", lowercase_code)
        .join(case_insensitive_lookup, "folded", "left")
        .selectExpr(
            "com_insee",
            "n_months",
            "n_accidents",
            "coalesce(merged, misspelt, 'unknown') AS cause",
        )
    )


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw accident row counts with the monthly report, giving the reason for each discrepancy."""
    tables = TableFolder(spark, data_dir)
    return count_rows_by_disposition(tables["caract"], tables["communes"])


def communes_without_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commune codes with no boundary, whose accidents are silently dropped from the maps and totals."""
    tables = TableFolder(spark, data_dir)
    return find_unmapped_codes(tables["caract"], tables["communes"], tables["fusions"])
