"""Row selection and summary metrics for the monthly report.

A month's *active rows* are the communes with at least one accident, joined to the boundary features on commune
code. A commune with no matching feature is excluded from the report, and one with two features is counted twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.formatting import (
    format_total,
    format_nullable,
    sex_percentages,
)
from roadtally.operators.reshape import summarize
from roadtally.plans.boundaries.shapes import project_communes
from roadtally.plans.monthly.stats import compute_monthly_stats
from roadtally.sources.monthly_folders import fill_missing_metrics
from roadtally.sources.tables import TableFolder, Tables

# Maps each summary total to its source column.
TOTALS = {
    "accidents": "nbr_accidents",
    "vehicules": "nbr_vehicules",
    "hommes": "nb_hommes",
    "femmes": "nb_femmes",
}


def attach_geometry(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join features to their commune statistics, leaving nulls for unmatched features."""
    return features.join(stats, "com_insee", "left")


def filter_min_accidents(df: DataFrame, min_accidents: Column | int = 1) -> DataFrame:
    """Keep the rows with at least ``min_accidents`` accidents."""
    return df.filter(F.col("nbr_accidents") >= min_accidents)


def keep_active_communes(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the active rows for all months in ``stats``."""
    return filter_min_accidents(attach_geometry(features, stats))


def get_active_rows(tables: Tables) -> DataFrame:
    """Build the active rows for all months from the raw tables."""
    return keep_active_communes(
        project_communes(tables["communes"]), compute_monthly_stats(tables)
    )


def compute_max_accidents(active_rows: DataFrame) -> DataFrame:
    """Return each month's maximum accident count as ``largest``."""
    return summarize(active_rows, ["mois"], largest="max(nbr_accidents)")


def month_mean_severity() -> Column:
    """Return the unweighted average of the communes' rounded mean severities.

    Values are scaled to whole hundredths so that their sum is exact and independent of row order.
    """
    return F.expr("rint(avg(rint(grav_moyenne * 100))) / 100")


def compute_month_totals(active_rows: DataFrame) -> DataFrame:
    """Compute the five summary metrics per month. Missing totals default to 0 and a missing mean to null."""
    total_exprs = {
        f"total_{name}": f"coalesce(sum({column}), 0)"
        for name, column in TOTALS.items()
    }
    return summarize(
        fill_missing_metrics(active_rows),
        ["mois"],
        **total_exprs,
        grav_moyenne=month_mean_severity(),
    )


def with_display_texts(totals: DataFrame) -> DataFrame:
    """Add display strings for the summary metrics, with thousands separators and ``N/A`` for a null mean."""
    text_columns = {f"{name}_text": format_total(f"total_{name}") for name in TOTALS}
    return totals.withColumns(
        {**text_columns, "grav_text": format_nullable(F.expr("string(grav_moyenne)"))}
    )


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's five summary metrics over the communes that have a boundary feature."""
    return compute_month_totals(get_active_rows(TableFolder(spark, data_dir)))


def commune_sex_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of men and women among persons of known sex, per month and commune."""
    pct_men, pct_women = sex_percentages(F.col("nb_hommes"), F.col("nb_femmes"))
    stats = compute_monthly_stats(TableFolder(spark, data_dir))
    return stats.select(
        "mois", "com_insee", pct_men.alias("pct_hommes"), pct_women.alias("pct_femmes")
    )
