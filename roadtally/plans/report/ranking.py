"""Monthly rankings of communes by accident count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.operators.ordering import OrderedGroups
from roadtally.plans.report.summary import (
    get_active_rows,
    filter_min_accidents,
    compute_max_accidents,
)
from roadtally.schemas import METRIC_COLUMNS, MONTHS
from roadtally.sources import filesystem
from roadtally.sources.monthly_folders import write_each_month
from roadtally.sources.tables import TableFolder
from roadtally.sources.workspace import materialize, resolve_output_folder

TOP_N = 20
EXPORT_COLUMNS = ("com_insee", "nom_commune", *METRIC_COLUMNS)


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    return df.select([name for name in columns if name in df.columns])


def ranking_order() -> list[Column]:
    """Return deterministic sort keys: accident count descending, with ties broken by commune code and feature ID."""
    return [F.desc("nbr_accidents"), F.asc("com_insee"), F.asc("fid")]


def sort_by_accidents(active_rows: DataFrame) -> OrderedGroups:
    """Rank each month's rows with a distributed sort and add their ``position``."""
    projected = select_available(active_rows, ["mois", "fid", *EXPORT_COLUMNS])
    return OrderedGroups.of(projected, ["mois"], ranking_order()).with_position(
        "position"
    )


def get_top_n_per_month(active_rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` rows per month. Spark applies the limit within each task before the shuffle."""
    position = F.row_number().over(Window.partitionBy("mois").orderBy(*ranking_order()))
    ranked = active_rows.withColumn("position", position).filter(F.col("position") <= n)
    return select_available(ranked, ["mois", "position", *EXPORT_COLUMNS])


def export_folder(output_dir: str, month: str) -> str:
    """Return the export directory for a month's ranking."""
    return filesystem.join(output_dir, f"accidents_mois_{month}")


def export_selection_csv(
    selection: DataFrame, months: Sequence[str], output_dir: str
) -> DataFrame:
    """Write all selected rows of each month as CSV in ranking order, and return them with their position."""
    ranking = sort_by_accidents(selection)
    columns = select_available(selection, EXPORT_COLUMNS).columns
    write_each_month(
        ranking.stored, months, columns, lambda month: export_folder(output_dir, month)
    )
    return select_available(ranking.result(), ["mois", "position", *EXPORT_COLUMNS])


def top_communes(
    spark: SparkSession, data_dir: str, size: int = TOP_N, min_accidents: int = 1
) -> DataFrame:
    """List the ``size`` communes with the most accidents in each month."""
    return get_top_n_per_month(
        filter_min_accidents(
            get_active_rows(TableFolder(spark, data_dir)), min_accidents
        ),
        size,
    )


def commune_ranking(
    spark: SparkSession, data_dir: str, min_accidents: int = 1
) -> DataFrame:
    """Rank all communes that have a boundary by accident count within each month."""
    ranking = sort_by_accidents(
        filter_min_accidents(
            get_active_rows(TableFolder(spark, data_dir)), min_accidents
        )
    )
    return ranking.result().select("mois", "position", *EXPORT_COLUMNS)


def commune_ranking_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_accidents: int = 2,
) -> DataFrame:
    """Export each month's full ranking of communes with at least ``min_accidents`` accidents.

    If no commune meets the threshold in a month, that month's maximum count is used as the threshold instead.
    """
    active_rows = materialize(
        get_active_rows(TableFolder(spark, data_dir)).drop("geometry")
    )
    with_monthly_max = active_rows.join(
        F.broadcast(compute_max_accidents(active_rows)), "mois"
    )
    selection = filter_min_accidents(
        with_monthly_max, F.least(F.lit(min_accidents), "largest")
    )
    return export_selection_csv(
        selection, MONTHS, resolve_output_folder(spark, output_dir)
    )
