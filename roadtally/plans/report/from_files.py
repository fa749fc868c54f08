"""Build the full report for one month from the published folders and a boundary file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.functions.codes import zero_pad
from roadtally.plans.boundaries.shapes import measure_features
from roadtally.plans.report.layers import legend, markers, build_shape_layer
from roadtally.plans.report.ranking import (
    export_folder,
    export_selection_csv,
    get_top_n_per_month,
)
from roadtally.plans.report.summary import (
    filter_min_accidents,
    keep_active_communes,
    compute_month_totals,
    with_display_texts,
)
from roadtally.sources import filesystem
from roadtally.sources.geojson import scan_geojson
from roadtally.sources.monthly_folders import list_months, scan_month
from roadtally.sources.tables import write_table
from roadtally.sources.workspace import run_concurrently, materialize_with_metric

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthReport:
    """The outputs of a report run: the saved Parquet tables and the CSV export directory."""

    month: str
    available_months: list[str]
    export_dir: str
    summary: DataFrame
    shapes: DataFrame
    legend: DataFrame
    markers: DataFrame
    top: DataFrame


def _resolve_month(requested: int | str | None, published: list[str]) -> str:
    if requested is None:
        return published[0]
    for candidate in (str(requested), str(requested).zfill(2)):
        if candidate in published:
            return candidate
    raise InputError(
        f"Month {requested} is not in the archive, which holds {', '.join(published)}."
    )


def run_month_report(
    spark: SparkSession,
    archive_dir: str,
    boundary_file: str,
    output_dir: str,
    month: int | str | None = None,
    min_accidents: int = 1,
) -> MonthReport | None:
    """Write the report for ``month`` (default: the first published month) to ``output_dir/<month>``.

    ``min_accidents`` filters the layers, the top 20 and the export, but not the summary or the legend.
    If no commune with a boundary has an accident, this logs a warning, writes nothing and returns None.
    """
    months = list_months(spark, archive_dir)
    month = _resolve_month(month, months)
    stats = scan_month(spark, archive_dir, month)
    codes = stats.filter("nbr_accidents >= 1").select("com_insee")
    boundaries = scan_geojson(spark, boundary_file).join(
        codes, zero_pad("code") == F.col("com_insee"), "left_semi"
    )
    features = measure_features(boundaries).drop("shape")

    active, max_accidents = materialize_with_metric(
        keep_active_communes(features, stats), F.max("nbr_accidents")
    )
    if max_accidents is None:
        log.warning(
            "No commune with a boundary has an accident in month %s; nothing was written.",
            month,
        )
        return None
    if not 1 <= min_accidents <= max_accidents:
        raise InputError(
            f"The minimum count for month {month} must be from 1 to {max_accidents}, not {min_accidents}."
        )

    folder = filesystem.join(output_dir, month)
    selection = filter_min_accidents(active, min_accidents)
    outputs = {
        "summary": with_display_texts(compute_month_totals(active)),
        "shapes": build_shape_layer(active, min_accidents),
        "legend": legend(active),
        "markers": markers(active, min_accidents),
        "top": get_top_n_per_month(selection),
    }
    written = run_concurrently(
        spark,
        lambda name: write_table(outputs[name], filesystem.join(folder, name)),
        outputs,
    )
    export_selection_csv(selection, [month], folder)
    return MonthReport(
        month, months, export_folder(folder, month), **dict(zip(outputs, written))
    )
