"""Read and write the published archive: one directory of CSV statistics per month, ``01`` to ``12``.

The month is stored only in the path. Files may have any name ending in ``.csv``. Each month is replaced
atomically; see the ``replacing`` module.
"""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.functions.codes import zero_pad
from roadtally.schemas import (
    COUNT_COLUMNS,
    METRIC_COLUMNS,
    MONTHS,
    STATS_KEY,
    STATS_SCHEMA,
)
from roadtally.sources import filesystem
from roadtally.sources.csv_files import read_by_header, require_columns, write_csv
from roadtally.sources.replacing import (
    resolve_current_folder,
    replace_folder,
    list_pending_replacements,
)
from roadtally.sources.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("com_insee", "nbr_accidents")


def normalize_months(months: Iterable[int | str]) -> list[str]:
    """Validate months given as integers or strings, and return sorted, distinct two-digit labels."""
    labels = sorted({str(month).zfill(2) for month in months})
    if not labels or not set(labels) <= set(MONTHS):
        raise InputError(f"Expected months from 1 to 12, got {labels}.")
    return labels


def write_each_month(
    rows: DataFrame,
    months: Sequence[str],
    columns: Sequence[str],
    get_month_dir: Callable[[str], str],
) -> None:
    """Overwrite one CSV directory per month, preserving the order of ``rows``, which should be materialized."""

    def write_month(month: str) -> None:
        month_df = rows.filter(F.col("mois") == month).selectExpr(*columns)
        parent, _, name = get_month_dir(month).rpartition("/")
        replace_folder(
            rows.sparkSession, parent, name, lambda path: write_csv(month_df, path)
        )
        log.info("Month %s written to %s", month, get_month_dir(month))

    run_concurrently(rows.sparkSession, write_month, months)


def write_monthly_csv(
    stats: DataFrame, base_dir: str, months: Iterable[int | str] = MONTHS
) -> DataFrame:
    """Publish the statistics for ``months`` sorted by commune code, and return the published rows.

    Each selected month is fully overwritten, with a header-only file if it has no rows. Other months are unchanged.
    The result is materialized before any directory is written, so an input failure cannot corrupt a month.
    """
    labels = normalize_months(months)
    published = materialize(
        stats.filter(F.col("mois").isin(labels)).orderBy(*STATS_KEY)
    )
    columns = [name for name in stats.columns if name != "mois"]
    write_each_month(
        published, labels, columns, lambda month: filesystem.join(base_dir, month)
    )
    return published


def list_months(spark: SparkSession, base_dir: str) -> list[str]:
    """List the archive's numeric directory names in lexicographic order."""
    if not filesystem.exists(spark, base_dir):
        raise InputError(f"The folder {base_dir} does not exist.")
    dir_names = {
        entry.name for entry in filesystem.find(spark, base_dir) if entry.is_folder
    }
    months = sorted(
        name
        for name in dir_names.union(list_pending_replacements(spark, base_dir))
        if name.isascii() and name.isdigit()
    )
    if not months:
        raise InputError(f"The folder {base_dir} holds no month.")
    return months


def _list_month_entries(
    spark: SparkSession, base_dir: str, month: str
) -> list[filesystem.Entry]:
    return filesystem.find(
        spark, resolve_current_folder(spark, base_dir, month), "{[!._]*.csv,_temporary}"
    )


def list_complete_months(spark: SparkSession, base_dir: str) -> list[str]:
    """List the readable calendar months, excluding those that are missing or partially written."""
    names_by_month = {
        month: {entry.name for entry in _list_month_entries(spark, base_dir, month)}
        for month in MONTHS
    }
    return [
        month
        for month in MONTHS
        if names_by_month[month] and "_temporary" not in names_by_month[month]
    ]


def _list_month_files(spark: SparkSession, base_dir: str, month: str) -> list[str]:
    entries = _list_month_entries(spark, base_dir, month)
    if any(entry.name == "_temporary" for entry in entries):
        raise InputError(
            f"Month {month} in {base_dir} is unfinished; publish it again."
        )
    if not entries:
        raise InputError(f"Month {month} has no CSV file in {base_dir}.")
    return [entry.path for entry in entries]


def _cast_stats_columns(rows: DataFrame, path: str) -> DataFrame:
    """Select the key columns and cast the metrics present. Accept counts like ``3.0``, as DataFrame tools write."""
    require_columns(rows, REQUIRED_COLUMNS, path)
    return rows.select(
        F.regexp_extract("_metadata.file_path", "([0-9]+)/[^/]+$", 1).alias("mois"),
        zero_pad("com_insee").alias("com_insee"),
        *(
            F.expr(
                f"try_cast(try_cast({name} AS double) AS {STATS_SCHEMA[name].dataType.simpleString()}) {name}"
            )
            for name in METRIC_COLUMNS
            if name in rows.columns
        ),
    )


def fill_missing_metrics(stats: DataFrame) -> DataFrame:
    """Add missing optional metric columns with defaults: 0 for counts and null for the mean severity."""
    defaults = {name: "0L" for name in COUNT_COLUMNS} | {
        "grav_moyenne": "CAST(NULL AS double)"
    }
    return stats.withColumns(
        {
            name: F.expr(value)
            for name, value in defaults.items()
            if name not in stats.columns
        }
    )


def scan_month(spark: SparkSession, base_dir: str, month: str) -> DataFrame:
    """Read one month's statistics, with only the metrics present in its files. No other month is scanned."""
    return read_by_header(
        spark,
        _list_month_files(spark, base_dir, month),
        _cast_stats_columns,
        multiLine="true",
    )


def scan_archive(
    spark: SparkSession, base_dir: str, months: Sequence[str] = ()
) -> DataFrame:
    """Read the given months (all by default) into a single DataFrame with all five metrics."""
    files = [
        path
        for month in months or list_months(spark, base_dir)
        for path in _list_month_files(spark, base_dir, month)
    ]
    stats = read_by_header(
        spark,
        files,
        lambda rows, path: fill_missing_metrics(_cast_stats_columns(rows, path)),
        multiLine="true",
    )
    return stats.select(STATS_SCHEMA.names)
