"""Update published and stored statistics after corrections."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadtally.plans.corrections.feed import get_latest_changes, apply_changes
from roadtally.plans.monthly.stats import (
    INPUT_COLUMNS,
    child_counts,
    count_children_for_months,
    compute_commune_stats,
    materialize_child_counts,
)
from roadtally.schemas import METRIC_COLUMNS, MONTHS, STATS_KEY, STATS_SCHEMA
from roadtally.sources.monthly_folders import (
    list_complete_months,
    normalize_months,
    scan_archive,
    write_monthly_csv,
)
from roadtally.sources.stored import SnapshotTable
from roadtally.sources.tables import TableFolder, Tables, stage_table
from roadtally.sources.workspace import (
    materialize,
    resolve_output_folder,
    resolve_output_path,
)


def corrected_accidents(tables: Tables) -> DataFrame:
    """Return the accident columns needed for the statistics, with the change feed applied."""
    columns = INPUT_COLUMNS["caract"]
    return stage_table(
        apply_changes(
            tables["caract"].select(*columns),
            get_latest_changes(tables["rectifications"], columns[1:]),
        )
    )


def diff_stats(old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Return each changed key with its change type (``insert``, ``update`` or ``delete``) and new metrics."""
    metrics_expr = f"struct({', '.join(METRIC_COLUMNS)})"
    joined = old_stats.selectExpr(*STATS_KEY, f"{metrics_expr} AS old").join(
        new_stats.selectExpr(*STATS_KEY, f"{metrics_expr} AS new"),
        list(STATS_KEY),
        "full",
    )
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        *STATS_KEY,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
        "old.nbr_accidents AS old_accidents",
        "new.*",
    )


def merge_stats(target: SnapshotTable, new_stats: DataFrame) -> DataFrame:
    """Update ``target`` to match ``new_stats`` and return the changes. Skip the write if nothing changed."""
    old_stats = target.read()
    changes = materialize(diff_stats(old_stats, new_stats))
    if not changes.isEmpty():
        upserts = changes.filter("change != 'delete'").select(STATS_SCHEMA.names)
        target.write(
            old_stats.join(changes, list(STATS_KEY), "left_anti").unionByName(upserts),
            target.next_number(),
        )
    return changes


def replace_one_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Iterable[int | str] = ("03",),
) -> DataFrame:
    """Republish ``months`` from corrected accidents, leave the others unchanged, and return the archive.

    Missing or incomplete months, e.g. after an interrupted run, are first backfilled from the uncorrected accidents.
    """
    tables = TableFolder(spark, data_dir)
    target_months = normalize_months(months)
    archive_dir = resolve_output_folder(spark, output_dir)
    corrected = corrected_accidents(tables)
    if missing_months := sorted(
        set(MONTHS).difference(list_complete_months(spark, archive_dir))
    ):
        child_totals = materialize_child_counts(tables)
        write_monthly_csv(
            compute_commune_stats(tables["caract"], child_totals, missing_months),
            archive_dir,
            missing_months,
        )
    else:
        child_totals = count_children_for_months(tables, corrected, target_months)
    write_monthly_csv(
        compute_commune_stats(corrected, child_totals, target_months),
        archive_dir,
        target_months,
    )
    return scan_archive(spark, archive_dir)


def merge_stats_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrected statistics into a stored table and return the changed rows.

    If the table does not exist, it is first initialised from the uncorrected accidents.
    """
    tables = TableFolder(spark, data_dir)
    target = SnapshotTable(
        spark, resolve_output_path(spark, "stored_stats", output_dir), STATS_SCHEMA
    )
    child_totals = child_counts(tables)
    if not target.numbers():
        child_totals = materialize_child_counts(tables)
        target.write(compute_commune_stats(tables["caract"], child_totals), 0)
    return merge_stats(
        target, compute_commune_stats(corrected_accidents(tables), child_totals)
    )
