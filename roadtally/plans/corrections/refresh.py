"""Scheduled refresh: load new deliveries, apply corrections, and republish the months that changed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.reshape import union_all
from roadtally.plans.corrections.republish import diff_stats, corrected_accidents
from roadtally.plans.loading.ledger import DeliveryStore, load_new_deliveries
from roadtally.plans.monthly.stats import (
    INPUT_COLUMNS,
    child_counts,
    compute_commune_stats,
)
from roadtally.schemas import MONTHS, RAW_COLUMNS, STATS_KEY
from roadtally.sources.monthly_folders import (
    list_complete_months,
    scan_archive,
    write_monthly_csv,
)
from roadtally.sources.tables import TableFolder, Tables, stage_table
from roadtally.sources.workspace import resolve_output_folder, resolve_output_path


def union_with_deliveries(tables: Tables, store: DeliveryStore) -> dict[str, DataFrame]:
    """Union the base accident, vehicle and person tables with all rows loaded from deliveries."""
    loaded_tables = {
        name: store.raw_tables[name].read().select(*RAW_COLUMNS[name])
        for name in INPUT_COLUMNS
    }
    return {name: union_all([tables[name], df]) for name, df in loaded_tables.items()}


def refresh_archive(
    tables: Tables,
    store: DeliveryStore,
    archive_dir: str,
    cutoff: datetime | None = None,
) -> list[str]:
    """Refresh an archive with the deliveries and changes received before ``cutoff``, or all of them if it is None.

    Changes apply on top of all loaded rows, so a withdrawal also removes an accident delivered after it. Returns
    the months written: those that were missing or whose metrics changed. Each step is idempotent, so an
    interrupted run can be resumed by repeating the call.
    """

    def read_before_cutoff(table_name: str) -> DataFrame:
        return (
            tables[table_name]
            if cutoff is None
            else tables[table_name].filter(F.col("received_at") < cutoff)
        )

    load_new_deliveries(read_before_cutoff("livraisons"), store)
    current_tables = union_with_deliveries(tables, store) | {
        "rectifications": read_before_cutoff("rectifications")
    }
    stats = stage_table(
        compute_commune_stats(
            corrected_accidents(current_tables), child_counts(current_tables)
        )
    )
    published_months = list_complete_months(store.spark, archive_dir)
    months_to_write = set(MONTHS).difference(published_months)
    if published_months:
        changes = diff_stats(
            scan_archive(store.spark, archive_dir, published_months), stats
        )
        months_to_write.update(
            row.mois for row in changes.select("mois").distinct().collect()
        )
    if months_to_write:
        write_monthly_csv(stats, archive_dir, months_to_write)
    return sorted(months_to_write)


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_cutoff: str = "2023-01-01",
) -> DataFrame:
    """Publish the archive as of a UTC cutoff, refresh it with all later data, and return the old and new counts.

    A scheduler should call ``refresh_archive`` once per run instead.
    """
    tables = TableFolder(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    store = DeliveryStore(spark, resolve_output_path(spark, "deliveries", output_root))
    archive_dir = resolve_output_path(spark, "archive", output_root)
    refresh_archive(
        tables,
        store,
        archive_dir,
        datetime.fromisoformat(earlier_cutoff).replace(tzinfo=UTC),
    )
    previous_counts = stage_table(
        scan_archive(spark, archive_dir).selectExpr(
            *STATS_KEY, "nbr_accidents AS previous_accidents"
        )
    )
    refresh_archive(tables, store, archive_dir)
    return scan_archive(spark, archive_dir).join(
        previous_counts, list(STATS_KEY), "left"
    )
