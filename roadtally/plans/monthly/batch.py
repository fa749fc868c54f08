"""Run the monthly batch end to end, from raw files to published folders."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.codes import CITY_RULES, CityRule
from roadtally.plans.monthly.stats import (
    INPUT_COLUMNS,
    count_children_for_months,
    compute_commune_stats,
    drop_null_commune,
    filter_months,
)
from roadtally.schemas import MONTHS
from roadtally.sources.monthly_folders import normalize_months, write_monthly_csv
from roadtally.sources.raw_files import scan_raw_csv
from roadtally.sources.workspace import materialize


def _checkpoint_accidents(caract: DataFrame, months: Sequence[str]) -> DataFrame:
    """Checkpoint the candidate accidents for ``months`` so that later passes do not parse the raw files again."""
    accidents = drop_null_commune(caract)
    # Skip the month filter for a full year: it would drop very few rows and is applied downstream anyway.
    return materialize(
        accidents if set(months) == set(MONTHS) else filter_months(accidents, months)
    )


def run_monthly_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    months: Iterable[int | str] = MONTHS,
    rules: Sequence[CityRule] = CITY_RULES,
) -> DataFrame:
    """Publish and return the statistics for ``months`` from the accident, vehicle and person files in ``input_dir``.

    Missing files and columns are reported before anything is written, and each completed month is logged. After
    an interruption, rerun either the unlogged months or all of them: each month is always fully overwritten.
    """
    month_labels = normalize_months(months)
    tables = {
        table: scan_raw_csv(spark, input_dir, table, columns)
        for table, columns in INPUT_COLUMNS.items()
    }
    accidents = _checkpoint_accidents(tables["caract"], month_labels)
    stats = compute_commune_stats(
        accidents,
        count_children_for_months(tables, accidents, month_labels),
        month_labels,
        rules,
    )
    return write_monthly_csv(stats, output_dir, month_labels)
