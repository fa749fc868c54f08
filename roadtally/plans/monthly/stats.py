"""Counts of accidents, vehicles, men and women, and the mean severity code, per month and commune.

These published metrics use the raw rows without cleaning: all years are combined, a duplicate accident is counted
again with all its child rows, and severity is the lexicographically largest code rather than the worst injury. Use
the fact tables for cleaned metrics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import (
    CITY_RULES,
    CityRule,
    match_city_code,
    commune_code,
)
from roadtally.functions.formatting import round_metric
from roadtally.functions.values import finite_number, month_label
from roadtally.operators.reshape import evaluate_once, summarize, sum_aggregates
from roadtally.operators.skew import SizedTable, find_heavy_keys, salted_join
from roadtally.schemas import COUNT_COLUMNS, MONTHS, STATS_KEY
from roadtally.sources.monthly_folders import write_monthly_csv
from roadtally.sources.tables import TableFolder, Tables, stage_table
from roadtally.sources.workspace import resolve_output_folder

# The raw columns required by the monthly statistics.
INPUT_COLUMNS = {
    "caract": ("num_acc", "mois", "com"),
    "vehicules": ("num_acc",),
    "usagers": ("num_acc", "sexe", "grav"),
}

CHILD_COUNTS = ("veh_count", "nb_hommes", "nb_femmes", "nb_autres")


def cast_join_key(df: DataFrame) -> DataFrame:
    """Cast ``num_acc`` to string so that the join key has the same type in tables written by different tools."""
    return df.withColumn("num_acc", F.expr("string(num_acc)"))


def drop_null_commune(caract: DataFrame) -> DataFrame:
    """Drop accidents with a null commune code."""
    return caract.filter("com IS NOT NULL")


def filter_months(
    caract: DataFrame, months: Sequence[str] = MONTHS, label: str = "mois"
) -> DataFrame:
    """Normalize the month to two digits in column ``label`` and keep the accidents in ``months``."""
    return evaluate_once(caract, **{label: month_label("mois")}).filter(
        F.col(label).isin(*months)
    )


def select_counted_accidents(
    caract: DataFrame,
    months: Sequence[str] = MONTHS,
    rules: Sequence[CityRule] = CITY_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``num_acc``, ``mois``, ``com_insee`` and the ``keep`` columns for the accident rows in the statistics."""
    accidents = cast_join_key(filter_months(drop_null_commune(caract), months))
    return accidents.select(
        "num_acc", "mois", commune_code("com", rules).alias("com_insee"), *keep
    )


def count_vehicles(vehicules: DataFrame) -> DataFrame:
    """Count vehicle rows per accident ID."""
    return summarize(
        cast_join_key(vehicules).filter("num_acc IS NOT NULL"),
        ["num_acc"],
        veh_count="count(*)",
    )


def count_persons(usagers: DataFrame) -> DataFrame:
    """Compute person counts by sex and the maximum severity code per accident ID in a single pass."""
    return summarize(
        cast_join_key(usagers).filter("num_acc IS NOT NULL"),
        ["num_acc"],
        nb_hommes="count_if(sexe = '1')",
        nb_femmes="count_if(sexe = '2')",
        nb_autres="count_if(sexe IS NULL OR sexe NOT IN ('1', '2'))",
        grav_max="max(grav)",
    )


def child_counts(tables: Tables) -> list[DataFrame]:
    """Return the vehicle and person aggregates, each with one row per accident ID."""
    return [count_vehicles(tables["vehicules"]), count_persons(tables["usagers"])]


def count_children_for_months(
    tables: Tables, caract: DataFrame, months: Sequence[str]
) -> list[DataFrame]:
    """Compute ``child_counts``, prefiltering to ``months`` if their set of accident IDs is small enough to broadcast.

    Without a broadcast, the filter would cost an extra shuffle of the child tables.
    """
    if set(months) == set(MONTHS):
        return child_counts(tables)
    accident_ids = SizedTable.of(
        stage_table(
            select_counted_accidents(caract, months).select("num_acc").distinct()
        )
    )
    if not accident_ids.is_small:
        return child_counts(tables)
    children = {name: cast_join_key(tables[name]) for name in ("vehicules", "usagers")}
    return child_counts(
        {
            name: accident_ids.joined_to(df, ["num_acc"], "left_semi")
            for name, df in children.items()
        }
    )


def combine_child_counts(tables: Tables) -> DataFrame:
    """Combine the vehicle and person aggregates with a full outer join on accident ID."""
    vehicle_counts, person_counts = child_counts(tables)
    return vehicle_counts.join(person_counts, "num_acc", "full")


def materialize_child_counts(tables: Tables) -> list[DataFrame]:
    """Materialize the combined child counts as one table, for jobs that reuse them."""
    return [stage_table(combine_child_counts(tables))]


def fill_missing_counts(accidents: DataFrame) -> DataFrame:
    """Fill null counts with 0 for accidents without child rows, leaving severity null."""
    return accidents.fillna(0, subset=list(CHILD_COUNTS))


def join_child_counts(
    caract: DataFrame,
    child_aggregates: Sequence[DataFrame],
    months: Sequence[str] = MONTHS,
    rules: Sequence[CityRule] = CITY_RULES,
) -> DataFrame:
    """Left join the counted accidents to their child counts, which are pre-aggregated to avoid join fan-out."""
    heavy_keys = find_heavy_keys(cast_join_key(caract), ["num_acc"])
    accidents = select_counted_accidents(caract, months, rules)
    for counts in child_aggregates:
        accidents = salted_join(accidents, counts, ["num_acc"], "left", heavy_keys)
    return fill_missing_counts(accidents)


def aggregate_commune_totals(accidents: DataFrame) -> DataFrame:
    """Aggregate enriched accidents by month and commune.

    Severity is kept as a sum and a count so that the totals are additive across batches.
    """
    return summarize(
        accidents.withColumn("severity", finite_number("grav_max")),
        STATS_KEY,
        nbr_accidents="count(num_acc)",
        nbr_vehicules="sum(veh_count)",
        **sum_aggregates("nb_hommes", "nb_femmes"),
        severity_sum="sum(severity)",
        severity_count="count(severity)",
    )


def compute_published_metrics(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the five published metrics from the output of ``aggregate_commune_totals``."""
    mean_severity = round_metric(F.try_divide("severity_sum", "severity_count"))
    return totals.select(
        *STATS_KEY, *COUNT_COLUMNS, mean_severity.alias("grav_moyenne"), *keep
    )


def compute_commune_stats(
    caract: DataFrame,
    child_aggregates: Sequence[DataFrame],
    months: Sequence[str] = MONTHS,
    rules: Sequence[CityRule] = CITY_RULES,
) -> DataFrame:
    """Compute the commune statistics for all ``months`` in a single pass."""
    return compute_published_metrics(
        aggregate_commune_totals(
            join_child_counts(caract, child_aggregates, months, rules)
        )
    )


def compute_monthly_stats(tables: Tables) -> DataFrame:
    """Compute the statistics for all twelve months from the raw tables."""
    return compute_commune_stats(tables["caract"], child_counts(tables))


def compute_monthly_counts(caract: DataFrame) -> DataFrame:
    """Compute only ``nbr_accidents`` per month and commune, without reading the child tables."""
    return summarize(
        select_counted_accidents(caract), STATS_KEY, nbr_accidents="count(num_acc)"
    )


def monthly_commune_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five metrics per month and commune as monthly CSV folders, and return them."""
    stats = compute_monthly_stats(TableFolder(spark, data_dir))
    return write_monthly_csv(stats, resolve_output_folder(spark, output_dir))


def enrich_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counted accident rows with their child counts, for drilling down into a commune's statistics."""
    tables = TableFolder(spark, data_dir)
    return join_child_counts(tables["caract"], child_counts(tables))


def merge_city_codes(
    spark: SparkSession, data_dir: str, rules: Sequence[CityRule] = CITY_RULES
) -> DataFrame:
    """Map each raw commune code to its normalized code and flag whether a city rule matched."""
    codes = summarize(
        drop_null_commune(TableFolder(spark, data_dir)["caract"]),
        ["com"],
        n_rows="count(*)",
    )
    return codes.select(
        "com",
        commune_code("com", rules).alias("com_insee"),
        match_city_code("com", rules).isNotNull().alias("merged"),
        "n_rows",
    )
