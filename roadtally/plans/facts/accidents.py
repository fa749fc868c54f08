"""Build one typed row per accident, enriched with vehicle counts, casualty counts and road attributes.

Only the source tables and raw columns needed for the requested output columns are read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import commune_code, department_code
from roadtally.functions.values import parse_date, parse_utc_timestamp, number, position
from roadtally.operators.reshape import evaluate_once, get_max_row_per_key
from roadtally.operators.skew import hint_sort_merge
from roadtally.plans.facts.children import (
    CASUALTY_COUNTS,
    ROAD_COLUMNS,
    count_casualties,
    select_main_road,
    count_distinct_vehicles,
)
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources import filesystem
from roadtally.sources.tables import ACCIDENT_FACTS, TableFolder, Tables, write_table
from roadtally.sources.workspace import (
    run_concurrently,
    resolve_output_folder,
    resolve_output_path,
)

# Maps each typed column to (last raw column it depends on, expression builder).
TYPED_COLUMNS: dict[str, tuple[str, Callable[[], Column]]] = {
    "com_insee": ("com", lambda: commune_code("com")),
    "departement": ("com", lambda: department_code(commune_code("com"))),
    "acc_date": ("an", lambda: parse_date("an", "mois", "jour")),
    "occurred_at": (
        "hrmn",
        lambda: parse_utc_timestamp(parse_date("an", "mois", "jour"), "hrmn"),
    ),
    "lat": ("long", lambda: position("lat", "long")[0]),
    "lon": ("long", lambda: position("lat", "long")[1]),
    "lum": ("lum", lambda: number("lum")),
    "agg": ("agg", lambda: number("agg")),
    "inter": ("int", lambda: number("int")),
    "atm": ("atm", lambda: number("atm")),
    "col": ("col", lambda: number("col")),
    "adr": ("adr", lambda: F.col("adr")),
}

# An accident is serious if any of these counts is positive.
SERIOUS_COUNTS = ("n_killed", "n_hospitalised")

FACT_COLUMNS = (
    "com_insee",
    "acc_date",
    "n_vehicles",
    *CASUALTY_COUNTS,
    "serious",
    *ROAD_COLUMNS,
)


def select_typed_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("num_acc",)
) -> DataFrame:
    """Select ``keep`` and the requested ``TYPED_COLUMNS`` from raw accident rows. Supports streaming DataFrames."""
    if columns:
        df = evaluate_once(df, **{name: TYPED_COLUMNS[name][1]() for name in columns})
    return df.selectExpr(*keep, *columns)


def _with_facts(
    accidents: DataFrame, tables: Tables, fact_columns: Sequence[str]
) -> DataFrame:
    """Join the child tables needed for ``fact_columns``. All join inputs are already partitioned by accident number."""

    def join_child(df: DataFrame, child_df: DataFrame) -> DataFrame:
        return df.join(hint_sort_merge(child_df), "num_acc", "left")

    if "n_vehicles" in fact_columns:
        accidents = join_child(
            accidents, count_distinct_vehicles(tables["vehicules"])
        ).fillna(0, subset=["n_vehicles"])
    needed_columns = [
        *fact_columns,
        *(SERIOUS_COUNTS if "serious" in fact_columns else ()),
    ]
    if count_columns := [name for name in CASUALTY_COUNTS if name in needed_columns]:
        accidents = join_child(
            accidents, count_casualties(tables["usagers"], count_columns)
        ).fillna(0, subset=count_columns)
    if "serious" in fact_columns:
        accidents = accidents.withColumn("serious", F.greatest(*SERIOUS_COUNTS) > 0)
    if set(ROAD_COLUMNS).intersection(fact_columns):
        accidents = join_child(accidents, select_main_road(tables["lieux"]))
    return accidents


def _derive_accident_columns(
    tables: Tables, requested_columns: Sequence[str]
) -> DataFrame:
    typed_columns = [name for name in requested_columns if name in TYPED_COLUMNS]
    fact_columns = [name for name in requested_columns if name not in TYPED_COLUMNS]
    accidents = get_max_row_per_key(
        tables["caract"].filter("num_acc IS NOT NULL"),
        keys=["num_acc"],
        order=RAW_COLUMNS["caract"][1:],
        needed=[TYPED_COLUMNS[name][0] for name in typed_columns],
    )
    return select_typed_columns(
        _with_facts(accidents, tables, fact_columns),
        typed_columns,
        keep=["num_acc", *fact_columns],
    )


def accidents_with(
    tables: Tables, columns: Sequence[str] = (), required: Sequence[str] = ()
) -> DataFrame:
    """Return ``num_acc`` and the requested typed and fact columns, dropping rows with a null ``required`` column.

    Accidents are deduplicated to their lexicographically greatest raw row, so row order and duplicates do not
    affect the result. Uses the stored fact table if ``tables`` includes it.
    """
    requested_columns = [*required, *columns]
    stored_facts = tables.get(ACCIDENT_FACTS)
    accidents = (
        _derive_accident_columns(tables, requested_columns)
        if stored_facts is None
        else stored_facts
    )
    return (
        accidents.dropna(subset=list(required)) if required else accidents
    ).selectExpr("num_acc", *requested_columns)


def clean_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed table with one row per accident, and quarantine raw rows with a null ``num_acc``."""
    tables = TableFolder(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    outputs = {
        "accidents": accidents_with(tables, list(TYPED_COLUMNS)),
        "quarantine": tables["caract"].filter("num_acc IS NULL"),
    }
    accidents, _ = run_concurrently(
        spark,
        lambda name: write_table(outputs[name], filesystem.join(output_root, name)),
        outputs,
    )
    return accidents


def accident_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accident fact table with vehicle counts, casualty counts by injury severity and the main road."""
    facts = accidents_with(TableFolder(spark, data_dir), FACT_COLUMNS)
    return write_table(facts, resolve_output_path(spark, "accident_facts", output_dir))
