"""Check referential integrity and key uniqueness, which the raw tables do not enforce."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators.reshape import summarize, sum_aggregates, union_all
from roadtally.operators.skew import salted_join
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources.tables import TableFolder, Tables
from roadtally.sources.workspace import run_concurrently

# The expected primary key of each table that has one.
IDENTIFIERS = {"caract": "num_acc", "vehicules": "id_vehicule", "usagers": "id_usager"}

# SQL for the number of rows with each violation type, given an accident ID's row counts in the four tables.
LINK_PROBLEMS = {
    "orphan_vehicle": "if(reported, 0, vehicules)",
    "orphan_person": "if(reported, 0, usagers)",
    "orphan_place": "if(reported, 0, lieux)",
    "no_key": "if(reported, 0, caract)",
    "no_vehicle": "if(reported AND vehicules = 0, caract, 0)",
    "no_person": "if(reported AND usagers = 0, caract, 0)",
    "no_place": "if(reported AND lieux = 0, caract, 0)",
    "unknown_vehicle": "if(reported, without_vehicle, 0)",
}


def find_integrity_violations(tables: Tables) -> DataFrame:
    """Count the affected rows per accident ID for each violation type in ``LINK_PROBLEMS``.

    The keys of all four tables are unioned and aggregated instead of joined, so skewed keys add no extra cost.
    """
    keys = union_all(
        tables[table].selectExpr(
            f"'{table}' AS source", *sorted({"num_acc", "id_vehicule"} & set(columns))
        )
        for table, columns in RAW_COLUMNS.items()
    )
    per_vehicle = summarize(
        keys,
        ["num_acc", "id_vehicule"],
        **{table: f"count_if(source = '{table}')" for table in RAW_COLUMNS},
    )
    per_accident = summarize(
        per_vehicle,
        ["num_acc"],
        **sum_aggregates(*RAW_COLUMNS),
        without_vehicle="sum(if(id_vehicule IS NULL OR vehicules = 0, usagers, 0))",
    )
    stack_args = ", ".join(
        f"'{problem}', {count_sql}" for problem, count_sql in LINK_PROBLEMS.items()
    )
    return (
        per_accident.selectExpr("*", "num_acc IS NOT NULL AND caract > 0 AS reported")
        .selectExpr(
            "num_acc", f"stack({len(LINK_PROBLEMS)}, {stack_args}) AS (problem, n_rows)"
        )
        .filter("n_rows > 0")
        .select("problem", "num_acc", "n_rows")
    )


def find_duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    """Find the duplicate primary keys in a raw table and the columns in which their rows differ."""
    key = IDENTIFIERS[table]
    columns = RAW_COLUMNS[table]
    keyed = df.filter(f"{key} IS NOT NULL")
    duplicate_keys = summarize(keyed, [key], n="count(*)").filter("n > 1").select(key)
    versions = summarize(
        salted_join(keyed, duplicate_keys, [key], "left_semi"), columns, n="count(*)"
    )
    diff_sql = ", ".join(
        f"if(min(`{name}`) != max(`{name}`) OR count(`{name}`) NOT IN (0, count(*)), '{name}', NULL)"
        for name in columns
        if name != key
    )
    return summarize(
        versions,
        [key],
        n_rows="sum(n)",
        n_versions="count(*)",
        differing_columns=f"concat_ws(',', {diff_sql})",
    ).selectExpr(
        f"'{table}' AS table_name",
        f"{key} AS key_value",
        "n_rows",
        "n_versions",
        "differing_columns",
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity violations between accidents, vehicles, persons and locations."""
    return find_integrity_violations(TableFolder(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate accident, vehicle and person keys, distinguishing exact duplicates from conflicting rows."""
    tables = TableFolder(spark, data_dir)
    return union_all(
        run_concurrently(
            spark, lambda table: find_duplicate_keys(tables[table], table), IDENTIFIERS
        )
    )
