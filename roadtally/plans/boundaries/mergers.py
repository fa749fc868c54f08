"""Aggregate accident counts by current commune code, accounting for mergers."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators.chains import resolve_chain_ends
from roadtally.operators.reshape import summarize
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder
from roadtally.sources.workspace import materialize


def get_successor_codes(fusions: DataFrame) -> DataFrame:
    """Return each retired code's successor from its latest merger.

    Undated mergers rank last, and ties are broken by the smallest successor code.
    """
    successor_expr = "min(struct(date_effet IS NULL, -unix_date(date_effet), nouveau_code)).nouveau_code"
    mergers = fusions.filter("ancien_code IS NOT NULL AND nouveau_code IS NOT NULL")
    return summarize(
        mergers, ["ancien_code"], successor=successor_expr
    ).withColumnRenamed("ancien_code", "node")


def with_current_codes(counts: DataFrame, fusions: DataFrame) -> DataFrame:
    """Add ``current_code`` and its accident total to each commune. Both are null if the merger chain has a cycle."""
    chain_ends = resolve_chain_ends(get_successor_codes(fusions)).selectExpr(
        "node AS com_insee", "last", "hops", "true AS retired"
    )
    resolved = materialize(
        counts.join(chain_ends, "com_insee", "left").selectExpr(
            "com_insee",
            "if(retired, last, com_insee) AS current_code",
            "int(if(retired, hops, 0)) AS hops",
            "retired IS NOT NULL AND last IS NULL AS loops",
            "n_accidents",
        )
    )
    totals = summarize(resolved, ["current_code"], current_total="sum(n_accidents)")
    return resolved.join(totals, "current_code", "left").select(
        *resolved.columns, "current_total"
    )


def resolve_merged_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve commune merger chains to attribute accidents under retired codes to the current code."""
    tables = TableFolder(spark, data_dir)
    counts = summarize(
        accidents_with(tables, required=["com_insee"]),
        ["com_insee"],
        n_accidents="count(*)",
    )
    return with_current_codes(counts, tables["fusions"])
