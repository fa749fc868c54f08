"""Per-capita accident and casualty rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.functions.codes import commune_code, zero_pad
from roadtally.operators.reshape import summarize, union_all
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder


def compute_population_deltas(populations: DataFrame) -> DataFrame:
    """Compute the population change per ``com_insee`` for each ``annee`` with a population record.

    A commune's population applies until its next record; if a year has several, the maximum is used. Populations
    roll up to cities with the same code mapping as accidents. Rows with a null or a negative population are ignored.
    """
    valid_populations = populations.dropna().filter("habitants >= 0")
    yearly_populations = summarize(
        valid_populations,
        [zero_pad("code").alias("code"), "annee"],
        habitants="bigint(max(habitants))",
    )
    previous_population = F.lag("habitants", default=0).over(
        Window.partitionBy("code").orderBy("annee")
    )
    deltas = yearly_populations.withColumn(
        "change", F.col("habitants") - previous_population
    )
    return summarize(
        deltas, [commune_code("code").alias("com_insee"), "annee"], change="sum(change)"
    )


def compute_monthly_rates(accidents: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute monthly counts and rates per 100,000 inhabitants, using each commune's population as of that year."""
    counts = summarize(
        accidents,
        ["com_insee", F.trunc("acc_date", "month").alias("month_start")],
        n_accidents="count(*)",
        n_casualties="sum(n_killed + n_hospitalised + n_slight)",
    )
    timeline = union_all(
        [
            counts.withColumn("annee", F.year("month_start")),
            compute_population_deltas(populations),
        ]
    )
    with_population = timeline.withColumn(
        "habitants",
        F.sum("change").over(Window.partitionBy("com_insee").orderBy("annee")),
    )
    return with_population.filter("month_start IS NOT NULL").selectExpr(
        *counts.columns,
        "habitants",
        "try_divide(n_accidents * 100000, habitants) AS accidents_per_100k",
        "try_divide(n_casualties * 100000, habitants) AS casualties_per_100k",
    )


def commune_accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita accident and casualty rates by commune and month, so maps show risk, not population size."""
    tables = TableFolder(spark, data_dir)
    accidents = accidents_with(
        tables,
        ["n_killed", "n_hospitalised", "n_slight"],
        required=["com_insee", "acc_date"],
    )
    return compute_monthly_rates(accidents, tables["populations"])
