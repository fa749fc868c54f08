"""Measure how the severity code and city rule conventions distort the published metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import match_city_code, truncate_code, zero_pad
from roadtally.functions.values import number
from roadtally.operators.reshape import summarize
from roadtally.operators.skew import salted_join
from roadtally.plans.boundaries.shapes import project_communes
from roadtally.plans.facts.children import HOSPITALISED, KILLED, SLIGHTLY_HURT, UNHURT
from roadtally.plans.monthly.stats import select_counted_accidents, filter_months
from roadtally.sources.tables import TableFolder

# The ``grav`` codes, ordered from least to most severe.
OUTCOMES = {
    UNHURT: "unhurt",
    SLIGHTLY_HURT: "slightly_hurt",
    HOSPITALISED: "hospitalised",
    KILLED: "killed",
}


def compare_severity_to_outcomes(caract: DataFrame, usagers: DataFrame) -> DataFrame:
    """Count the accident rows in the statistics by month, published severity code and ``worst_outcome``."""
    per_accident = summarize(
        usagers.filter("num_acc IS NOT NULL"),
        ["num_acc"],
        grav_max="max(grav)",
        worst=F.max(F.array_position(F.lit(list(OUTCOMES)), number("grav"))).cast(
            "int"
        ),
    )
    accidents = salted_join(
        select_counted_accidents(caract.filter("num_acc IS NOT NULL")),
        per_accident,
        ["num_acc"],
        "left",
    )
    outcome = F.get(
        F.lit(["unknown", *OUTCOMES.values()]), F.zeroifnull("worst")
    ).alias("worst_outcome")
    return summarize(accidents, ["mois", "grav_max", outcome], n_accidents="count(*)")


def find_remapped_city_codes(caract: DataFrame, communes: DataFrame) -> DataFrame:
    """Find communes that have their own boundary but whose accidents are remapped to another code by a city rule."""
    codes = [
        zero_pad(truncate_code("com")).alias("com_insee"),
        match_city_code("com").alias("counted_as"),
    ]
    accident_counts = summarize(
        filter_months(caract.filter("num_acc IS NOT NULL")),
        codes,
        n_accidents="count(*)",
    )
    commune_names = summarize(
        project_communes(communes),
        ["com_insee"],
        nom_commune="min_by(nom_commune, fid)",
    )
    return commune_names.join(
        accident_counts.filter("com_insee != counted_as"), "com_insee"
    )


def severity_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published severity code with the worst actual outcome.

    They can differ because the code for a slight injury sorts above the code for a death.
    """
    tables = TableFolder(spark, data_dir)
    return compare_severity_to_outcomes(tables["caract"], tables["usagers"])


def absorbed_commune_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report communes that appear accident-free on the maps only because a city rule remaps their accidents."""
    tables = TableFolder(spark, data_dir)
    return find_remapped_city_codes(tables["caract"], tables["communes"])
