"""Casualty statistics by demographics, road user type and safety equipment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.statistics import wilson_interval
from roadtally.operators.reshape import summarize
from roadtally.plans.facts.children import (
    CASUALTY_COUNTS,
    OCCUPANTS,
    PEDESTRIAN,
    VEHICLE_KINDS,
)
from roadtally.plans.facts.persons import persons_with
from roadtally.sources.tables import TableFolder

# Labels mapped to SQL predicates, evaluated in order; the first match is used.
ROAD_USERS = {"driver": "catu = 1", "passenger": "catu = 2", "pedestrian": "catu = 3"}
SEXES = {"male": "sexe = 1", "female": "sexe = 2"}
AGE_BANDS = {
    "0-17": "age < 18",
    "18-24": "age < 25",
    "25-44": "age < 45",
    "45-64": "age < 65",
    "65+": "age >= 65",
}

# ``secu1`` codes: unprotected means no equipment; protected means a seat belt, helmet or child seat.
UNPROTECTED, PROTECTED = 0, (1, 2, 3)


def _label_by_conditions(
    conditions: Mapping[str, str], alias: str, default: str = "unknown"
) -> Column:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE '{default}' END AS {alias}")


def build_casualty_table(persons: DataFrame) -> DataFrame:
    """Count persons and casualties by year, road user type, sex and age band."""
    group_keys = [
        F.expr("year(acc_date) AS year"),
        _label_by_conditions(ROAD_USERS, "road_user"),
        _label_by_conditions(SEXES, "sex"),
        _label_by_conditions(AGE_BANDS, "age_band"),
    ]
    persons_with_date = persons.filter("acc_date IS NOT NULL")
    return summarize(
        persons_with_date,
        group_keys,
        **CASUALTY_COUNTS,
        serious_share="avg(int(serious))",
    )


def compute_pedestrian_death_rates(persons: DataFrame) -> DataFrame:
    """Compute death rates with 95% Wilson intervals for pedestrians with known injury severity.

    Unknown speed limits are reported as -1.
    """
    vehicle_kind_conditions = {
        kind: f"catv IN {categories}" for kind, categories in VEHICLE_KINDS.items()
    }
    counts = summarize(
        persons.filter(f"catu = {PEDESTRIAN} AND serious IS NOT NULL"),
        [
            F.expr("coalesce(vma, -1) AS vma"),
            _label_by_conditions(vehicle_kind_conditions, "vehicle_kind", "other"),
        ],
        n_pedestrians="count(*)",
        n_killed=CASUALTY_COUNTS["n_killed"],
    )
    low, high = wilson_interval(F.col("n_killed"), F.col("n_pedestrians"))
    return counts.withColumns(
        {
            "death_rate": F.expr("n_killed / n_pedestrians"),
            "rate_low": low,
            "rate_high": high,
        }
    )


def compute_equipment_odds_ratios(persons: DataFrame) -> DataFrame:
    """Compute crude and Mantel-Haenszel odds ratios of serious injury with versus without safety equipment.

    Occupants are stratified by area type (built-up or rural) and 20-year age group. In each stratum's contingency
    table, ``a`` and ``b`` count protected occupants with and without serious injury, and ``c`` and ``d`` are the
    same counts for unprotected occupants.
    """
    strata = summarize(
        persons.filter(
            f"catu IN {OCCUPANTS} AND catv IS NOT NULL AND serious IS NOT NULL"
        ).filter(F.col("secu1").isin(UNPROTECTED, *PROTECTED)),
        ["catv", "agg", F.expr("age div 20 AS age_group")],
        n="count(*)",
        a=f"count_if(secu1 != {UNPROTECTED} AND serious)",
        b=f"count_if(secu1 != {UNPROTECTED} AND NOT serious)",
        c=f"count_if(secu1 = {UNPROTECTED} AND serious)",
        d=f"count_if(secu1 = {UNPROTECTED} AND NOT serious)",
    )
    return summarize(
        strata,
        ["catv"],
        n_protected="sum(a + b)",
        n_unprotected="sum(c + d)",
        crude_odds_ratio="try_divide(double(sum(a)) * sum(d), double(sum(b)) * sum(c))",
        adjusted_odds_ratio="try_divide(sum(double(a) * d / n), sum(double(b) * c / n))",
    )


def casualties_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons and casualties by year, road user type, sex and age band."""
    columns = ["acc_date", "catu", "sexe", "age", "grav", "serious"]
    return build_casualty_table(persons_with(TableFolder(spark, data_dir), columns))


def pedestrian_risk_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pedestrian death rates by speed limit and type of striking vehicle."""
    columns = ["catu", "grav", "serious", "catv", "vma"]
    return compute_pedestrian_death_rates(
        persons_with(TableFolder(spark, data_dir), columns)
    )


def safety_equipment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per vehicle category how much belts, helmets and child seats lower the odds of serious injury."""
    columns = ["catu", "age", "secu1", "serious", "catv", "agg"]
    return compute_equipment_odds_ratios(
        persons_with(TableFolder(spark, data_dir), columns)
    )
