"""Deduplicate vehicles, persons and roads, and aggregate them per accident.

Rows are deduplicated by vehicle or person key before aggregating per accident, so the rows of a heavily skewed
accident number are distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.values import number
from roadtally.operators.reshape import evaluate_once, get_max_row_per_key, summarize
from roadtally.schemas import RAW_COLUMNS

# Injury codes (``grav``). These are not ordered by severity.
UNHURT = 1
KILLED = 2
HOSPITALISED = 3
SLIGHTLY_HURT = 4

# Road user category codes (``catu``). Occupants are drivers and passengers.
OCCUPANTS, PEDESTRIAN = (1, 2), 3

# Vehicle category codes (``catv``), grouped by vehicle type.
VEHICLE_KINDS = {
    "two_wheeler": (1, 2, 30, 31, 33, 50),
    "light": (7, 10),
    "heavy": (14, 17, 37, 38),
}

# Speed limits outside this range, in km/h, are treated as data entry errors.
PLAUSIBLE_SPEED_LIMITS = (10, 130)

COUNTED_INJURIES = {
    "n_killed": KILLED,
    "n_hospitalised": HOSPITALISED,
    "n_slight": SLIGHTLY_HURT,
}
CASUALTY_COUNTS = {
    "n_persons": "count(*)",
    **{name: f"count_if(grav = {code})" for name, code in COUNTED_INJURIES.items()},
}
ROAD_COLUMNS = ("catr", "vma", "surf")
VEHICLE_KEY = ["num_acc", "id_vehicule"]
PERSON_KEY = ["num_acc", "id_usager"]


def deduplicate_vehicles(vehicules: DataFrame) -> DataFrame:
    """Return one row per non-null vehicle key, with its minimum category code ``catv``."""
    valid_vehicles = vehicules.filter("num_acc IS NOT NULL AND id_vehicule IS NOT NULL")
    return summarize(valid_vehicles, VEHICLE_KEY, catv=F.min(number("catv")))


def deduplicate_persons(usagers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lexicographically greatest raw row per non-null person key, with at least the given ``columns``."""
    valid_persons = usagers.filter("num_acc IS NOT NULL AND id_usager IS NOT NULL")
    return get_max_row_per_key(
        valid_persons, PERSON_KEY, RAW_COLUMNS["usagers"][2:], columns
    )


def count_distinct_vehicles(vehicules: DataFrame) -> DataFrame:
    """Count distinct vehicles per accident as ``n_vehicles``."""
    return summarize(
        deduplicate_vehicles(vehicules), ["num_acc"], n_vehicles="count(*)"
    )


def count_casualties(usagers: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Compute the requested ``CASUALTY_COUNTS`` per accident.

    Persons who contribute to none of these counts are filtered out before the second shuffle.
    """
    persons = evaluate_once(deduplicate_persons(usagers, ["grav"]), grav=number("grav"))
    if "n_persons" not in count_columns:
        persons = persons.filter(
            F.col("grav").isin([COUNTED_INJURIES[name] for name in count_columns])
        )
    return summarize(
        persons, ["num_acc"], **{name: CASUALTY_COUNTS[name] for name in count_columns}
    )


def select_main_road(lieux: DataFrame) -> DataFrame:
    """Select each accident's main road by highest class, then highest speed limit, then best surface, nulls last."""
    speed_limit = number("vma")
    roads = lieux.filter("num_acc IS NOT NULL").select(
        "num_acc",
        number("catr").alias("catr"),
        F.when(speed_limit.between(*PLAUSIBLE_SPEED_LIMITS), speed_limit).alias("vma"),
        number("surf").alias("surf"),
    )
    sort_key = (
        "struct(catr IS NULL, catr, vma IS NULL, -vma AS slowness, surf IS NULL, surf)"
    )
    return summarize(roads, ["num_acc"], road=f"min({sort_key})").selectExpr(
        "num_acc", "road.catr", "-road.slowness AS vma", "road.surf"
    )
