"""Person fact table: one typed row per person involved, with vehicle, accident and road attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.values import number
from roadtally.operators.reshape import union_all
from roadtally.operators.skew import find_heavy_keys, hint_sort_merge, salted_join
from roadtally.plans.facts.accidents import accidents_with
from roadtally.plans.facts.children import (
    HOSPITALISED,
    KILLED,
    PERSON_KEY,
    SLIGHTLY_HURT,
    UNHURT,
    VEHICLE_KEY,
    deduplicate_persons,
    deduplicate_vehicles,
)
from roadtally.sources.tables import PERSON_FACTS, TableFolder, Tables, write_table
from roadtally.sources.workspace import resolve_output_path

MAX_AGE = 110

PERSON_COLUMNS = tuple(
    "acc_date catu sexe age secu1 grav serious catv lum agg col vma n_vehicles".split()
)

# Maps each person-level column to its raw source column and SQL expression.
_PERSON_LEVEL_COLUMNS = {
    "catu": ("catu", "catu"),
    "sexe": ("sexe", "sexe"),
    "secu1": ("secu1", "secu1"),
    "grav": ("grav", "grav"),
    "serious": (
        "grav",
        f"if(grav BETWEEN {UNHURT} AND {SLIGHTLY_HURT}, grav IN ({KILLED}, {HOSPITALISED}), NULL)",
    ),
    "age": (
        "an_nais",
        f"if(year(acc_date) - an_nais BETWEEN 0 AND {MAX_AGE}, year(acc_date) - an_nais, NULL)",
    ),
}


def persons_with(
    tables: Tables,
    columns: Sequence[str] = PERSON_COLUMNS,
    keep_unoccupied: bool = False,
) -> DataFrame:
    """Return ``num_acc``, ``id_usager`` and the requested person or accident columns for persons in known accidents.

    ``catv`` is the category of the person's vehicle or, for a pedestrian, of the vehicle that struck them. With
    ``keep_unoccupied``, each accident or vehicle without persons produces a row with null person columns.
    Otherwise the materialized fact table is used if ``tables`` includes it.
    """
    if not keep_unoccupied and (stored_facts := tables.get(PERSON_FACTS)) is not None:
        return stored_facts.select(*PERSON_KEY, *columns)
    usagers = tables["usagers"]
    raw_columns = sorted(
        {
            _PERSON_LEVEL_COLUMNS[name][0]
            for name in columns
            if name in _PERSON_LEVEL_COLUMNS
        }
    )
    persons = deduplicate_persons(usagers, ["id_vehicule", *raw_columns]).select(
        *PERSON_KEY, "id_vehicule", *(number(name).alias(name) for name in raw_columns)
    )
    if keep_unoccupied:
        persons_with_id = usagers.filter("id_usager IS NOT NULL")
        for parent_df, join_key in (accidents_with(tables), ["num_acc"]), (
            deduplicate_vehicles(tables["vehicules"]),
            VEHICLE_KEY,
        ):
            occupied_keys = hint_sort_merge(persons_with_id.select(join_key).distinct())
            persons = union_all(
                [
                    persons,
                    parent_df.select(join_key).join(
                        occupied_keys, join_key, "left_anti"
                    ),
                ]
            )

    def join_with_salting(
        left: DataFrame, right: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        return salted_join(
            left, right, on, how, find_heavy_keys(usagers, on), has_copies=False
        )

    if "catv" in columns:
        persons = join_with_salting(
            persons, deduplicate_vehicles(tables["vehicules"]), VEHICLE_KEY, "left"
        )
    accident_columns = {"acc_date" if name == "age" else name for name in columns} - {
        "catv",
        *_PERSON_LEVEL_COLUMNS,
    }
    persons = join_with_salting(
        persons, accidents_with(tables, sorted(accident_columns)), ["num_acc"], "inner"
    )
    return persons.selectExpr(
        *PERSON_KEY,
        *(
            (
                f"{_PERSON_LEVEL_COLUMNS[name][1]} AS {name}"
                if name in _PERSON_LEVEL_COLUMNS
                else name
            )
            for name in columns
        ),
    )


def person_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the person fact table, with one row per person even if the raw tables contain duplicates."""
    return write_table(
        persons_with(TableFolder(spark, data_dir)),
        resolve_output_path(spark, "person_facts", output_dir),
    )
