"""Build nested accident documents."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.values import number
from roadtally.operators.reshape import summarize, union_all
from roadtally.operators.skew import hint_sort_merge, salted_join
from roadtally.plans.facts.accidents import accidents_with
from roadtally.plans.facts.children import VEHICLE_KEY
from roadtally.sources import filesystem
from roadtally.sources.tables import TableFolder, Tables
from roadtally.sources.workspace import resolve_output_path


def build_nested_accidents(tables: Tables) -> DataFrame:
    """Return one row per accident with its ``vehicles`` and their ``persons`` as nested arrays.

    Persons with no matching vehicle are listed in ``unplaced``. Orphan rows are dropped before aggregation and
    duplicates are never collected, so the intermediate arrays are no larger than the output records.
    """
    vehicles = (
        tables["vehicules"]
        .filter("id_vehicule IS NOT NULL")
        .select(*VEHICLE_KEY, number("catv").alias("catv"))
    )
    persons = (
        tables["usagers"]
        .filter("id_usager IS NOT NULL")
        .select(*VEHICLE_KEY, "id_usager")
    )
    by_vehicle = summarize(
        salted_join(
            union_all([vehicles, persons]),
            accidents_with(tables),
            ["num_acc"],
            "left_semi",
        ),
        VEHICLE_KEY,
        listed="bool_or(id_usager IS NULL)",
        catv="min(catv)",
        persons="sort_array(collect_set(id_usager))",
    )
    by_accident = summarize(
        by_vehicle,
        ["num_acc"],
        vehicles="sort_array(collect_list(if(listed, struct(id_vehicule, catv, persons), NULL)))",
        elsewhere="flatten(collect_set(if(listed, NULL, persons)))",
    )
    return (
        accidents_with(tables, ["com_insee"])
        .join(hint_sort_merge(by_accident), "num_acc", "left")
        .selectExpr(
            "num_acc",
            "com_insee",
            "coalesce(vehicles, array()) AS vehicles",
            "coalesce(sort_array(array_except(elsewhere, flatten(vehicles.persons))), array()) AS unplaced",
        )
    )


def accident_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accidents as JSON Lines, with vehicles and persons nested in each document."""
    documents = build_nested_accidents(TableFolder(spark, data_dir))
    output_path = resolve_output_path(spark, "accident_documents", output_dir)
    documents.write.json(output_path, mode="overwrite", ignoreNullFields=False)
    return spark.read.json(filesystem.escape_glob(output_path), schema=documents.schema)
