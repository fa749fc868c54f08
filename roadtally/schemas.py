"""Schemas for the input tables and the published monthly statistics."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of the four raw accident files, all strings. Tables are listed in load order.
RAW_COLUMNS = {
    "vehicules": tuple(
        "num_acc id_vehicule num_veh senc catv obs obsm choc manv motor occutc".split()
    ),
    "usagers": tuple(
        "num_acc id_usager id_vehicule num_veh place catu grav sexe an_nais trajet "
        "secu1 secu2 secu3 locp actp etatp".split()
    ),
    "lieux": tuple(
        "num_acc catr voie v1 v2 circ nbv vosp prof pr pr1 plan lartpc larrout surf infra situ vma".split()
    ),
    "caract": tuple(
        "num_acc jour mois an hrmn lum dep com agg int atm col adr lat long".split()
    ),
}

MONTHS = tuple(f"{month:02d}" for month in range(1, 13))

# Key and metric columns published for each month and commune.
STATS_KEY = ("mois", "com_insee")
COUNT_COLUMNS = ("nbr_accidents", "nbr_vehicules", "nb_hommes", "nb_femmes")
METRIC_COLUMNS = (*COUNT_COLUMNS, "grav_moyenne")


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])


STATS_SCHEMA = StructType(
    [
        *build_string_schema(STATS_KEY),
        *(StructField(name, LongType()) for name in COUNT_COLUMNS),
        StructField("grav_moyenne", DoubleType()),
    ]
)

# Coordinates are kept as a JSON string because Polygon and MultiPolygon nest to different depths.
GEOMETRY_SCHEMA = build_string_schema(["type", "coordinates"])

TABLE_SCHEMAS = {
    **{table: build_string_schema(columns) for table, columns in RAW_COLUMNS.items()},
    "communes": StructType(
        [
            StructField("fid", LongType()),
            *build_string_schema(["code", "nom"]),
            StructField("geometry", GEOMETRY_SCHEMA),
        ]
    ),
    "livraisons": StructType(
        [
            StructField("file_id", LongType()),
            StructField("received_at", TimestampType()),
            *build_string_schema(["table_name", "file_name", "contenu"]),
        ]
    ),
    "rectifications": StructType(
        [
            StructField("change_id", LongType()),
            StructField("received_at", TimestampType()),
            *build_string_schema(["op", *RAW_COLUMNS["caract"]]),
        ]
    ),
    "fusions": StructType(
        [
            *build_string_schema(["ancien_code", "nouveau_code"]),
            StructField("date_effet", DateType()),
        ]
    ),
    "nomenclature": build_string_schema(
        ["table_name", "column_name", "code", "libelle"]
    ),
    "populations": build_string_schema(["code"])
    .add("annee", "integer")
    .add("habitants", "integer"),
}
