"""Commune shapes dissolved into departments, for the zoomed-out map."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.codes import department_code
from roadtally.operators.outlines import build_outline_geometries
from roadtally.operators.reshape import summarize
from roadtally.plans.boundaries.neighbours import (
    EDGE_COLUMNS,
    EDGE_LENGTH,
    extract_commune_edges,
)
from roadtally.plans.boundaries.shapes import get_mappable_features
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.geojson import build_feature_json, write_features
from roadtally.sources.tables import TableFolder, Tables, stage_table
from roadtally.sources.workspace import materialize, resolve_output_path

DEPARTMENT_STATS_COLUMNS = [
    "departement",
    "n_communes",
    "n_edges",
    "outline_deg",
    "area_deg2",
    "n_accidents",
    "density",
]


def find_outline_edges(features: DataFrame) -> DataFrame:
    """Return each department's edges that belong to exactly one of its communes, dropping shared internal edges."""
    edges = extract_commune_edges(features).withColumn(
        "departement", department_code("com_insee")
    )
    flagged_edges = summarize(
        edges, ["departement", *EDGE_COLUMNS], alone="min(com_insee) = max(com_insee)"
    )
    return flagged_edges.filter("alone").drop("alone")


def build_department_layer(tables: Tables) -> DataFrame:
    """Return each department's statistics and its outline as a GeoJSON string. Duplicate features count once."""
    features = materialize(
        get_mappable_features(tables["communes"]).selectExpr(
            "com_insee",
            "shape",
            "area_deg2",
            "sha2(geometry.coordinates, 256) AS fingerprint",
        )
    )
    areas = summarize(
        features.drop("shape").distinct(),
        [department_code("com_insee").alias("departement")],
        n_communes="count(DISTINCT com_insee)",
        area_deg2="sum(area_deg2)",
    )
    edges = stage_table(find_outline_edges(features)).selectExpr(
        "*", f"array({', '.join(EDGE_COLUMNS)}) AS edge"
    )
    perimeters = summarize(
        edges, ["departement"], n_edges="count(*)", outline_deg=f"sum({EDGE_LENGTH})"
    )
    outlines = perimeters.join(
        build_outline_geometries(edges, "departement"), "departement", "left"
    )
    accident_counts = summarize(
        accidents_with(tables, ["departement"]), ["departement"], n_accidents="count(*)"
    )
    return (
        areas.join(outlines, "departement", "left")
        .join(accident_counts, "departement", "left")
        .fillna(0)
        .selectExpr("*", "n_accidents / area_deg2 AS density")
        .select(*DEPARTMENT_STATS_COLUMNS, "geometry")
    )


def department_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each department's outline and accident density as a GeoJSON feature, and return the statistics."""
    layer = materialize(build_department_layer(TableFolder(spark, data_dir)))
    features = layer.select(
        build_feature_json("departement", DEPARTMENT_STATS_COLUMNS, "geometry").alias(
            "feature"
        )
    )
    write_features(features, resolve_output_path(spark, "departments", output_dir))
    return layer.drop("geometry")
