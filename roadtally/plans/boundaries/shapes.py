"""Parse and validate boundary features, and compute their areas and centroids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import CODE_WIDTH, zero_pad
from roadtally.functions.geometry import (
    GEOMETRY_TYPES,
    bounding_box,
    centroid,
    parse_shape,
    all_rings_closed,
    shape_points,
)
from roadtally.operators.reshape import evaluate_once, summarize, union_all
from roadtally.sources.geojson import scan_geojson
from roadtally.sources.tables import TableFolder, write_table

# Shapes with an area at or below this threshold, in square degrees, are degenerate.
MIN_AREA_DEG2 = 1e-12


def project_communes(communes: DataFrame) -> DataFrame:
    """Rename feature columns and zero-pad commune codes to match the statistics schema."""
    return communes.select(
        "fid",
        zero_pad("code").alias("com_insee"),
        F.expr("nom AS nom_commune"),
        "geometry",
    )


def with_shapes(features: DataFrame) -> DataFrame:
    """Add the parsed ``shape``. Parsing is CPU-intensive for the input size, so repartition across all cores."""
    num_partitions = features.sparkSession.sparkContext.defaultParallelism
    return evaluate_once(
        features.repartition(num_partitions, "fid"),
        shape=parse_shape(F.col("geometry")),
    )


def measure_features(communes: DataFrame) -> DataFrame:
    """Return every feature with its ``shape`` and, if ``usable``, its ``area_deg2`` and centroid (``lat``, ``lon``).

    A usable feature is a well-formed Polygon or MultiPolygon with closed rings and a finite area above
    ``MIN_AREA_DEG2``.
    """
    shapes = with_shapes(project_communes(communes))
    measured = evaluate_once(
        shapes, surface=F.when(all_rings_closed("shape"), centroid("shape"))
    )
    is_usable = f"coalesce(surface.area > {MIN_AREA_DEG2} AND surface.area < double('Infinity'), false)"
    return measured.selectExpr(
        *shapes.columns,
        f"{is_usable} AS usable",
        f"if({is_usable}, surface.area, NULL) AS area_deg2",
        f"if({is_usable}, surface.lat, NULL) AS lat",
        f"if({is_usable}, surface.lon, NULL) AS lon",
    )


def get_mappable_features(communes: DataFrame) -> DataFrame:
    """Return the usable features that have a commune code to join accidents on."""
    return measure_features(communes).filter("usable AND com_insee IS NOT NULL")


def deduplicate_features(communes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop features with a null code and deduplicate on the raw columns in ``keys``, keeping the lowest ``fid``."""
    value_fields = ", ".join(
        name for name in ("fid", "code", "nom", "geometry") if name not in keys
    )
    deduplicated = summarize(
        communes.filter("code IS NOT NULL"), keys, first=f"min(struct({value_fields}))"
    )
    return deduplicated.select(*keys, "first.*")


def import_boundaries(
    spark: SparkSession, boundary_file: str, data_dir: str
) -> DataFrame:
    """Import a GeoJSON file as the boundary table in ``data_dir`` and return the table."""
    return write_table(
        scan_geojson(spark, boundary_file),
        TableFolder(spark, data_dir).path("communes"),
    )


def describe_shapes(communes: DataFrame) -> DataFrame:
    """Return each feature's geometry type, bounding box, and polygon, ring and point counts."""
    points = shape_points("shape")
    return with_shapes(project_communes(communes)).select(
        "fid",
        "com_insee",
        "nom_commune",
        F.col("geometry.type").alias("geometry_type"),
        F.array_size("shape").alias("n_polygons"),
        F.array_size(F.flatten("shape")).alias("n_rings"),
        F.array_size(points).alias("n_points"),
        *(bound.alias(name) for name, bound in bounding_box(points).items()),
    )


def find_boundary_problems(communes: DataFrame) -> DataFrame:
    """Return one (``fid``, ``problem``) row per validation failure in a feature's code, name or geometry."""
    attribute_problems = communes.selectExpr(
        "fid",
        f"""explode(array_compact(array(
            if(code IS NULL, 'no_code', NULL),
            if(length(code) < {CODE_WIDTH}, 'short_code', NULL),
            if(nom IS NULL OR trim(nom) = '', 'no_name', NULL)
        ))) AS problem""",
    )
    codes = project_communes(communes).select("fid", "com_insee")
    duplicate_codes = summarize(codes, ["com_insee"], n_features="count(*)").filter(
        "n_features > 1"
    )
    duplicate_problems = codes.join(
        duplicate_codes, "com_insee", "left_semi"
    ).selectExpr("fid", "'repeated_code' AS problem")
    unusable_reason = (
        F.when(
            F.expr("geometry.type IS NULL OR geometry.coordinates IS NULL"),
            "no_geometry",
        )
        .when(~F.col("geometry.type").isin(*GEOMETRY_TYPES), "other_type")
        .when(F.isnull("shape"), "bad_coordinates")
        .when(~all_rings_closed("shape"), "bad_ring")
        .otherwise("no_area")
    )
    geometry_problems = (
        measure_features(communes)
        .filter("NOT usable")
        .select("fid", unusable_reason.alias("problem"))
    )
    return union_all([attribute_problems, duplicate_problems, geometry_problems])


def commune_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar area and centroid of every commune shape."""
    features = measure_features(TableFolder(spark, data_dir)["communes"])
    return features.select("fid", "com_insee", "usable", "area_deg2", "lat", "lon")


def boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality problems in the boundary features before they are used in maps."""
    return find_boundary_problems(TableFolder(spark, data_dir)["communes"])
