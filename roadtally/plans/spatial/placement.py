"""Spatial joins between accident coordinates and commune boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import commune_code
from roadtally.operators.containment import join_containing_shapes
from roadtally.operators.nearest import find_nearest_site
from roadtally.operators.reshape import summarize
from roadtally.operators.skew import find_heavy_keys, hint_sort_merge, salted_join
from roadtally.plans.boundaries.shapes import (
    get_mappable_features,
    project_communes,
    deduplicate_features,
)
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder, Tables, stage_table


def match_accidents_to_communes(accidents: DataFrame, communes: DataFrame) -> DataFrame:
    """Match each accident to its containing feature (lowest ``fid``) and add a ``verdict`` on its declared commune."""
    distinct_shapes = get_mappable_features(
        deduplicate_features(communes, ["geometry"])
    )
    features = distinct_shapes.selectExpr("fid", "com_insee AS located_code", "shape")
    joined = join_containing_shapes(
        accidents.select("num_acc", "com_insee", "lat", "lon"),
        features,
        keep_misses=True,
    )
    first_match_expr = "min(struct(fid, located_code)) FILTER (WHERE fid IS NOT NULL)"
    first_matches = summarize(
        joined, ["num_acc", "com_insee", "lat"], hit=first_match_expr
    ).select("*", "hit.*")
    verdict = (
        F.when(F.isnull("lat"), "no_position")
        .when(F.isnull("fid"), "outside")
        .when(commune_code("located_code") == F.col("com_insee"), "agrees")
        .otherwise("differs")
    )
    return first_matches.select(
        "num_acc", "com_insee", "fid", "located_code", verdict.alias("verdict")
    )


def find_unmapped_accidents(tables: Tables) -> DataFrame:
    """Return geolocated accidents whose commune code is missing or has no matching feature."""
    accidents = accidents_with(tables, ["lon", "com_insee"], required=["lat"])
    codes = project_communes(tables["communes"]).select("com_insee").distinct()
    skewed_keys = find_heavy_keys(
        tables["caract"].select(commune_code("com").alias("com_insee")), ["com_insee"]
    )
    return salted_join(
        accidents, codes, ["com_insee"], "left_anti", skewed_keys, may_broadcast=True
    )


def find_nearest_centroids(unmapped: DataFrame, communes: DataFrame) -> DataFrame:
    """Match each accident to the nearest feature centroid. The match is null only if no feature is usable."""
    centroids = get_mappable_features(communes).selectExpr(
        "fid", "com_insee AS nearest_code", "lat", "lon"
    )
    nearest = find_nearest_site(unmapped, "num_acc", centroids)
    return unmapped.select("num_acc").join(hint_sort_merge(nearest), "num_acc", "left")


def locate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each accident with a point-in-polygon join and validate its declared commune."""
    tables = TableFolder(spark, data_dir)
    return match_accidents_to_communes(
        stage_table(accidents_with(tables, ["com_insee", "lat", "lon"])),
        tables["communes"],
    )


def nearest_commune_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accidents whose commune code has no boundary to the commune with the nearest centroid."""
    tables = TableFolder(spark, data_dir)
    return find_nearest_centroids(
        stage_table(find_unmapped_accidents(tables)), tables["communes"]
    )
