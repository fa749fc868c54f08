"""Build monthly choropleth maps as vector tiles, so that a browser loads only the current viewport."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.tiles import (
    TILE_PIXELS,
    clip_to_tile,
    covering_tiles,
    to_web_mercator,
    fall_back_to_pixel,
    snap_to_pixels,
)
from roadtally.functions.vector_tile import encode_shape_column, encode_tile_column
from roadtally.operators.reshape import evaluate_once, summarize
from roadtally.plans.boundaries.shapes import get_mappable_features
from roadtally.plans.report.layers import get_active_counts, assign_colour_classes
from roadtally.sources.tables import TableFolder, stage_table, write_table
from roadtally.sources.workspace import resolve_output_path

LAYER_NAME = "communes"
ZOOMS = (5, 6, 7, 8, 9)
PROPERTIES = ("com_insee", "nom_commune", "nbr_accidents", "class_index")
TILE_KEY = ["zoom", "tile_x", "tile_y"]


def clip_features_to_tiles(
    features: DataFrame, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Simplify each feature and clip it into one ``part`` per covering tile. Sub-pixel shapes become one pixel."""
    projected = evaluate_once(
        features.select("fid", "shape"), projected=to_web_mercator("shape")
    )
    per_zoom = projected.select(
        "fid", "projected", F.explode(F.lit(list(zooms))).alias("zoom")
    )
    snapped = evaluate_once(per_zoom, pixels=snap_to_pixels("projected", F.col("zoom")))
    simplified = evaluate_once(
        snapped,
        pixels=fall_back_to_pixel(F.col("pixels"), F.col("projected"), F.col("zoom")),
    )
    return (
        simplified.select(
            "fid", "zoom", "pixels", F.explode(covering_tiles("pixels")).alias("tile")
        )
        .filter("tile.x < shiftleft(1, zoom)")
        .withColumn("part", clip_to_tile("pixels", F.col("tile")))
        .selectExpr(
            "fid", "zoom", "int(tile.x) AS tile_x", "int(tile.y) AS tile_y", "part"
        )
    )


def build_monthly_tiles(
    layer: DataFrame, communes: DataFrame, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Build one encoded ``tile`` per month and tile key. Shapes are clipped and encoded once for all months."""
    layer_features = get_mappable_features(communes.join(layer, "fid", "left_semi"))
    parts = stage_table(
        clip_features_to_tiles(layer_features, zooms).select(
            "fid", *TILE_KEY, encode_shape_column("part").alias("geometry")
        )
    )
    feature_expr = (
        f"struct(fid AS id, struct({', '.join(PROPERTIES)}) AS properties, geometry)"
    )
    tiles = summarize(
        parts.filter("length(geometry) > 0").join(layer, "fid"),
        ["mois", *TILE_KEY],
        n_features="count(*)",
        features=f"sort_array(collect_list({feature_expr}))",
    )
    return tiles.withColumn(
        "tile", encode_tile_column(LAYER_NAME, TILE_PIXELS, "features")
    ).drop("features")


def choropleth_vector_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zooms: Sequence[int] = ZOOMS,
) -> DataFrame:
    """Write the monthly commune layers as simplified vector tiles, with no gaps between neighbours.

    The tiles are stored as a table partitioned by month and zoom level, ready for a tile server.
    """
    tables = TableFolder(spark, data_dir)
    layer = stage_table(
        assign_colour_classes(get_active_counts(tables)).select(
            "mois", "fid", *PROPERTIES
        )
    )
    tiles = build_monthly_tiles(layer, tables["communes"], zooms)
    return write_table(
        tiles, resolve_output_path(spark, "vector_tiles", output_dir), ["mois", "zoom"]
    )
