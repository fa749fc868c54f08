"""Monthly map layers: choropleth shapes, legend, markers and GeoJSON features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.classes import assign_class, compute_class_breaks
from roadtally.functions.formatting import format_marker_label, marker_radius
from roadtally.functions.geometry import SHAPE_TYPE, to_multipolygon_json, shape_points
from roadtally.operators.reshape import evaluate_once, summarize
from roadtally.plans.boundaries.shapes import measure_features, project_communes
from roadtally.plans.monthly.stats import compute_monthly_counts, compute_monthly_stats
from roadtally.plans.report.summary import (
    filter_min_accidents,
    keep_active_communes,
    compute_max_accidents,
)
from roadtally.schemas import METRIC_COLUMNS
from roadtally.sources.geojson import (
    build_feature_json,
    build_geometry_json,
    write_features,
)
from roadtally.sources.monthly_folders import fill_missing_metrics
from roadtally.sources.tables import TableFolder, Tables, write_table
from roadtally.sources.workspace import resolve_output_path

CLASS_COLUMNS = ("class_index", "class_low", "class_high")


def get_active_counts(tables: Tables) -> DataFrame:
    """Return the active rows with the accident count as their only metric."""
    return keep_active_communes(
        project_communes(tables["communes"]), compute_monthly_counts(tables["caract"])
    )


def month_breaks(active_rows: DataFrame) -> DataFrame:
    """Compute each month's maximum accident count (``largest``) and class ``breaks``."""
    return compute_max_accidents(active_rows).withColumn(
        "breaks", compute_class_breaks(F.col("largest"))
    )


def assign_colour_classes(active_rows: DataFrame, min_accidents: int = 1) -> DataFrame:
    """Assign a colour class to each active row with at least ``min_accidents`` accidents.

    Class breaks are computed before filtering, so the threshold does not affect them.
    """
    monthly_breaks = F.broadcast(month_breaks(active_rows).drop("largest"))
    return (
        filter_min_accidents(active_rows, min_accidents)
        .join(monthly_breaks, "mois")
        .withColumn(
            "class_index", assign_class(F.col("nbr_accidents"), F.col("breaks"))
        )
        .selectExpr(
            "* EXCEPT (breaks)",
            "breaks[class_index] AS class_low",
            "breaks[class_index + 1] AS class_high",
        )
    )


def build_shape_layer(active_rows: DataFrame, min_accidents: int = 1) -> DataFrame:
    """Build the choropleth features, passing geometry through unchanged even if it is null or invalid."""
    return assign_colour_classes(active_rows, min_accidents).select(
        "mois", "fid", "com_insee", "nbr_accidents", *CLASS_COLUMNS, "geometry"
    )


def legend(active_rows: DataFrame) -> DataFrame:
    """Count features and accidents per month and colour class, including empty classes."""
    classes = month_breaks(active_rows).selectExpr(
        "mois",
        "breaks",
        "posexplode(slice(breaks, 1, size(breaks) - 1)) AS (class_index, class_low)",
    )
    class_counts = summarize(
        assign_colour_classes(active_rows),
        ["mois", "class_index"],
        n_features="count(*)",
        n_accidents="sum(nbr_accidents)",
    )
    return (
        classes.selectExpr(
            "mois", "class_index", "class_low", "breaks[class_index + 1] AS class_high"
        )
        .join(class_counts, ["mois", "class_index"], "left")
        .fillna(0)
    )


def markers(active_rows: DataFrame, min_accidents: int = 1) -> DataFrame:
    """Build a marker for each active row with a centroid. Requires the columns from ``measure_features``."""
    marker_rows = fill_missing_metrics(
        filter_min_accidents(active_rows, min_accidents).filter("usable")
    )
    label = format_marker_label(*map(F.col, ["nom_commune", *METRIC_COLUMNS]))
    return marker_rows.select(
        "mois",
        "fid",
        "com_insee",
        "lat",
        "lon",
        marker_radius("nbr_accidents").alias("radius"),
        label.alias("label"),
    )


def to_geojson_features(communes: DataFrame, stats: DataFrame) -> DataFrame:
    """Return ``mois`` and a single-line GeoJSON ``feature`` for each active row, using ``fid`` as the feature ID.

    Geometry is serialized once per feature, before the join fans out by month, and keeps its source precision.
    """
    geometry = build_geometry_json(
        F.lit("MultiPolygon"), to_multipolygon_json(F.col("geometry"))
    )
    features = measure_features(communes).withColumn(
        "geometry", F.when(F.col("usable"), geometry)
    )
    feature = build_feature_json(
        "fid", ["com_insee", "nom_commune", *METRIC_COLUMNS], "geometry"
    )
    return keep_active_communes(features, stats).select(
        "mois", feature.alias("feature")
    )


def choropleth_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_accidents: int = 1,
) -> DataFrame:
    """Assign a monthly colour class to each commune shape and write the layer with its geometry."""
    layer = build_shape_layer(
        get_active_counts(TableFolder(spark, data_dir)), min_accidents
    )
    return write_table(
        layer, resolve_output_path(spark, "choropleth", output_dir), ["mois"]
    ).drop("geometry")


def month_class_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's colour scale breaks and maximum accident count, which caps a report's threshold."""
    return month_breaks(get_active_counts(TableFolder(spark, data_dir)))


def map_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the colour classes of each monthly map with their feature and accident counts."""
    return legend(get_active_counts(TableFolder(spark, data_dir)))


def marker_layer(
    spark: SparkSession, data_dir: str, min_accidents: int = 1
) -> DataFrame:
    """Build one marker per commune and month, with its coordinates, radius and tooltip."""
    tables = TableFolder(spark, data_dir)
    return markers(
        keep_active_communes(
            measure_features(tables["communes"]), compute_monthly_stats(tables)
        ),
        min_accidents,
    )


def export_map_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each month's active communes as GeoJSON lines and return them parsed, as a map client would see them."""
    tables = TableFolder(spark, data_dir)
    features = to_geojson_features(tables["communes"], compute_monthly_stats(tables))
    written = write_features(
        features, resolve_output_path(spark, "map_features", output_dir), ["mois"]
    )
    feature_schema = (
        "id bigint, properties struct<com_insee: string, nom_commune: string, nbr_accidents: bigint>, "
        f"geometry struct<coordinates: {SHAPE_TYPE}>"
    )
    return evaluate_once(written, read=F.from_json("feature", feature_schema)).select(
        "mois",
        F.col("read.id").alias("fid"),
        "read.properties.*",
        F.zeroifnull(F.array_size(shape_points("read.geometry.coordinates"))).alias(
            "n_points"
        ),
        "feature",
    )
