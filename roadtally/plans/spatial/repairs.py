"""Repair of data entry errors in accident coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.codes import strict_commune_code
from roadtally.functions.geometry import bounding_box, shape_points
from roadtally.functions.values import parse_decimal_degrees
from roadtally.operators.containment import join_containing_shapes
from roadtally.operators.reshape import get_max_row_per_key, summarize
from roadtally.operators.skew import salted_join
from roadtally.plans.boundaries.shapes import (
    get_mappable_features,
    deduplicate_features,
)
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources.tables import TableFolder, stage_table
from roadtally.sources.workspace import materialize

# Restore a missing decimal separator at the leftmost position that fits the commune's bounds on the given axis.
_RESTORE_DECIMAL_SQL = """get(filter(
    transform(sequence(greatest({number}_digits - 1, 0), 0, -1), decimals -> {number} / pow(10, decimals)),
    degrees -> degrees BETWEEN min_{axis} AND max_{axis}), 0)"""

# Candidate (lat, lon) interpretations of the raw values, most likely first.
COORDINATE_INTERPRETATIONS = {
    "as_typed": ("north", "east"),
    "swapped": ("east", "north"),
    "lost_comma": (
        _RESTORE_DECIMAL_SQL.format(number="north", axis="lat"),
        _RESTORE_DECIMAL_SQL.format(number="east", axis="lon"),
    ),
    "longitude_sign": ("north", "-east"),
    "latitude_sign": ("-north", "east"),
}


def parse_raw_positions(caract: DataFrame) -> DataFrame:
    """Parse each accident's declared commune and numeric coordinates, without range validation.

    Digits are counted only for coordinates that have no decimal separator.
    """
    deduplicated = get_max_row_per_key(
        caract.filter("num_acc IS NOT NULL"),
        ["num_acc"],
        RAW_COLUMNS["caract"][1:],
        ["long"],
    )
    return deduplicated.select(
        "num_acc",
        strict_commune_code("com").alias("com_insee"),
        parse_decimal_degrees("lat").alias("north"),
        parse_decimal_degrees("long").alias("east"),
        F.length(F.regexp_extract("lat", "^ *-?([0-9]+) *$", 1)).alias("north_digits"),
        F.length(F.regexp_extract("long", "^ *-?([0-9]+) *$", 1)).alias("east_digits"),
    )


def find_confirmed_repairs(positions: DataFrame, communes: DataFrame) -> DataFrame:
    """Return the most likely repair for accidents that fall inside their declared commune only after correction.

    Candidates are pre-filtered by the commune's bounding box before the point-in-polygon test.
    """
    distinct_shapes = get_mappable_features(
        deduplicate_features(communes, ["code", "geometry"])
    )
    features = materialize(
        distinct_shapes.select(
            strict_commune_code("com_insee").alias("found_in"), "shape"
        )
    )
    bounds = bounding_box(shape_points("shape"))
    bound_aggregates = {
        name: (F.min if name.startswith("min") else F.max)(bound)
        for name, bound in bounds.items()
    }
    commune_bounds = summarize(
        features, [F.expr("found_in AS com_insee")], **bound_aggregates
    )
    stack_args = ", ".join(
        f"{rank}, '{name}', {lat}, {lon}"
        for rank, (name, (lat, lon)) in enumerate(COORDINATE_INTERPRETATIONS.items())
    )
    candidates = (
        salted_join(positions, commune_bounds, ["com_insee"], may_broadcast=True)
        .selectExpr(
            "*",
            f"stack({len(COORDINATE_INTERPRETATIONS)}, {stack_args}) AS (rank, repair, lat, lon)",
        )
        .filter("lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon")
        .select("num_acc", "com_insee", "rank", "repair", "lat", "lon")
    )
    confirmed = join_containing_shapes(stage_table(candidates), features).filter(
        "found_in = com_insee"
    )
    best_candidates = summarize(
        confirmed, ["num_acc", "com_insee"], best="min(struct(rank, repair, lat, lon))"
    )
    return best_candidates.filter("best.rank > 0").select(
        "num_acc", "com_insee", "best.repair", "best.lat", "best.lon"
    )


def repair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for coordinates that are swapped or missing a decimal separator or sign.

    A repair is proposed only if it puts the accident inside its declared commune (the parent city for a district).
    """
    tables = TableFolder(spark, data_dir)
    return find_confirmed_repairs(
        stage_table(parse_raw_positions(tables["caract"])), tables["communes"]
    )
