"""Point-in-polygon spatial joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.geometry import bounding_box, ring_edges
from roadtally.operators.reshape import evaluate_once
from roadtally.operators.skew import salted_join
from roadtally.sources.tables import stage_table
from roadtally.sources.workspace import materialize_with_metric

# A grid cell at level n has a side length of 2**n degrees.
CELL_KEY = ["level", "cell_x", "cell_y"]
FINEST_LEVEL = -20

# Ray casting: a point is inside a ring if an eastward ray from it crosses an odd number of edges.
_IN_RING = """size(filter({sides}, s ->
    (s.y1 > lat) != (s.y2 > lat) AND lon < s.x1 + (lat - s.y1) / (s.y2 - s.y1) * (s.x2 - s.x1))) % 2 = 1"""
_IN_POLYGON = f"""{_IN_RING.format(sides="rings[0]")}
    AND NOT exists(slice(rings, 2, size(rings)), hole -> {_IN_RING.format(sides="hole")})"""


def _explode_polygons(features: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Return one row per polygon, with its bounding box clamped to valid coordinates and the matching grid level."""
    polygons = features.select(*feature_columns, F.explode("shape").alias("polygon"))
    return (
        evaluate_once(polygons, **bounding_box(F.get("polygon", 0)))
        .selectExpr(
            *feature_columns,
            "polygon",
            "greatest(min_lon, -180) AS west",
            "least(max_lon, 180) AS east",
            "greatest(min_lat, -90) AS south",
            "least(max_lat, 90) AS north",
        )
        .filter("west <= east AND south <= north")
        .selectExpr(
            "*",
            f"int(greatest(ceil(log2(greatest(east - west, north - south))), {FINEST_LEVEL})) AS size",
        )
    )


def _grid_level(size: int, typical_size: int) -> int:
    """Choose a grid level. Typical polygons span up to four cells; only those spanning over 32 get a coarser grid."""
    level = typical_size - 2
    while size - level > 5:
        level += 4
    return level


def _build_cell_index(polygons: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Index each polygon by the cells of its bounding box, keeping only edges that a ray from the cell can cross.

    A boundary section entirely east of the cell has the same crossing parity as the straight line between its
    endpoints, so its intermediate vertices are dropped.
    """

    def simplify_ring(ring: Column) -> Column:
        def is_east_of_cell(index: Column) -> Column:
            return F.get(F.get(ring, index), 0) > F.col("cell_east")

        return F.filter(
            ring,
            lambda _, i: ~(
                is_east_of_cell(i) & is_east_of_cell(i - 1) & is_east_of_cell(i + 1)
            ).eqNullSafe(True),
        )

    def is_not_west_of_cell(edge: Column) -> Column:
        return F.greatest(edge["x1"], edge["x2"]) >= F.col("cell_west")

    grid_columns = (
        polygons.selectExpr("*", "pow(2, level) AS step")
        .selectExpr(
            "*", "explode(sequence(floor(west / step), floor(east / step))) AS cell_x"
        )
        .selectExpr(
            "*", "cell_x * step AS cell_west", "(cell_x + 1) * step AS cell_east"
        )
    )
    edges = F.transform(
        F.transform("polygon", simplify_ring),
        lambda ring: F.filter(ring_edges(ring), is_not_west_of_cell),
    )
    overlaps_grid_row = "greatest(s.y1, s.y2) >= cell_y * step AND least(s.y1, s.y2) <= (cell_y + 1) * step"
    return (
        evaluate_once(grid_columns, rings=edges)
        .selectExpr(
            "*", "explode(sequence(floor(south / step), floor(north / step))) AS cell_y"
        )
        .selectExpr(
            *feature_columns,
            *CELL_KEY,
            f"transform(rings, ring -> filter(ring, s -> {overlaps_grid_row})) AS rings",
        )
    )


def join_containing_shapes(
    points: DataFrame, features: DataFrame, keep_misses: bool = False
) -> DataFrame:
    """Join points with ``lat`` and ``lon`` to the features whose ``shape`` contains them, once per polygon.

    Points are joined to polygons on grid cell and tested only against the edges indexed for that cell. The grid
    adapts to polygon size, and skewed cells are salted. With ``keep_misses``, unmatched points and failed
    candidate matches are also returned, with null feature columns, which avoids a join back to the points.
    """
    feature_columns = [name for name in features.columns if name != "shape"]
    size_metric = F.expr(
        "struct(mode(size, true) AS usual, collect_set(size) AS found)"
    )
    polygons, size_stats = materialize_with_metric(
        _explode_polygons(features, feature_columns), size_metric
    )
    level_by_size = {
        size: _grid_level(size, size_stats.usual) for size in size_stats.found
    } or {0: 0}
    map_entries = ", ".join(f"{size}, {level}" for size, level in level_by_size.items())
    index = stage_table(
        _build_cell_index(
            polygons.selectExpr("*", f"map({map_entries})[size] AS level"),
            feature_columns,
        )
    )

    probes = points.withColumn(
        "level", F.explode(F.lit(sorted(set(level_by_size.values()))))
    ).selectExpr(
        "*",
        "floor(lon / pow(2, level)) AS cell_x",
        "floor(lat / pow(2, level)) AS cell_y",
    )
    if not keep_misses:
        return (
            salted_join(probes, index, CELL_KEY, may_broadcast=True)
            .filter(_IN_POLYGON)
            .select(*points.columns, *feature_columns)
        )
    candidates = salted_join(probes, index, CELL_KEY, "left", may_broadcast=True)
    return candidates.select(
        *points.columns,
        F.inline(F.array(F.when(F.expr(_IN_POLYGON), F.struct(*feature_columns)))),
    )
