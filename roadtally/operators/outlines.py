"""Building GeoJSON geometries from unordered outline edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.geometry import centroid
from roadtally.functions.outline import edges_to_rings
from roadtally.operators.components import with_component_id
from roadtally.operators.containment import join_containing_shapes
from roadtally.operators.reshape import summarize
from roadtally.sources.tables import stage_table


def _build_rings(edges: DataFrame, key: str) -> DataFrame:
    """Assemble edges into rings with ``points`` and ``area``. A task holds one connected component at a time."""
    graph_edges = edges.selectExpr(
        "*",
        f"concat_ws(' ', edge[0], edge[1], {key}) AS node",
        f"concat_ws(' ', edge[2], edge[3], {key}) AS b",
    )
    labelled_edges = with_component_id(
        graph_edges, graph_edges.selectExpr("node AS a", "b")
    )
    components = summarize(
        labelled_edges, [key, "component"], edges="sort_array(collect_list(edge))"
    )
    rings = components.select(
        key, F.explode_outer(edges_to_rings("edges")).alias("points")
    ).dropna()
    area = centroid(F.array(F.array("points")))["area"]
    return stage_table(
        rings.withColumns({"ring": F.monotonically_increasing_id(), "area": area})
    )


def _build_polygons(rings: DataFrame, key: str) -> DataFrame:
    """Group rings into polygons with a grid join. A ring inside an odd number of others is a hole in the smallest."""
    probes = rings.selectExpr(
        key,
        "ring",
        "(points[0][0] + points[1][0]) / 2 AS lon",
        "(points[0][1] + points[1][1]) / 2 AS lat",
    )
    shapes = rings.selectExpr(
        f"{key} AS outer_key",
        "ring AS outer_ring",
        "area",
        "array(array(points)) AS shape",
    )
    enclosing_rings = join_containing_shapes(probes, shapes).filter(
        f"outer_key = {key} AND outer_ring != ring"
    )
    holes = summarize(
        enclosing_rings, ["ring"], depth="count(*)", hole_in="min_by(outer_ring, area)"
    ).filter("depth % 2 = 1")
    oriented_ring = "struct(hole_in IS NOT NULL AS is_hole, if(hole_in IS NULL, points, reverse(points)) AS points)"
    classified_rings = rings.join(holes, "ring", "left")
    return summarize(
        classified_rings,
        [key, F.coalesce("hole_in", "ring")],
        part=f"sort_array(collect_list({oriented_ring})).points",
    )


def build_outline_geometries(edges: DataFrame, key: str) -> DataFrame:
    """Build a GeoJSON ``geometry`` string per ``key`` from distinct ``edge`` rows, each an array ``[x1, y1, x2, y2]``.

    The geometry is a MultiPolygon, or a MultiLineString if the edges do not close. ``edges`` is scanned several times.
    """

    def to_geojson(parts: DataFrame, geometry_type: str, part_sql: str) -> DataFrame:
        geometry = f"to_json(struct('{geometry_type}' AS type, sort_array(collect_list({part_sql})) AS coordinates))"
        return summarize(parts, [key], geometry=geometry)

    edges = edges.select(key, "edge")
    endpoints = "array(slice(edge, 1, 2), slice(edge, 3, 2))"
    vertex_degrees = summarize(
        edges.selectExpr(key, f"explode({endpoints}) AS point"),
        [key, "point"],
        n="count(*)",
    )
    unclosed_keys = stage_table(
        vertex_degrees.filter("n % 2 = 1").select(key).distinct()
    )
    polygons = _build_polygons(
        _build_rings(edges.join(unclosed_keys, key, "left_anti"), key), key
    )
    lines = edges.join(unclosed_keys, key, "left_semi")
    return to_geojson(polygons, "MultiPolygon", "part").unionAll(
        to_geojson(lines, "MultiLineString", endpoints)
    )
