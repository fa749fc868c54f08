"""Planar geometry on unprojected coordinates in degrees.

A *shape* is a GeoJSON MultiPolygon as nested arrays: polygon, ring, point, coordinate. The first ring of a polygon
is its exterior ring and the others are holes; the first coordinate of a point is its longitude.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHAPE_TYPE = "array<array<array<array<double>>>>"
GEOMETRY_TYPES = ("Polygon", "MultiPolygon")

_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = rf"{_WHITESPACE}-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+{_WHITESPACE}"
_POINT = rf"{_WHITESPACE}\[{_NUMBER},{_NUMBER}(?:,(?:{_NUMBER}|{_WHITESPACE}null{_WHITESPACE}))*+\]{_WHITESPACE}"


def _json_array_pattern(item: str) -> str:
    return rf"{_WHITESPACE}\[{item}(?:,{item})*+\]{_WHITESPACE}"


# Spark's JSON parser accepts empty arrays, nulls and trailing text, so validate the nesting before parsing.
_POLYGON = _json_array_pattern(_json_array_pattern(_POINT))
_MULTIPOLYGON = _json_array_pattern(_POLYGON)


def to_multipolygon_json(geometry: Column) -> Column:
    """Return the coordinates of a Polygon or MultiPolygon as a JSON string with MultiPolygon nesting."""
    coords = geometry["coordinates"]
    return F.when(
        geometry["type"] == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))
    ).otherwise(coords)


def parse_shape(geometry: Column) -> Column:
    """Parse a ``(type, coordinates)`` struct into a shape, or null if the nesting does not match the type."""
    geometry_type = geometry["type"]
    coords = geometry["coordinates"]
    is_polygon = (geometry_type == "Polygon") & coords.rlike(rf"^{_POLYGON}\z")
    is_multipolygon = (geometry_type == "MultiPolygon") & coords.rlike(
        rf"^{_MULTIPOLYGON}\z"
    )
    return F.when(
        is_polygon | is_multipolygon,
        F.from_json(to_multipolygon_json(geometry), SHAPE_TYPE),
    )


def shape_points(shape: Column | str) -> Column:
    """Flatten a shape into a single array of points, including closing points."""
    return F.flatten(F.flatten(shape))


def all_rings_closed(shape: Column | str) -> Column:
    """Return whether every ring has at least four points and matching first and last points."""

    def is_closed(ring: Column) -> Column:
        return (F.size(ring) >= 4) & (
            F.slice(F.get(ring, 0), 1, 2) == F.slice(F.element_at(ring, -1), 1, 2)
        )

    return F.forall(F.flatten(shape), is_closed)


def bounding_box(points: Column) -> dict[str, Column]:
    """Return the minimum and maximum longitude and latitude of an array of points."""
    lons = F.transform(points, lambda point: F.get(point, 0))
    lats = F.transform(points, lambda point: F.get(point, 1))
    return {
        "min_lon": F.array_min(lons),
        "min_lat": F.array_min(lats),
        "max_lon": F.array_max(lons),
        "max_lat": F.array_max(lats),
    }


def ring_edges(ring: Column | str) -> Column:
    """Return the edges of a closed ring as ``(x1, y1, x2, y2)`` structs."""
    num_edges = F.size(ring) - 1

    def make_edge(start: Column, end: Column) -> Column:
        return F.struct(
            F.get(start, 0).alias("x1"),
            F.get(start, 1).alias("y1"),
            F.get(end, 0).alias("x2"),
            F.get(end, 1).alias("y2"),
        )

    return F.zip_with(
        F.slice(ring, 1, num_edges), F.slice(ring, 2, num_edges), make_edge
    )


def _sum_vectors(
    vectors: Column, finish: Callable[[Column, Column, Column], Column]
) -> Column:
    """Sum an array of three-element vectors element-wise and pass the three totals to ``finish``."""
    return F.aggregate(
        vectors,
        F.expr("array(0D, 0D, 0D)"),
        lambda acc, vector: F.zip_with(acc, vector, lambda left, right: left + right),
        lambda acc: finish(F.get(acc, 0), F.get(acc, 1), F.get(acc, 2)),
    )


def _ring_moments(ring: Column, index: Column) -> Column:
    """Compute the area and first moments of a ring, negated for holes.

    Uses a fan triangulation from the first vertex. Taking that vertex as the local origin preserves
    floating-point precision for small shapes far from (0, 0).
    """
    x0 = F.get(F.get(ring, 0), 0)
    y0 = F.get(F.get(ring, 0), 1)
    num_edges = F.size(ring) - 1

    def triangle_moments(start: Column, end: Column) -> Column:
        x1 = F.get(start, 0) - x0
        y1 = F.get(start, 1) - y0
        x2 = F.get(end, 0) - x0
        y2 = F.get(end, 1) - y0
        area = (x1 * y2 - x2 * y1) / 2
        return F.array(area, area * (x1 + x2), area * (y1 + y2))

    def to_global(area: Column, x: Column, y: Column) -> Column:
        sign = F.signum(area) * F.when(index == 0, 1).otherwise(-1)
        return F.array(
            sign * area, sign * (area * x0 + x / 3), sign * (area * y0 + y / 3)
        )

    return _sum_vectors(
        F.zip_with(
            F.slice(ring, 1, num_edges), F.slice(ring, 2, num_edges), triangle_moments
        ),
        to_global,
    )


def centroid(shape: Column | str) -> Column:
    """Return a struct of a shape's ``area`` and area-weighted centroid ``lat``, ``lon``, for either winding order."""

    def to_centroid(area: Column, x: Column, y: Column) -> Column:
        return F.struct(
            area.alias("area"),
            F.try_divide(y, area).alias("lat"),
            F.try_divide(x, area).alias("lon"),
        )

    return _sum_vectors(
        F.flatten(F.transform(shape, lambda rings: F.transform(rings, _ring_moments))),
        to_centroid,
    )
