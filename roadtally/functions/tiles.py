"""Projection, snapping and clipping of shapes to the pixel grid of Web Mercator tiles.

In this module a ring is an array of ``(x, y)`` structs without a closing point, and y increases southwards. Each
step transforms a vertex or edge identically in every ring that contains it, which preserves shared borders.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.functions.sphere import MAX_MERCATOR_LATITUDE, mercator_x, mercator_y

TILE_PIXELS = 512

# Clip shapes this far outside the tile, so strokes along the clipped edges are not visible.
BUFFER_PIXELS = 4


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _next_vertices(ring: Column) -> Column:
    return F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))


def _map_rings(shape: Column | str, func: Callable[[Column], Column]) -> Column:
    return F.transform(shape, lambda polygon: F.transform(polygon, func))


def _drop_degenerate_rings(shape: Column) -> Column:
    """Drop rings with fewer than three points, and the whole polygon if its exterior ring is dropped."""
    valid_polygons = F.filter(shape, lambda polygon: F.size(polygon[0]) >= 3)
    return F.transform(
        valid_polygons,
        lambda polygon: F.filter(polygon, lambda ring: F.size(ring) >= 3),
    )


def to_web_mercator(shape: Column | str) -> Column:
    """Project a shape from degrees onto the Web Mercator unit square."""

    def project(point: Column) -> Column:
        lon = F.greatest(F.lit(-180), F.least(point[0], F.lit(180)))
        lat = F.greatest(
            F.lit(-MAX_MERCATOR_LATITUDE),
            F.least(point[1], F.lit(MAX_MERCATOR_LATITUDE)),
        )
        return _point(mercator_x(lon), mercator_y(lat))

    return _map_rings(
        shape, lambda ring: F.transform(F.slice(ring, 2, F.size(ring)), project)
    )


def snap_to_pixels(shape: Column | str, zoom: Column) -> Column:
    """Snap a projected shape to the pixel grid at ``zoom`` and remove consecutive duplicate vertices."""
    world_size = F.pow(2, zoom) * TILE_PIXELS

    def snap(point: Column) -> Column:
        return _point(
            F.rint(point["x"] * world_size).cast("long"),
            F.rint(point["y"] * world_size).cast("long"),
        )

    def dedupe_vertices(ring: Column) -> Column:
        return F.array_compact(
            F.zip_with(
                ring, _next_vertices(ring), lambda start, end: F.nullif(start, end)
            )
        )

    return _drop_degenerate_rings(
        _map_rings(
            _map_rings(shape, lambda ring: F.transform(ring, snap)), dedupe_vertices
        )
    )


def fall_back_to_pixel(shape: Column, projected: Column, zoom: Column) -> Column:
    """Return the snapped shape, or a one-pixel square at its first projected point if no exterior ring has area."""

    def has_area(polygon: Column) -> Column:
        area_terms = F.zip_with(
            polygon[0],
            _next_vertices(polygon[0]),
            lambda a, b: (a["x"] - b["x"]) * (a["y"] + b["y"]),
        )
        return (
            F.aggregate(area_terms, F.lit(0).cast("long"), lambda acc, term: acc + term)
            != 0
        )

    world_size = (F.pow(2, zoom) * TILE_PIXELS).cast("long")
    first_point = F.flatten(F.flatten(projected))[0]
    x, y = (
        F.greatest(
            F.least(F.floor(first_point[axis] * world_size), world_size - 1), F.lit(0)
        )
        for axis in "xy"
    )
    pixel_ring = F.array(
        _point(x, y), _point(x + 1, y), _point(x + 1, y + 1), _point(x, y + 1)
    )
    return F.when(F.exists(shape, has_area), shape).otherwise(
        F.array(F.array(pixel_ring))
    )


def covering_tiles(shape: Column | str) -> Column:
    """Return the distinct ``(x, y)`` tiles that intersect the bounding boxes of a snapped shape's polygons."""

    def tile_range(coords: Column) -> Column:
        return F.sequence(
            F.floor(F.array_min(coords) / TILE_PIXELS),
            F.floor(F.array_max(coords) / TILE_PIXELS),
        )

    def get_bbox_tiles(polygon: Column) -> Column:
        tile_xs = tile_range(polygon[0]["x"])
        tile_ys = tile_range(polygon[0]["y"])
        return F.flatten(
            F.transform(tile_xs, lambda x: F.transform(tile_ys, lambda y: _point(x, y)))
        )

    return F.array_distinct(F.flatten(F.transform(shape, get_bbox_tiles)))


def _make_ring_clipper(axis: str, bound: int) -> Callable[[Column], Column]:
    """Build one Sutherland-Hodgman step, which clips a ring at ``axis = bound`` and keeps the tile's side."""
    other_axis = "y" if axis == "x" else "x"

    def is_inside(coord: Column) -> Column:
        return coord >= bound if bound < 0 else coord <= bound

    def clip_edge(start: Column, end: Column) -> Column:
        numerator = start[other_axis] * (end[axis] - bound) - end[other_axis] * (
            start[axis] - bound
        )
        intercept = F.rint(numerator / (end[axis] - start[axis])).cast("long")
        intersection = _point(
            **{axis: F.lit(bound).cast("long"), other_axis: intercept}
        )
        return F.array(
            F.when(is_inside(start[axis]), start),
            F.when(is_inside(start[axis]) != is_inside(end[axis]), intersection),
        )

    def clip_ring(ring: Column) -> Column:
        clipped_edges = F.zip_with(ring, _next_vertices(ring), clip_edge)
        return F.when(F.forall(ring[axis], is_inside), ring).otherwise(
            F.array_compact(F.flatten(clipped_edges))
        )

    return clip_ring


def clip_to_tile(shape: Column | str, tile: Column) -> Column:
    """Clip a snapped shape to a buffered tile, returning pixel coordinates relative to its north-west corner."""

    def to_tile_coords(point: Column) -> Column:
        return _point(
            point["x"] - tile["x"] * TILE_PIXELS, point["y"] - tile["y"] * TILE_PIXELS
        )

    tile_shape = _map_rings(shape, lambda ring: F.transform(ring, to_tile_coords))
    for axis in ("x", "y"):
        for bound in (-BUFFER_PIXELS, TILE_PIXELS + BUFFER_PIXELS):
            tile_shape = _map_rings(tile_shape, _make_ring_clipper(axis, bound))
    return _drop_degenerate_rings(tile_shape)
