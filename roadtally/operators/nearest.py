"""Exact nearest-neighbour search on the sphere, with no distance limit."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.sphere import METRES_PER_DEGREE, great_circle_metres
from roadtally.operators.reshape import summarize
from roadtally.operators.skew import salted_join
from roadtally.sources.tables import stage_table
from roadtally.sources.workspace import materialize

# The coarsest cells are 45 degrees wide, so the globe has at most 45 of them. Each finer level splits a cell
# 8 by 8, down to about 10 km. A level is the number of bits by which the finest cell indexes are right-shifted.
BITS_PER_LEVEL = 3
COARSEST_LEVEL = 9
FINEST_CELL_DEGREES = 45 / 2**COARSEST_LEVEL

# Down to this level, one site represents each block. The globe has about 130,000 blocks, regardless of site count.
BLOCK_LEVEL = 3

CELL_KEY = ["cell_y", "cell_x"]
BLOCK_KEY = ["block_y", "block_x"]


def _cell_diagonal_metres(level: int) -> int:
    """Return an upper bound in metres on the distance between two points in one cell."""
    return (
        math.ceil(math.sqrt(2) * FINEST_CELL_DEGREES * 2**level * METRES_PER_DEGREE) + 1
    )


def _prune_candidates(candidates: DataFrame, level: int, margin: int = 0) -> DataFrame:
    """Keep the sites that could be nearest to some point in their cell, or within ``margin`` metres of such a site.

    By the triangle inequality, these are at most one cell diagonal farther from the centre than its nearest site.
    """
    centre = (
        f"(({name} + 0.5D) * {FINEST_CELL_DEGREES * 2**level}D)" for name in CELL_KEY
    )
    return (
        candidates.withColumn(
            "away", great_circle_metres(*centre, "site_lat", "site_lon")
        )
        .withColumn("closest", F.min("away").over(Window.partitionBy(*CELL_KEY)))
        .filter(f"away <= closest + {_cell_diagonal_metres(level) + margin}")
        .drop("away", "closest")
    )


def _get_occupied_cells(finest_cells: DataFrame, level: int) -> DataFrame:
    return finest_cells.selectExpr(
        *(f"shiftright({name}, {level}) AS {name}" for name in CELL_KEY)
    ).distinct()


def _join_parent_candidates(cells: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each cell to the candidates of its parent cell."""
    parent_keys = {name: f"outer_{name}" for name in CELL_KEY}
    child_cells = cells.withColumns(
        {parent_keys[name]: F.shiftright(name, BITS_PER_LEVEL) for name in CELL_KEY}
    )
    return child_cells.join(
        candidates.withColumnsRenamed(parent_keys), list(parent_keys.values())
    ).drop(*parent_keys.values())


def _find_candidate_blocks(finest_cells: DataFrame, sites: DataFrame) -> DataFrame:
    """For each occupied block-level cell, find the blocks that could contain the nearest site to its points."""
    representatives = summarize(
        sites, BLOCK_KEY, one="min(struct(site_lat, site_lon))"
    ).select(*BLOCK_KEY, "one.*")
    coarsest_cells = _get_occupied_cells(finest_cells, COARSEST_LEVEL).agg(
        F.collect_list(F.struct(CELL_KEY))
    )
    margin = _cell_diagonal_metres(BLOCK_LEVEL)
    all_pairs = representatives.withColumn("cells", coarsest_cells.scalar()).select(
        *representatives.columns, F.inline("cells")
    )
    candidates = _prune_candidates(all_pairs, COARSEST_LEVEL, margin)
    for level in range(
        COARSEST_LEVEL - BITS_PER_LEVEL, BLOCK_LEVEL - 1, -BITS_PER_LEVEL
    ):
        candidates = _prune_candidates(
            _join_parent_candidates(
                _get_occupied_cells(finest_cells, level), candidates
            ),
            level,
            margin,
        )
    return candidates.select(*CELL_KEY, *BLOCK_KEY)


def find_nearest_site(points: DataFrame, key: str, sites: DataFrame) -> DataFrame:
    """Return each point's ``key``, the distance in ``metres`` to its nearest site and that site's other columns.

    Points and sites have ``lat`` and ``lon``; ties are broken by the other site columns, in ascending order.
    Level by level, occupied cells inherit their parent cell's candidates and prune them: first whole blocks of
    sites, then individual sites in the remaining blocks. The cost of pruning depends on the number of cells, and
    each point is then compared with only a few sites.
    """
    indexed_points = points.selectExpr(
        key,
        "lat",
        "lon",
        f"floor(lat / {FINEST_CELL_DEGREES}D) AS cell_y",
        f"floor(lon / {FINEST_CELL_DEGREES}D) AS cell_x",
    )
    finest_cells = materialize(indexed_points.select(CELL_KEY).distinct())

    attributes = F.struct(
        [name for name in sites.columns if name not in ("lat", "lon")]
    )
    block_degrees = FINEST_CELL_DEGREES * 2**BLOCK_LEVEL
    unique_sites = summarize(
        sites,
        [F.expr("lat AS site_lat"), F.expr("lon AS site_lon")],
        site=F.min(attributes),
    )
    unique_sites = stage_table(
        unique_sites.selectExpr(
            "*",
            f"floor(site_lat / {block_degrees}D) block_y",
            f"floor(site_lon / {block_degrees}D) block_x",
        )
    )
    block_candidates = (
        _find_candidate_blocks(finest_cells, unique_sites)
        .join(unique_sites, BLOCK_KEY)
        .drop(*BLOCK_KEY)
    )
    candidates = _prune_candidates(
        _join_parent_candidates(
            finest_cells, _prune_candidates(block_candidates, BLOCK_LEVEL)
        ),
        0,
    )

    metres = great_circle_metres("lat", "lon", "site_lat", "site_lon")
    distances = salted_join(
        indexed_points, candidates, CELL_KEY, may_broadcast=True
    ).withColumn("metres", metres)
    # Round to whole micrometres so that floating-point noise does not break ties between equidistant sites.
    nearest = summarize(
        distances, [key], best="min(struct(rint(metres * 1e6), site, metres))"
    )
    return nearest.select(key, "best.site.*", "best.metres")
