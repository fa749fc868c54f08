"""Spatiotemporal proximity searches over events.

Events have ``x``, ``y`` and ``z`` in metres from the Earth's centre and a ``minute``. They are equi-joined
on the cells of a grid over these four axes, so only nearby events are compared.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.sphere import to_cartesian, chord_metres
from roadtally.functions.values import epoch_minute
from roadtally.operators.components import with_component_id
from roadtally.operators.reshape import summarize
from roadtally.operators.sizing import repartition_by_keys
from roadtally.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    hint_sort_merge,
    salted_join,
)
from roadtally.sources.tables import stage_table

SPATIAL_AXES = ["x", "y", "z"]
SPACE_TIME_AXES = [*SPATIAL_AXES, "minute"]
CELL_KEY = [f"cell_{axis}" for axis in SPACE_TIME_AXES]

# Joins on cells have a high fan-out, so a cell counts as a heavy key at a fraction of the usual threshold.
CANDIDATES_PER_ROW = 100

# Events are pre-aggregated into bounding boxes along a Z-order curve: maximum events per box, and bits per axis.
EVENTS_PER_BOX = 64
CURVE_BITS = 8

# Aggregates that compute the bounding box of a group of events.
_BBOX_AGGREGATES = {
    f"{bound}_{axis}": f"{bound}({axis})"
    for axis in SPACE_TIME_AXES
    for bound in ("min", "max")
}

# Squared distances from an event to another event, and to the nearest and farthest points of a bounding box.
_SQ_DISTANCE_TO_OTHER = " + ".join(f"pow({a} - other_{a}, 2)" for a in SPATIAL_AXES)
_MIN_SQ_DISTANCE_TO_BBOX = " + ".join(
    f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0D), 2)" for a in SPATIAL_AXES
)
_MAX_SQ_DISTANCE_TO_BBOX = " + ".join(
    f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in SPATIAL_AXES
)


@dataclass(frozen=True)
class SpaceTimeGrid:
    """A grid of cells ``metres`` wide and ``minutes`` long. Grids nest if their sizes differ by powers of two."""

    metres: float
    minutes: int

    def _index(self, axis: str, offset: float = 0) -> str:
        return f"floor(({axis} + {offset}D) / {self.minutes if axis == 'minute' else self.metres}D)"

    def cell(self, prefix: str = "cell") -> list[Column]:
        """Return the four index columns of the cell that contains an event."""
        return [
            F.expr(f"{self._index(axis)} AS {prefix}_{axis}")
            for axis in SPACE_TIME_AXES
        ]

    def curve(self) -> Column:
        """Return an event's Z-order value within its cell. Consecutive events on the curve tend to be close."""
        fine_grid = SpaceTimeGrid(
            self.metres / 2**CURVE_BITS, max(self.minutes >> CURVE_BITS, 1)
        )
        bits = [
            f"(shiftright({fine_grid._index(axis)}, {bit}) & 1)"
            for bit in range(CURVE_BITS)
            for axis in SPACE_TIME_AXES
        ]
        return F.expr(
            " + ".join(
                f"shiftleft({bit}, {position})" for position, bit in enumerate(bits)
            )
        )

    def around(
        self, events: DataFrame, metres: float, start_offset: int, end_offset: int
    ) -> DataFrame:
        """Replicate each event to every cell within ``metres`` of it and within the given offsets in minutes."""
        for axis in SPACE_TIME_AXES:
            low, high = (
                (start_offset, end_offset)
                if axis == "minute"
                else (-metres - 0.001, metres + 0.001)
            )
            indexes = f"sequence({self._index(axis, low)}, {self._index(axis, high)})"
            events = events.selectExpr("*", f"explode({indexes}) AS cell_{axis}")
        return events


def prepare_events(accidents: DataFrame) -> DataFrame:
    """Add the four axes to rows with ``lat``, ``lon`` and ``occurred_at``, and stage them for proximity searches."""
    return stage_table(
        accidents.withColumns(
            {**to_cartesian("lat", "lon"), "minute": epoch_minute("occurred_at")}
        )
    )


def _within_distance_sql(squared_distance: str, metres: float) -> str:
    return f"{squared_distance} <= {chord_metres(metres) ** 2}D"


def _prefix_other_columns(events: DataFrame) -> DataFrame:
    return events.toDF(
        *(name if name in CELL_KEY else f"other_{name}" for name in events.columns)
    )


def find_nearby_pairs(
    events: DataFrame, key: str, metres: float, minutes: int
) -> DataFrame:
    """Return each pair of events within both limits once, prefixing the larger-key event's columns with ``other_``.

    Large cells replicate fewer events across boundaries. If any is skewed, small cells are used to cut comparisons.
    """
    for scale in (8, 2):
        grid = SpaceTimeGrid(scale * metres, scale * max(minutes, 1))
        indexed_events = events.select("*", *grid.cell())
        heavy = find_heavy_keys(indexed_events, CELL_KEY, CANDIDATES_PER_ROW)
        if not heavy:
            break
    return salted_join(
        grid.around(events, metres, -minutes, minutes),
        _prefix_other_columns(indexed_events),
        CELL_KEY,
        heavy=heavy,
    ).filter(
        f"abs(minute - other_minute) <= {minutes} AND {key} < other_{key} AND {_within_distance_sql(_SQ_DISTANCE_TO_OTHER, metres)}"
    )


def _link_clique_cells(
    sites: DataFrame,
    clique_grid: SpaceTimeGrid,
    metres: float,
    minutes: int,
    is_skewed: bool,
) -> DataFrame:
    """Return the edges ``a``, ``b`` between distinct nodes that have nearby sites.

    All sites in a clique cell (``knot``) share a ``node``. A site is tested against a nearby clique cell's bounding
    box first, then against its sites until one matches. If the data is skewed, both joins are salted to spread
    the sites in one grid cell, and those near one clique cell, across tasks.
    """

    def detect_skew(df: DataFrame, on: list[str]) -> HeavyKeys:
        return (
            find_heavy_keys(df, on, CANDIDATES_PER_ROW)
            if is_skewed
            else HeavyKeys(None)
        )

    coarse_grid = _coarsen_grid(clique_grid)
    boxes = summarize(
        sites, [*coarse_grid.cell(), "knot", F.expr("node AS b")], **_BBOX_AGGREGATES
    )
    probes = coarse_grid.around(sites.drop("knot"), metres, -minutes, minutes)
    candidates = (
        salted_join(
            probes,
            boxes,
            CELL_KEY,
            heavy=detect_skew(probes, CELL_KEY),
            has_copies=False,
        )
        .filter(
            f"node < b AND minute BETWEEN min_minute - {minutes} AND max_minute + {minutes}"
        )
        .filter(_within_distance_sql(_MIN_SQ_DISTANCE_TO_BBOX, metres))
        .select("node", "b", "knot", *SPACE_TIME_AXES)
    )
    if is_skewed:
        candidates = stage_table(candidates)
    heavy = detect_skew(candidates, ["knot"])
    other_sites = hint_sort_merge(_prefix_other_columns(heavy.copied(sites, ["knot"])))
    join_condition = F.expr(
        "knot = other_knot AND salt = other_salt"
        f" AND abs(minute - other_minute) <= {minutes} AND {_within_distance_sql(_SQ_DISTANCE_TO_OTHER, metres)}"
    )
    matched = heavy.drawn(candidates, ["knot"], has_copies=False).join(
        other_sites, join_condition, "left_semi"
    )
    return matched.selectExpr("node AS a", "b").distinct()


def _coarsen_grid(clique_grid: SpaceTimeGrid) -> SpaceTimeGrid:
    return SpaceTimeGrid(8 * clique_grid.metres, 4 * clique_grid.minutes)


def cluster_nearby_events(events: DataFrame, metres: float, minutes: int) -> DataFrame:
    """Label each event with its connected ``component`` in the proximity graph, without enumerating all pairs.

    A *clique cell* (``knot``) is small enough that all its events are close to each other, so only these cells
    need linking. If the data is skewed, one representative site per cell is linked first. That merges most of a
    dense cluster, and the search over all sites then skips cells that are already connected.
    """
    clique_grid = SpaceTimeGrid(
        0.999 * chord_metres(metres) / math.sqrt(3), minutes + 1
    )
    members = events.withColumn(
        "knot", F.concat_ws(" ", *reversed(clique_grid.cell()))
    ).selectExpr("*", "knot AS node")
    is_skewed = bool(
        find_heavy_keys(
            events.select(_coarsen_grid(clique_grid).cell()),
            CELL_KEY,
            CANDIDATES_PER_ROW,
        )
    )

    def assign_components(sites: DataFrame) -> DataFrame:
        edges = _link_clique_cells(
            stage_table(sites) if is_skewed else sites,
            clique_grid,
            metres,
            minutes,
            is_skewed,
        )
        return stage_table(with_component_id(members, edges).drop("node"))

    if is_skewed:
        representatives = summarize(
            members, ["knot", "node"], site=F.min(F.struct(SPACE_TIME_AXES))
        ).select("knot", "node", "site.*")
        members = assign_components(representatives).withColumnRenamed(
            "component", "node"
        )
    return assign_components(
        members.select("knot", "node", *SPACE_TIME_AXES).distinct()
    ).drop("knot")


def _build_bounding_boxes(
    events: DataFrame,
    grid: SpaceTimeGrid,
    heavy: HeavyKeys,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Group nearby events into bounding boxes per cell and ``salt``, each with its ``aggregates`` and ``members``."""
    partition_keys = [*CELL_KEY, "salt"]
    salted_events = heavy.drawn(
        events.select(*SPACE_TIME_AXES, *aggregates, *grid.cell()), CELL_KEY
    )
    row_index = (
        F.row_number().over(Window.partitionBy(*partition_keys).orderBy(grid.curve()))
        - 1
    )
    with_box_id = repartition_by_keys(
        salted_events, partition_keys, events.count()
    ).withColumn("box", F.floor(row_index / EVENTS_PER_BOX))
    member = F.struct(
        *(
            F.col(name).alias(f"other_{name}")
            for name in [*SPACE_TIME_AXES, *aggregates]
        )
    )
    return summarize(
        with_box_id,
        [*partition_keys, "box"],
        **_BBOX_AGGREGATES,
        **aggregates,
        members=F.collect_list(member),
    )


def aggregate_prior_events(
    probes: DataFrame,
    events: DataFrame,
    metres: float,
    minutes: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """For each distinct site in ``probes``, aggregate the events within ``metres`` and 1 to ``minutes`` earlier.

    ``measures`` maps event columns to ``sum``, ``min`` or ``max``. Sites with no matching events are omitted.

    Events are pre-aggregated into small bounding boxes. A probe reuses the aggregates of boxes fully in range and
    explodes only those that partially overlap, all in the task that holds the cell. With numeric measures, which
    Spark aggregates without sorting, the probe-event pairs are never materialized or shuffled.
    """
    grid = SpaceTimeGrid(2 * metres, 2 ** max(minutes.bit_length() - 1, 10))
    heavy = find_heavy_keys(events.select(grid.cell()), CELL_KEY)

    aggregates = {name: f"{function}({name})" for name, function in measures.items()}
    overlaps_range = f"min_minute < minute AND max_minute >= minute - {minutes} AND {_within_distance_sql(_MIN_SQ_DISTANCE_TO_BBOX, metres)}"
    fully_in_range = f"max_minute < minute AND min_minute >= minute - {minutes} AND {_within_distance_sql(_MAX_SQ_DISTANCE_TO_BBOX, metres)}"

    replicated_probes = heavy.copied(
        grid.around(probes.select(SPACE_TIME_AXES).distinct(), metres, -minutes, -1),
        CELL_KEY,
    )
    matched = (
        replicated_probes.join(
            hint_sort_merge(_build_bounding_boxes(events, grid, heavy, aggregates)),
            [*CELL_KEY, "salt"],
        )
        .filter(overlaps_range)
        .withColumn("is_inside", F.expr(fully_in_range))
        .selectExpr(
            *SPACE_TIME_AXES,
            *measures,
            "is_inside",
            "inline_outer(if(is_inside, NULL, members))",
        )
        .filter(
            f"is_inside OR minute - other_minute BETWEEN 1 AND {minutes} AND {_within_distance_sql(_SQ_DISTANCE_TO_OTHER, metres)}"
        )
        .selectExpr(
            *SPACE_TIME_AXES,
            *(f"if(is_inside, {name}, other_{name}) AS {name}" for name in measures),
        )
    )
    return summarize(matched, SPACE_TIME_AXES, **aggregates)
