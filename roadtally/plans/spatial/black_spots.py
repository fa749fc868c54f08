"""Accident hotspot analysis: heatmap tiles, site history and density-based clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.sphere import MAX_MERCATOR_LATITUDE, mercator_x, mercator_y
from roadtally.operators.components import with_component_id
from roadtally.operators.proximity import SPACE_TIME_AXES, aggregate_prior_events
from roadtally.operators.reshape import summarize, sum_aggregates
from roadtally.operators.skew import hint_sort_merge, salted_join
from roadtally.plans.facts.accidents import accidents_with
from roadtally.plans.spatial.double_reports import build_accident_events
from roadtally.sources.tables import TableFolder, Tables, stage_table, write_table
from roadtally.sources.workspace import resolve_output_path

MIN_ZOOM, MAX_ZOOM = 6, 16

HISTORY_METRES = 200
HISTORY_DAYS = 365

CELLS_PER_DEGREE = 1024
DENSE_CELL_ACCIDENTS = 2

# Cell IDs are row-major. Rows span more than 360 degrees, so neighbour offsets never wrap around a row's edge.
_ROW_WIDTH = 512 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1)


def get_geolocated_accidents(tables: Tables) -> DataFrame:
    """Return the accidents that have coordinates, with their death counts."""
    return accidents_with(tables, ["lon", "n_killed"], required=["lat"])


def count_accidents_per_tile(
    accidents: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Count accidents and deaths per Web Mercator tile, rolling up from ``max_zoom`` to keep levels consistent."""
    in_bounds = accidents.filter(f"abs(lat) <= {MAX_MERCATOR_LATITUDE} AND lon < 180")
    max_zoom_keys = [
        F.floor(mercator_x(F.col("lon")) * 2**max_zoom).alias("x"),
        F.floor(mercator_y(F.col("lat")) * 2**max_zoom).alias("y"),
    ]
    per_zoom = summarize(
        in_bounds, max_zoom_keys, n_accidents="count(*)", **sum_aggregates("n_killed")
    ).selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
    tile_keys = [
        F.expr(f"int(shiftright({axis}, {max_zoom} - zoom)) AS tile_{axis}")
        for axis in "xy"
    ]
    return summarize(
        per_zoom, ["zoom", *tile_keys], **sum_aggregates("n_accidents", "n_killed")
    )


def summarize_prior_accidents(
    events: DataFrame,
    radius_metres: float = HISTORY_METRES,
    lookback_days: int = HISTORY_DAYS,
) -> DataFrame:
    """For each fatal accident, count nearby accidents in the lookback window and identify the most recent one."""
    fatal_accidents = events.filter("n_killed >= 1").select("num_acc", *SPACE_TIME_AXES)
    # Assign a surrogate key, lowest for the most recent accident, so that all aggregated measures are numeric.
    newest_first = events.select("num_acc", "serious", *SPACE_TIME_AXES).orderBy(
        F.desc("minute"), "num_acc"
    )
    indexed_events = stage_table(
        newest_first.withColumn("latest", F.monotonically_increasing_id())
    )
    candidates = indexed_events.selectExpr(
        *SPACE_TIME_AXES,
        "1L AS n_before",
        "bigint(serious) AS n_serious_before",
        "latest",
    )
    measures = {"n_before": "sum", "n_serious_before": "sum", "latest": "min"}
    totals = stage_table(
        aggregate_prior_events(
            fatal_accidents,
            candidates,
            radius_metres,
            lookback_days * 24 * 60,
            measures,
        )
    )
    site_history = salted_join(
        totals,
        indexed_events.selectExpr("latest", "num_acc AS last_num_acc"),
        ["latest"],
        has_copies=False,
    )
    return (
        salted_join(fatal_accidents, site_history, SPACE_TIME_AXES, "left")
        .select("num_acc", "n_before", "n_serious_before", "last_num_acc")
        .fillna(0)
    )


def cluster_dense_cells(accidents: DataFrame) -> DataFrame:
    """Cluster dense grid cells that share a side or corner, returning each cluster's totals and mean coordinates."""
    cell_id = F.expr(
        f"floor(lat * {CELLS_PER_DEGREE}) * {_ROW_WIDTH} + floor(lon * {CELLS_PER_DEGREE}) AS node"
    )
    cells = summarize(
        accidents,
        [cell_id],
        first="min(num_acc)",
        n="count(*)",
        **sum_aggregates("n_killed", "lat", "lon"),
    )
    dense_cells = stage_table(cells.filter(f"n >= {DENSE_CELL_ACCIDENTS}"))
    neighbours = ", ".join(f"node + {offset}" for offset in _FORWARD_NEIGHBOUR_OFFSETS)
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({neighbours})) AS b"
    ).join(hint_sort_merge(dense_cells.selectExpr("node AS b")), "b", "left_semi")
    return summarize(
        with_component_id(dense_cells, edges),
        ["component"],
        cluster_id="min(first)",
        n_cells="count(*)",
        n_accidents="sum(n)",
        n_killed="sum(n_killed)",
        lat="sum(lat) / sum(n)",
        lon="sum(lon) / sum(n)",
    ).drop("component")


def heatmap_pyramid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accident counts per map tile at every zoom level, for a heatmap independent of commune boundaries."""
    tiles = count_accidents_per_tile(
        get_geolocated_accidents(TableFolder(spark, data_dir))
    )
    return write_table(
        tiles, resolve_output_path(spark, "heatmap", output_dir), ["zoom"]
    )


def fatal_site_history(
    spark: SparkSession,
    data_dir: str,
    metres: float = HISTORY_METRES,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Summarize the accidents near each fatal accident over the preceding ``days`` (one year by default)."""
    return summarize_prior_accidents(
        build_accident_events(TableFolder(spark, data_dir), ["n_killed", "serious"]),
        metres,
        days,
    )


def accident_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident hotspots of arbitrary shape using grid-based density clustering."""
    return cluster_dense_cells(get_geolocated_accidents(TableFolder(spark, data_dir)))
