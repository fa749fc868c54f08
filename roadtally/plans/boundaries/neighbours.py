"""Commune adjacency and spatial statistics on accident counts.

A commune consists of all usable features with the same code. Two communes are neighbours if they share an *edge*:
the same two consecutive points, in either direction. Touching at a point is not enough.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.geometry import ring_edges
from roadtally.functions.statistics import Z_95
from roadtally.operators.components import with_component_id
from roadtally.operators.reshape import (
    summarize,
    sum_aggregates,
    with_global_aggregates,
)
from roadtally.plans.boundaries.shapes import get_mappable_features
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder, Tables, stage_table
from roadtally.sources.workspace import materialize

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]
EDGE_LENGTH = "hypot(x2 - x1, y2 - y1)"

SMOOTHING_STEPS = 10

# A commune's yearly count is high if it is at least this multiple of that year's mean.
HIGH_COUNT_FACTOR = 2


def extract_commune_edges(features: DataFrame) -> DataFrame:
    """Return ``com_insee`` and ``EDGE_COLUMNS`` for every ring edge, with endpoints in ascending order."""
    rings = features.selectExpr("com_insee", "explode(flatten(shape)) AS ring")
    edges = rings.select("com_insee", F.inline(ring_edges("ring"))).filter(
        "x1 != x2 OR y1 != y2"
    )
    is_ascending = "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    swapped = dict(zip(EDGE_COLUMNS, EDGE_COLUMNS[2:] + EDGE_COLUMNS[:2]))
    return edges.selectExpr(
        "com_insee",
        *(
            f"if({is_ascending}, {name}, {swapped[name]}) AS {name}"
            for name in EDGE_COLUMNS
        ),
    )


def find_shared_borders(features: DataFrame) -> DataFrame:
    """Return the count and total length of shared edges for each ordered pair of neighbours.

    Edges are aggregated by their set of communes before exploding into pairs, so each border is expanded only once.
    """
    edge_owners = summarize(
        extract_commune_edges(features),
        EDGE_COLUMNS,
        owners="sort_array(collect_set(com_insee))",
    )
    borders = summarize(
        edge_owners.filter("size(owners) > 1"),
        ["owners"],
        n_edges="count(*)",
        border_deg=f"sum({EDGE_LENGTH})",
    )
    pairs = borders.selectExpr("*", "explode(owners) AS com_insee").selectExpr(
        "*", "explode(array_remove(owners, com_insee)) AS neighbour"
    )
    return summarize(
        pairs, ["com_insee", "neighbour"], **sum_aggregates("n_edges", "border_deg")
    )


@dataclass(frozen=True)
class CommuneGraph:
    """Adjacency graph of the communes with a usable shape.

    ``codes`` holds the vertices, and ``borders`` holds the edges as (``com_insee``, ``neighbour``) pairs.
    """

    codes: DataFrame
    borders: DataFrame

    @classmethod
    def of(cls, communes: DataFrame) -> Self:
        """Build the graph, parsing the boundaries once for both DataFrames."""
        features = materialize(
            get_mappable_features(communes).select("com_insee", "shape")
        )
        return cls(
            features.select("com_insee").distinct(),
            find_shared_borders(features).select("com_insee", "neighbour"),
        )

    def with_accidents(self, tables: Tables) -> DataFrame:
        """Return every commune with its ``n_accidents`` across all dates, defaulting to 0."""
        counts = summarize(
            accidents_with(tables, ["com_insee"]), ["com_insee"], n_accidents="count(*)"
        )
        return materialize(self.codes.join(counts, "com_insee", "left").fillna(0))


def compute_hotspot_scores(counts: DataFrame, borders: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic over the counts of each commune and its neighbours."""
    neighbour_totals = summarize(
        borders.join(counts.toDF("neighbour", "n"), "neighbour"),
        ["com_insee"],
        k="count(*)",
        nearby="sum(n)",
    )
    counts_with_stats = with_global_aggregates(
        counts, n="count(*)", mean="avg(n_accidents)", sd="stddev_pop(n_accidents)"
    )
    return (
        counts_with_stats.join(neighbour_totals, "com_insee", "left")
        .selectExpr(
            "*",
            "coalesce(k, 0) + 1 AS w",
            "n_accidents + coalesce(nearby, 0) AS local_accidents",
        )
        .selectExpr(
            "com_insee",
            "n_accidents",
            "int(w - 1) AS n_neighbours",
            "local_accidents",
            "try_divide(local_accidents - w * mean, sd * sqrt(try_divide(n * w - w * w, n - 1))) AS z_score",
        )
        .selectExpr("*", f"coalesce(z_score > {Z_95}, false) AS hot")
    )


def smooth_counts(
    counts: DataFrame, borders: DataFrame, steps: int = SMOOTHING_STEPS
) -> DataFrame:
    """Smooth counts by iteratively averaging each commune's raw count with its neighbours' mean smoothed value."""
    with_neighbours = counts.join(borders, "com_insee", "left")
    # Add a self-loop for isolated communes so that they keep their raw count.
    edges = stage_table(
        with_neighbours.withColumn("neighbour", F.coalesce("neighbour", "com_insee"))
    )
    smoothed = counts.selectExpr(
        "com_insee", "n_accidents", "double(n_accidents) AS smoothed"
    )
    for step in range(steps):
        if step and step % SMOOTHING_STEPS == 0:
            smoothed = materialize(smoothed)
        neighbour_values = edges.join(
            smoothed.selectExpr("com_insee AS neighbour", "smoothed"), "neighbour"
        )
        smoothed = summarize(
            neighbour_values,
            ["com_insee", "n_accidents"],
            smoothed="(n_accidents + avg(smoothed)) / 2",
        )
    return smoothed


def find_high_count_zones(yearly_counts: DataFrame, graph: CommuneGraph) -> DataFrame:
    """Assign each year's high-count communes to zones, the connected components of their adjacency graph."""
    counts = materialize(
        yearly_counts.join(
            with_global_aggregates(graph.codes, n_communes="count(*)"), "com_insee"
        )
    )
    high_counts = materialize(
        counts.join(summarize(counts, ["year"], total="sum(n_accidents)"), "year")
        .filter(f"n_accidents * n_communes >= {HIGH_COUNT_FACTOR} * total")
        .selectExpr(
            "year", "com_insee", "n_accidents", "concat(year, com_insee) AS node"
        )
    )
    edges = (
        graph.borders.filter("com_insee < neighbour")
        .join(high_counts.selectExpr("year", "com_insee", "node AS a"), "com_insee")
        .join(
            high_counts.selectExpr("year", "com_insee AS neighbour", "node AS b"),
            ["year", "neighbour"],
        )
    )
    members = with_component_id(high_counts, edges)
    zones = summarize(
        members,
        ["component"],
        zone_id="min(com_insee)",
        zone_communes="count(*)",
        zone_accidents="sum(n_accidents)",
    )
    return members.join(zones, "component").drop("node", "component")


def commune_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commune adjacency and shared border lengths from the boundaries."""
    return find_shared_borders(
        get_mappable_features(TableFolder(spark, data_dir)["communes"])
    )


def commune_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hotspot z-scores comparing each commune and its neighbours with national accident counts."""
    tables = TableFolder(spark, data_dir)
    graph = CommuneGraph.of(tables["communes"])
    return compute_hotspot_scores(graph.with_accidents(tables), graph.borders)


def smooth_commune_counts(
    spark: SparkSession, data_dir: str, steps: int = SMOOTHING_STEPS
) -> DataFrame:
    """Smooth accident counts across neighbouring communes to reduce noise on maps."""
    tables = TableFolder(spark, data_dir)
    graph = CommuneGraph.of(tables["communes"])
    return smooth_counts(graph.with_accidents(tables), graph.borders, steps)


def high_accident_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent communes with at least twice the mean count into contiguous zones for each year."""
    tables = TableFolder(spark, data_dir)
    accidents = accidents_with(tables, required=["com_insee", "acc_date"])
    yearly_counts = summarize(
        accidents,
        ["com_insee", F.expr("year(acc_date) AS year")],
        n_accidents="count(*)",
    )
    return find_high_count_zones(yearly_counts, CommuneGraph.of(tables["communes"]))
