"""Rankings of streets and road segments by accident count."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.functions.text import street_name
from roadtally.functions.values import number
from roadtally.operators.reshape import evaluate_once, summarize, sum_aggregates
from roadtally.operators.skew import find_heavy_keys, salted_join
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder

STREETS_PER_COMMUNE = 10
INVALID_STREET_NAMES = ("", "n/a", "null")

# Motorways, national and departmental roads: the classes in which ``voie`` is a road number.
NUMBERED_ROAD_CLASSES = (1, 2, 3)
SEGMENT_LENGTH_METRES = 1000
ROAD_KEY = ["departement", "catr", "voie"]


def get_top_streets(accidents: DataFrame, n: int = STREETS_PER_COMMUNE) -> DataFrame:
    """Return the top ``n`` streets per commune by accident count, with ties broken by deaths, then name."""
    address_counts = summarize(
        accidents,
        ["com_insee", "adr"],
        n_accidents="count(*)",
        **sum_aggregates("n_killed"),
    )
    valid_streets = evaluate_once(address_counts, street=street_name("adr")).filter(
        ~F.col("street").isin(*INVALID_STREET_NAMES)
    )
    street_counts = summarize(
        valid_streets,
        ["com_insee", "street"],
        **sum_aggregates("n_accidents", "n_killed"),
    )
    rank_window = Window.partitionBy("com_insee").orderBy(
        F.desc("n_accidents"), F.desc("n_killed"), "street"
    )
    return (
        street_counts.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= n)
        .select("com_insee", "position", "street", "n_accidents", "n_killed")
    )


def aggregate_by_road_position(accidents: DataFrame, lieux: DataFrame) -> DataFrame:
    """Count accidents and deaths at each ``metre`` of each numbered road. An accident counts once per road."""
    road_positions = lieux.select(
        "num_acc",
        number("catr").alias("catr"),
        number("voie").alias("voie"),
        (number("pr").cast("long") * 1000 + number("pr1")).alias("metre"),
    ).filter(
        f"catr IN {NUMBERED_ROAD_CLASSES} AND voie IS NOT NULL AND metre IS NOT NULL"
    )
    first_positions = summarize(
        road_positions, ["num_acc", "catr", "voie"], metre="min(metre)"
    )
    located_accidents = salted_join(
        first_positions,
        accidents,
        ["num_acc"],
        heavy=find_heavy_keys(lieux, ["num_acc"]),
    )
    return summarize(
        located_accidents,
        [*ROAD_KEY, "metre"],
        n_accidents="count(*)",
        **sum_aggregates("n_killed"),
    )


def find_worst_road_segments(
    positions: DataFrame, segment_length: int = SEGMENT_LENGTH_METRES
) -> DataFrame:
    """Find each road's segment with the most accidents, among segments that start at an accident.

    Roads are bucketed into sections of ``segment_length`` metres, and each position is replicated into the
    preceding section (``visiting = 1``). A segment covers its section's original rows from the start offset
    onwards, plus the replicated rows before that offset. Both parts are computed with running sums, and each
    window partition has at most two rows per metre of a section.
    """
    replicated = positions.selectExpr(
        "*", "explode(array(0, 1)) AS visiting"
    ).selectExpr(
        "*",
        f"metre div {segment_length} - visiting AS section",
        f"metre % {segment_length} AS offset",
    )
    section_window = Window.partitionBy(*ROAD_KEY, "section").orderBy(
        "offset", "visiting"
    )
    full_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_over_segment(metric: str) -> Column:
        section_value = F.expr(f"{metric} * (1 - visiting)")
        delta = F.expr(f"{metric} * (2 * visiting - 1)")
        return F.sum(section_value).over(full_window) + F.zeroifnull(
            F.sum(delta).over(preceding_window)
        )

    segments = replicated.withColumns(
        {
            "accidents": sum_over_segment("n_accidents"),
            "killed": sum_over_segment("n_killed"),
        }
    )
    return summarize(
        segments.filter("visiting = 0"),
        ROAD_KEY,
        worst="min(struct(-accidents AS fewer, metre, killed))",
        road_accidents="sum(n_accidents)",
    ).selectExpr(
        *ROAD_KEY,
        "worst.metre AS start_m",
        "-worst.fewer AS n_accidents",
        "worst.killed AS n_killed",
        "road_accidents",
    )


def street_ranking(
    spark: SparkSession, data_dir: str, size: int = STREETS_PER_COMMUNE
) -> DataFrame:
    """Rank the top ``size`` streets in each commune by accident count, after normalizing address spellings."""
    tables = TableFolder(spark, data_dir)
    return get_top_streets(
        accidents_with(tables, ["n_killed"], required=["com_insee", "adr"]), size
    )


def road_blackspots(
    spark: SparkSession, data_dir: str, metres: int = SEGMENT_LENGTH_METRES
) -> DataFrame:
    """Find the segment (1 km by default) with the most accidents on each numbered road in each department."""
    tables = TableFolder(spark, data_dir)
    accidents = accidents_with(tables, ["n_killed"], required=["departement"])
    return find_worst_road_segments(
        aggregate_by_road_position(accidents, tables["lieux"]), metres
    )
