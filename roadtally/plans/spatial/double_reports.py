"""Detection of likely duplicate accident reports filed under different IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.sphere import great_circle_metres
from roadtally.operators.proximity import (
    SPACE_TIME_AXES,
    SPATIAL_AXES,
    prepare_events,
    cluster_nearby_events,
    find_nearby_pairs,
)
from roadtally.operators.reshape import summarize
from roadtally.operators.skew import salted_join
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder, Tables

# Two reports within both thresholds (inclusive) probably describe the same accident.
DUPLICATE_RADIUS_METRES = 100
DUPLICATE_WINDOW_MINUTES = 10


def build_accident_events(tables: Tables, columns: Sequence[str] = ()) -> DataFrame:
    """Prepare accidents that have both a timestamp and coordinates for proximity searches."""
    return prepare_events(
        accidents_with(tables, ["lon", *columns], required=["occurred_at", "lat"])
    )


def find_duplicate_pairs(
    events: DataFrame, radius_metres: float, window_minutes: int
) -> DataFrame:
    """Return accident pairs within both the distance and time thresholds, with the lower ID first."""
    return find_nearby_pairs(events, "num_acc", radius_metres, window_minutes).select(
        F.expr("num_acc AS num_acc_a"),
        F.expr("other_num_acc AS num_acc_b"),
        F.expr("int(abs(minute - other_minute)) AS minutes_apart"),
        great_circle_metres("lat", "lon", "other_lat", "other_lon").alias(
            "metres_apart"
        ),
    )


def find_duplicate_groups(
    events: DataFrame, radius_metres: float, window_minutes: int
) -> DataFrame:
    """Group suspected duplicates into connected components and flag one record per group to ``keep``.

    The record with the most persons is kept, with ties broken by earliest time, then lowest accident ID.
    """
    members = cluster_nearby_events(
        events.select("num_acc", "n_persons", *SPACE_TIME_AXES),
        radius_metres,
        window_minutes,
    ).drop(*SPATIAL_AXES)
    groups = summarize(
        members,
        ["component"],
        group_id="min(num_acc)",
        group_size="count(*)",
        kept="min(struct(-n_persons, minute, num_acc)).num_acc",
    )
    return salted_join(
        members, groups.filter("group_size > 1"), ["component"]
    ).selectExpr("num_acc", "group_id", "group_size", "num_acc = kept AS keep")


def suspected_double_reports(
    spark: SparkSession,
    data_dir: str,
    metres: float = DUPLICATE_RADIUS_METRES,
    minutes: int = DUPLICATE_WINDOW_MINUTES,
) -> DataFrame:
    """Find pairs of accident reports close enough in time and location to be likely duplicates."""
    return find_duplicate_pairs(
        build_accident_events(TableFolder(spark, data_dir)), metres, minutes
    )


def double_report_groups(
    spark: SparkSession,
    data_dir: str,
    metres: float = DUPLICATE_RADIUS_METRES,
    minutes: int = DUPLICATE_WINDOW_MINUTES,
) -> DataFrame:
    """Group transitively linked suspected duplicates and select the record to keep from each group."""
    return find_duplicate_groups(
        build_accident_events(TableFolder(spark, data_dir), ["n_persons"]),
        metres,
        minutes,
    )
