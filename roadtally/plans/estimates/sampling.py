"""Downsample accident locations for plotting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.operators.reshape import summarize
from roadtally.plans.facts.accidents import accidents_with
from roadtally.schemas import STATS_KEY
from roadtally.sources.tables import TableFolder

POINTS_PER_STRATUM = 5


def sample_stratified_points(
    accidents: DataFrame, size: int = POINTS_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` accidents per month and commune, with weights that sum to the stratum's count.

    Rows are ranked by a seeded hash of the accident number, so the sample is independent of row order and
    retries, and each task emits at most ``size`` rows per stratum.
    """
    points = accidents.selectExpr(
        "lpad(string(month(acc_date)), 2, '0') AS mois",
        "com_insee",
        "num_acc",
        "lat",
        "lon",
    )
    stratum_window = Window.partitionBy(*STATS_KEY).orderBy(
        F.xxhash64(F.lit(seed), "num_acc"), "num_acc"
    )
    sampled = points.withColumn("slot", F.row_number().over(stratum_window)).filter(
        F.col("slot") <= size
    )
    return sampled.join(
        summarize(points, STATS_KEY, n="count(*)"), list(STATS_KEY)
    ).selectExpr(
        *STATS_KEY, "slot", "num_acc", "lat", "lon", f"n / least(n, {size}) AS weight"
    )


def map_point_sample(
    spark: SparkSession, data_dir: str, size: int = POINTS_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of accident points, stratified so that every commune and month is represented."""
    accidents = accidents_with(
        TableFolder(spark, data_dir), ["lon"], required=["com_insee", "acc_date", "lat"]
    )
    return sample_stratified_points(accidents, size, seed)
