"""Deduplication for tables in which most rows are unique."""

from pyspark.sql import DataFrame

from roadtally.operators.sizing import repartition_by_keys
from roadtally.operators.skew import HeavyKeys, find_heavy_keys


def deduplicate_rows(
    df: DataFrame, n_rows: int, heavy: HeavyKeys | None = None
) -> DataFrame:
    """Return ``df.distinct()`` for a materialized table of ``n_rows`` rows, using partitions of bounded size.

    A plain ``distinct`` makes each task hold every row it reads. This shuffles first instead, except that rows
    with too many duplicates for one task are deduplicated map-side. Detecting those takes an extra scan, unless
    they are passed as ``heavy``, the heavy keys over all columns.
    """
    if heavy is None:
        heavy = find_heavy_keys(df, df.columns)
    if heavy:
        skewed, non_skewed = heavy.split(df, df.columns)
        df = non_skewed.unionByName(skewed.distinct())
    return repartition_by_keys(df, df.columns, n_rows).distinct()
