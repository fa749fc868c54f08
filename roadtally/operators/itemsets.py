"""Apriori-style, level-wise mining of frequent itemsets of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadtally.operators.reshape import summarize, sum_aggregates, union_all
from roadtally.sources.tables import stage_table


def find_frequent_itemsets(
    baskets: DataFrame, measures: Sequence[str], min_support: int, max_size: int
) -> DataFrame:
    """Return the itemsets of up to ``max_size`` items whose first measure sums to at least ``min_support``.

    ``baskets`` has the ``measures`` and a ``basket`` column: a sorted array of distinct strings without commas. It
    is scanned once per level, so it should be materialized, with identical baskets pre-aggregated. The result has
    the comma-separated ``items``, ``n_items`` and the summed measures. Only frequent itemsets are extended.

    MLlib's FP-growth does not support weights, a second measure or a maximum itemset size.
    """
    candidates = baskets.selectExpr(
        "basket", *measures, "posexplode(basket) AS (last, items)"
    )
    levels = []
    for size in range(1, max_size + 1):
        frequent = stage_table(
            summarize(candidates, ["items"], **sum_aggregates(*measures)).filter(
                f"{measures[0]} >= {min_support}"
            )
        )
        levels.append(frequent.selectExpr("items", f"{size} AS n_items", *measures))
        candidates = (
            candidates.filter("last < size(basket) - 1")
            .join(frequent.select("items"), "items", "left_semi")
            .selectExpr(
                "basket",
                *measures,
                "items",
                "explode(sequence(last + 1, size(basket) - 1)) AS next",
            )
            .selectExpr(
                "basket",
                *measures,
                "next AS last",
                "concat(items, ',', basket[next]) AS items",
            )
        )
    return union_all(levels)
