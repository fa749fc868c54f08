"""Resolve successor chains to their terminal nodes by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.sources.workspace import materialize_with_metric


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Given one ``successor`` per ``node``, return each node's terminal node (``last``) and the ``hops`` to it.

    Both are null if the chain enters a cycle. Each iteration doubles the distance covered, so a chain of length n
    takes about log2(n) iterations. Once an iteration resolves no new nodes, only chains that enter cycles remain.
    """
    pointers = successors.selectExpr(
        "node", "successor AS last", "1L AS hops", "false AS ended"
    )
    n_unresolved = None
    while True:
        next_pointers = pointers.toDF("last", "further", "more_hops", "ends_further")
        doubled = pointers.join(next_pointers, "last", "left").selectExpr(
            "node",
            "coalesce(further, last) AS last",
            "hops + coalesce(more_hops, 0) AS hops",
            "coalesce(ends_further, true) AS ended",
        )
        prev_n_unresolved = n_unresolved
        pointers, n_unresolved = materialize_with_metric(
            doubled, F.expr("count_if(NOT ended)")
        )
        if not n_unresolved or n_unresolved == prev_n_unresolved:
            return pointers.selectExpr(
                "node", "if(ended, last, NULL) AS last", "if(ended, hops, NULL) AS hops"
            )
