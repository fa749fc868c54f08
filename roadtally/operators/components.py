"""Connected components of a graph of any size and diameter."""

import math
import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.operators.skew import SizedTable, salted_join
from roadtally.sources.tables import stage_table

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task contracts this many Arrow batches at a time: a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100

# Edges per task after the first iteration. Over-partitioning would only leave more edges for the next iteration.
EDGES_PER_TASK = 250_000


def _label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node index in its connected component."""
    root = np.arange(n_nodes)
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the lowest-ranked node of its local component."""
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        ranks = np.concatenate(
            [batch[side] for side in ("rank_a", "rank_b") for batch in chunk]
        )
        codes = endpoints.indices.to_numpy()
        rank_order = np.argsort(
            ranks[np.unique(codes, return_index=True)[1]], kind="stable"
        )
        src, dst = np.split(np.argsort(rank_order)[codes], 2)
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(_label_local_components(src, dst, len(nodes))),
            }
        )


def _range_partition_edges(edges: DataFrame, n_edges: int | None) -> DataFrame:
    """Range-partition and sort the edges, deriving the partition count from ``n_edges`` when it is known."""
    if n_edges is None:
        return edges.orderBy("a", "b")
    n_partitions = math.ceil(n_edges / EDGES_PER_TASK)
    return (
        edges.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else edges.repartition(1)
    ).sortWithinPartitions("a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (an arbitrary member's id) for every endpoint of the edges (``a``, ``b``).

    Each iteration range-partitions the edges and contracts every chunk to a few roots. A node that appears in
    several chunks adds edges between their roots, which form the much smaller graph of the next iteration. Ranks
    are rehashed in each iteration, so long chains shrink as fast as other topologies, and the edges of a
    high-degree node are spread over many tasks.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    leader_mappings, n_cross_edges = [], None
    for seed in count():
        ranked = edges.selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
        )
        roots = _range_partition_edges(ranked, n_cross_edges).mapInArrow(
            _contract_chunks, f"node {node_type}, root {node_type}"
        )
        by_rank = Window.partitionBy("node").orderBy(
            F.expr(f"xxhash64(root, {seed})"), "root"
        )
        with_leaders = roots.withColumns(
            {
                "leader": F.first("root").over(by_rank),
                "nth": F.row_number().over(by_rank),
            }
        )
        with_leaders = stage_table(with_leaders)
        n_cross_edges = with_leaders.filter("root != leader").count()
        leader_mappings.append(with_leaders.filter("nth = 1").select("node", "leader"))
        if not n_cross_edges:
            break
        edges = (
            with_leaders.filter("root != leader")
            .selectExpr("root AS a", "leader AS b")
            .distinct()
        )

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        resolved = SizedTable.of(components.toDF("leader", "component")).joined_to(
            leaders, ["leader"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = salted_join(df, connected_components(edges), ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))
