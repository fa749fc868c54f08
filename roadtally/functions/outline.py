"""Assembly of unordered edges into rings, vectorised over an Arrow batch of edge lists."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_cycles(next_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each permutation element's cycle minimum and its distance to that minimum, using pointer doubling."""
    cycle_min = np.arange(len(next_idx))
    distance = np.zeros(len(next_idx), np.int64)
    stride = 1
    while (found_smaller := cycle_min[next_idx] < cycle_min).any():
        distance = np.where(found_smaller, distance[next_idx] + stride, distance)
        cycle_min = np.minimum(cycle_min, cycle_min[next_idx])
        next_idx = next_idx[next_idx]
        stride = 2 * stride
    return cycle_min, distance


def _mark_inner_faces(face_ids: np.ndarray, is_outer: np.ndarray) -> np.ndarray:
    """Flag half-edges whose face is an odd number of edge crossings from the outer face (even-odd rule)."""
    distance = np.where(is_outer, 0, -1)
    twin_face_ids = face_ids[np.arange(len(face_ids)) ^ 1]
    while (frontier := (distance[face_ids] < 0) & (distance[twin_face_ids] >= 0)).any():
        distance[face_ids[frontier]] = distance[twin_face_ids[frontier]] + 1
    return distance[face_ids] % 2 == 1


def _trace_faces(
    start: np.ndarray, end: np.ndarray, graph_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each half-edge's left face id, distance to that face's first half-edge, and outer-face flag.

    Always taking the sharpest left turn within a graph (given by ``graph_ids``) traverses each of its faces once.
    """
    order = np.lexsort([np.arctan2(*(end - start).T[::-1]), *start.T, graph_ids])
    vertex_ids = np.cumsum(
        np.diff(np.column_stack([start, graph_ids])[order], axis=0, prepend=np.nan).any(
            axis=1
        )
    )
    group_start = np.searchsorted(vertex_ids, vertex_ids)
    group_end = np.searchsorted(vertex_ids, vertex_ids, "right")
    next_edge = np.empty_like(order)
    next_edge[order ^ 1] = order[
        group_start
        + (np.arange(len(order)) - group_start - 1) % (group_end - group_start)
    ]
    face_ids, distance = _find_cycles(next_edge)
    (x1, y1), (x2, y2) = (start - start[face_ids]).T, (end - start[face_ids]).T
    return (
        face_ids,
        distance,
        np.bincount(face_ids, x1 * y2 - x2 * y1, len(face_ids))[face_ids] < 0,
    )


def trace_rings(pieces: pa.Array) -> pa.Array:
    """Decompose each connected component of ``[x1, y1, x2, y2]`` edges into simple, counter-clockwise rings.

    The rings use every edge once and may touch but never cross, which requires even degree at every vertex. An
    interior face's boundary may touch itself, so it is retraced as a separate graph whose other faces give the rings.
    """
    edges = pieces.flatten().flatten().to_numpy().reshape(-1, 2, 2)
    component_ids = np.repeat(
        np.arange(len(pieces)), 2 * pieces.value_lengths().to_numpy()
    )
    start = edges.reshape(-1, 2)
    end = edges[:, ::-1].reshape(-1, 2)
    face_ids, _, is_outer = _trace_faces(start, end, component_ids)
    is_inner = _mark_inner_faces(face_ids, is_outer)
    ring_ids, distance, is_outer = _trace_faces(
        start, end, np.repeat(np.where(is_inner[::2], face_ids[::2], face_ids[1::2]), 2)
    )
    order = np.lexsort([np.where(is_outer, distance, -distance), ring_ids])
    order = order[~is_inner[ring_ids[order]]]
    ring_starts = np.flatnonzero(np.diff(ring_ids[order], prepend=-1))
    order ^= is_outer[order]
    points = np.insert(end[order], ring_starts, start[order[ring_starts]], axis=0)

    def to_list_array(offsets: np.ndarray, values) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    ring_offsets = np.append(ring_starts + np.arange(len(ring_starts)), len(points))
    rings = to_list_array(
        ring_offsets, to_list_array(2 * np.arange(len(points) + 1), points.ravel())
    )
    return to_list_array(
        np.searchsorted(component_ids[order[ring_starts]], np.arange(len(pieces) + 1)),
        rings,
    )


def edges_to_rings(edges: Column | str) -> Column:
    """Apply ``trace_rings`` as an Arrow UDF to a column of edge arrays."""
    return F.arrow_udf(trace_rings, "array<array<array<double>>>")(edges)
