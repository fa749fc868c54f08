"""Vector tile encoding, following version 2.1 of the open Mapbox Vector Tile specification.

Spark has no built-in expression for protobuf varints, so these encoders process whole Arrow batches with NumPy.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Command ids, the polygon geometry type and protobuf field numbers from the specification.
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7
POLYGON = 3
TILE_LAYER = 3
LAYER_NAME = 1
LAYER_FEATURE = 2
LAYER_KEY = 3
LAYER_VALUE = 4
LAYER_EXTENT = 5
LAYER_VERSION = 15
FEATURE_ID = 1
FEATURE_TAGS = 2
FEATURE_TYPE = 3
FEATURE_GEOMETRY = 4
VALUE_TEXT, VALUE_INTEGER = 1, 4


def _encode_varints(values) -> pa.Array:
    """Encode each integer as a protobuf varint: seven bits per byte, least significant group first."""
    groups = np.asarray(values, np.int64).view(np.uint64)[:, None] >> np.arange(
        0, 64, 7, dtype=np.uint64
    )
    emit_mask = groups > 0
    emit_mask[:, 0] = True
    data = (groups & 127).astype(np.uint8)[emit_mask] | (groups > 127)[
        emit_mask
    ].astype(np.uint8) << 7
    offsets = np.append(0, emit_mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(groups), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _concat_binary(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _concat_by_group(
    parts: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Concatenate ``parts`` into one binary value per group. The input must be sorted by ``group_ids``."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


def _encode_fields(field_number: int, values: pa.Array) -> pa.Array:
    """Encode each integer, string or binary value as a protobuf field, preserving nulls."""
    if pa.types.is_integer(values.type):
        return pc.if_else(
            values.is_valid(),
            _concat_binary(
                _encode_varints([field_number << 3])[0],
                _encode_varints(values.fill_null(0)),
            ),
            None,
        )
    lengths = _encode_varints(pc.binary_length(values).fill_null(0))
    return _concat_binary(
        _encode_varints([field_number << 3 | 2])[0], lengths, values.cast(pa.binary())
    )


def _encode_field(field_number: int, value: int | str) -> pa.Scalar:
    return _encode_fields(field_number, pa.array([value]))[0]


def _flatten_with_parent_indices(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning its elements and the parent list index of each."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0)
    )


def _ring_bounds(ring_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, return the indices of the first and last points of its ring."""
    return (
        np.searchsorted(ring_idx, ring_idx),
        np.searchsorted(ring_idx, ring_idx, "right") - 1,
    )


def encode_shapes(shapes: pa.Array) -> pa.Array:
    """Encode each list of polygons as geometry commands, in the winding order clients expect.

    A shape encodes to empty bytes if all its exterior rings have zero area.
    """
    polygons, shape_idx = _flatten_with_parent_indices(shapes)
    rings, polygon_idx = _flatten_with_parent_indices(polygons)
    vertices, ring_idx = _flatten_with_parent_indices(rings)
    points = np.column_stack([vertices.field("x"), vertices.field("y")]).astype(
        np.int64
    )
    first, last = _ring_bounds(ring_idx)
    prev_points = points[
        np.where(np.arange(len(points)) == first, last, np.arange(len(points)) - 1)
    ]
    area = np.bincount(
        ring_idx,
        prev_points[:, 0] * points[:, 1] - points[:, 0] * prev_points[:, 1],
        len(rings),
    )
    exterior_idx = np.searchsorted(polygon_idx, polygon_idx)
    needs_reversal = (area > 0) != (exterior_idx == np.arange(len(rings)))

    keep_mask = (points != prev_points).any(axis=1) & (
        (area != 0) & (area[exterior_idx] != 0)
    )[ring_idx]
    points = points[keep_mask]
    ring_idx = ring_idx[keep_mask]
    (first, last), point_idx, point_shape_idx = (
        _ring_bounds(ring_idx),
        np.arange(len(points)),
        shape_idx[polygon_idx[ring_idx]],
    )
    points = points[
        np.where(needs_reversal[ring_idx], first + last - point_idx, point_idx)
    ]
    deltas = (
        points
        - np.roll(points, 1, axis=0)
        * (point_idx > np.searchsorted(point_shape_idx, point_shape_idx))[:, None]
    )

    commands = np.where(
        point_idx == first, MOVE_TO | 1 << 3, LINE_TO | (last - first) << 3
    )
    geometry_ints = np.column_stack(
        [
            commands,
            deltas << 1 ^ deltas >> 63,
            np.full(len(points), CLOSE_PATH | 1 << 3),
        ]
    )
    emit_mask = np.column_stack(
        [point_idx <= first + 1, np.ones((len(points), 2), bool), point_idx == last]
    )
    return _concat_by_group(
        _encode_varints(geometry_ints[emit_mask]),
        np.repeat(point_shape_idx, emit_mask.sum(axis=1)),
        len(shapes),
    )


def encode_tiles(layer_name: str, extent: int, tiles: pa.Array) -> pa.Array:
    """Encode each list of features (``id``, encoded ``geometry``, ``properties``) as a single-layer tile."""
    features, tile_idx = _flatten_with_parent_indices(tiles)
    properties = features.field("properties")
    keys = [field.name for field in properties.type]
    values = pa.concat_arrays(
        [
            _encode_fields(
                VALUE_INTEGER if pa.types.is_integer(prop.type) else VALUE_TEXT, prop
            )
            for prop in properties.flatten()
        ]
    ).dictionary_encode()
    codes = values.indices.fill_null(-1).to_numpy().reshape(len(keys), len(features)).T
    feature_idx, key_idx = np.nonzero(codes >= 0)
    tile_value_pairs, pair_idx = np.unique(
        tile_idx[feature_idx] << 32 | codes[feature_idx, key_idx], return_inverse=True
    )
    tags = np.column_stack(
        [
            key_idx,
            pair_idx - np.searchsorted(tile_value_pairs >> 32, tile_idx[feature_idx]),
        ]
    )

    encoded_features = _concat_binary(
        _encode_fields(FEATURE_ID, features.field("id")),
        _encode_fields(
            FEATURE_TAGS,
            _concat_by_group(
                _encode_varints(tags.ravel()), np.repeat(feature_idx, 2), len(features)
            ),
        ),
        _encode_field(FEATURE_TYPE, POLYGON),
        _encode_fields(FEATURE_GEOMETRY, features.field("geometry")),
    )
    encoded_layers = _concat_binary(
        _encode_field(LAYER_VERSION, 2),
        _encode_field(LAYER_NAME, layer_name),
        _encode_field(LAYER_EXTENT, extent),
        _concat_by_group(
            _encode_fields(LAYER_FEATURE, encoded_features), tile_idx, len(tiles)
        ),
        *(_encode_field(LAYER_KEY, name) for name in keys),
        _concat_by_group(
            _encode_fields(
                LAYER_VALUE, values.dictionary.take(tile_value_pairs & 0xFFFFFFFF)
            ),
            tile_value_pairs >> 32,
            len(tiles),
        ),
    )
    return _encode_fields(TILE_LAYER, encoded_layers)


def encode_shape_column(shape: Column | str) -> Column:
    """Apply ``encode_shapes`` as an Arrow UDF to a column of clipped shapes."""
    return F.arrow_udf(encode_shapes, "binary")(shape)


def encode_tile_column(layer_name: str, extent: int, features: Column | str) -> Column:
    """Apply ``encode_tiles`` as an Arrow UDF to a column of feature arrays."""

    def encode(tiles: pa.Array) -> pa.Array:
        return encode_tiles(layer_name, extent, tiles)

    return F.arrow_udf(encode, "binary")(features)
