"""Deduplication and caching of text pieces, so each distinct piece in a batch is encoded only once.

The standard byte-level pre-tokenization pattern never matches across a visible character and the whitespace after it.
A text can therefore be split at those boundaries and its pieces, most of which are duplicates, encoded independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A typical piece and its ids take about 60 bytes. Long pieces, as in scripts without spaces, count as several entries.
MAX_CACHED_PIECES = 750_000
LONG_PIECE_BYTES = 24

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def binary_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values within them."""
    _, offsets, data = values.buffers()
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, dtype)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from data and offset buffers."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def mark_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of ``len(data) + 1`` offsets, true where a space or newline follows a definitely visible character."""
    is_split = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    is_split[1:-1] = ((next_bytes == 0x20) | (next_bytes == 0x0A)) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_split[2:] & (data[1:] >= 0x80)) + 2
    is_split[
        after_multibyte[np.isin(data[after_multibyte - 2], MULTIBYTE_SPACE_BYTES)]
    ] = False
    return is_split


def concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return ``encode(values)``, encoding each distinct value only once."""
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def encode_with_cache(
    pieces: pa.Array,
    encode: Callable[[pa.Array], pa.ListArray],
    cache: dict,
    limit: int = MAX_CACHED_PIECES,
) -> pa.ListArray:
    """Return ``encode(pieces)``, encoding only the pieces missing from ``cache``. The pieces must be distinct.

    When the cache exceeds ``limit`` entries, the least frequently used are evicted to bring it down to 75% of the limit.
    """
    cached, ids, use_counts = cache.pop("pieces", None) or (
        pieces[:0],
        encode(pieces[:0]),
        np.zeros(0, np.int32),
    )
    input_indices = pc.index_in(cached, pieces)
    cache_indices = np.full(len(pieces), -1)
    cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
        input_indices.is_valid()
    )
    misses = pieces.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cached) + np.arange(len(misses))
    cached = pa.concat_arrays([cached, misses])
    ids = pa.concat_arrays([ids, encode(misses)])
    use_counts = np.pad(use_counts, (0, len(misses)))
    use_counts[cache_indices] += 1
    cache["pieces"] = cached, ids, use_counts
    weights = 1 + pc.binary_length(cached).to_numpy() // LONG_PIECE_BYTES
    if weights.sum() > limit:
        most_used = np.argsort(use_counts, kind="stable")[::-1]
        retained = np.sort(most_used[np.cumsum(weights[most_used]) <= 3 * limit // 4])
        cache["pieces"] = (
            cached.take(retained),
            ids.take(retained),
            use_counts[retained],
        )
    return ids.take(cache_indices)


def encode_by_pieces(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of binary texts by splitting them and applying ``encode`` to the distinct pieces."""
    data, offsets = binary_to_buffers(texts)
    is_split = mark_safe_splits(data)
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return concat_list_groups(
        encode_distinct(binary_from_buffers(data, splits), encode),
        np.searchsorted(splits, offsets),
    )
