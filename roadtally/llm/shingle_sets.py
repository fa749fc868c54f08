"""Executor-side helpers for the Jaccard join: shingle sets, prefix filtering, join keys and exact overlap counts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadtally.llm.batches import lengths_to_offsets
from roadtally.llm.words import (
    HASH_MIX_MULTIPLIER,
    NON_BLANK,
    TokenizedTexts,
    mix,
    mark_run_starts,
    sorted_unique,
    window_hashes,
)

# Matching sets share at least this many prefix shingles. This is also the size of the enumerated subsets.
PREFIX_OVERLAP = 2

# The high bits of a shingle's hash decrease as its words get longer, so shingles that are likely to be rare sort first.
LENGTH_BITS = 6

# Number of slots in the shingle frequency table, regardless of corpus size.
FREQUENCY_SLOTS = 1 << 22

# In a tile, posting lists up to SPARSE_LIST long are scanned pairwise. Longer ones use matmul, DENSE_LISTS at a time.
SPARSE_LIST = 8
DENSE_LISTS = 2048


def _hash_shingles(
    hashes: np.ndarray, byte_offsets: np.ndarray, width: int
) -> np.ndarray:
    max_length = (1 << LENGTH_BITS) - 1
    inverted_lengths = max_length - np.minimum(
        byte_offsets[width:] - byte_offsets[:-width], max_length
    )
    return (
        inverted_lengths.view(np.uint64) << 64 - LENGTH_BITS
        | window_hashes(hashes, width) >> LENGTH_BITS
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form a single shingle."""
    words = TokenizedTexts.of(texts.to_pylist(), NON_BLANK)
    hashes = words.hashes()
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    shingles = _hash_shingles(hashes, byte_offsets, width)
    for start, end in pairwise(words.firsts.tolist()):
        if end - start >= width:
            yield sorted_unique(shingles[start : end - width + 1])
        else:
            yield _hash_shingles(
                hashes[start:end], byte_offsets[start : end + 1], max(end - start, 1)
            )


def get_frequency_slots(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's index in the frequency table."""
    return shingles.view(np.int64) & FREQUENCY_SLOTS - 1


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: sets of ``width``-word shingles match if their intersection is at least ``percent``% of their union."""

    width: int
    percent: int

    def prefix(self, shingles: np.ndarray, frequency_levels: np.ndarray) -> np.ndarray:
        """Return enough of a set's rarest shingles to share ``PREFIX_OVERLAP`` with the prefix of any matching set."""
        min_overlap = -(-len(shingles) * self.percent // 100)
        rarest_first = np.argsort(
            frequency_levels[get_frequency_slots(shingles)], kind="stable"
        )
        return shingles[rarest_first[: len(shingles) - min_overlap + PREFIX_OVERLAP]]

    def linked_overlaps(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes, with 0 for pairs below the similarity threshold."""
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = count_pairwise_overlaps(sets)
        overlaps[
            overlaps * (100 + self.percent) < self.percent * (sizes[:, None] + sizes)
        ] = 0
        return overlaps


def subset_keys(prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a join key for every pair of shingles in a prefix, and the index of each pair's second shingle."""
    first_indices, second_indices = np.triu_indices(len(prefix), 1)
    return (
        mix(prefix[first_indices]) * HASH_MIX_MULTIPLIER + prefix[second_indices],
        second_indices,
    )


def count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of different sets, using an inverted index."""
    n_sets, shingles = len(sets), np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(n_sets), [len(shingle_set) for shingle_set in sets])[
        order
    ]
    list_ids = np.cumsum(mark_run_starts(shingles[order]))
    list_lengths = np.bincount(list_ids)[list_ids]

    overlaps = np.zeros((n_sets, n_sets), np.int64)
    postings = np.flatnonzero((list_lengths > 1) & (list_lengths <= SPARSE_LIST))
    for offset in range(1, min(n_sets, SPARSE_LIST)):
        postings = postings[postings + offset < len(list_ids)]
        postings = postings[list_ids[postings] == list_ids[postings + offset]]
        np.add.at(
            overlaps.reshape(-1),
            set_ids[postings] * n_sets + set_ids[postings + offset],
            1,
        )
    overlaps = overlaps + overlaps.T

    is_dense = list_lengths > SPARSE_LIST
    set_ids = set_ids[is_dense]
    columns = np.cumsum(mark_run_starts(list_ids[is_dense])) - 1
    batch_starts = np.flatnonzero(mark_run_starts(columns // DENSE_LISTS)).tolist()
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros((n_sets, columns[end - 1] % DENSE_LISTS + 1), np.float32)
        incidence[set_ids[start:end], columns[start:end] % DENSE_LISTS] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    return overlaps


def find_spanning_forest(adjacency: np.ndarray) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest of the graph given by an adjacency matrix."""
    unvisited = np.ones(len(adjacency), bool)
    forest = []
    for root in range(len(adjacency)):
        stack = [root] if unvisited[root] else []
        unvisited[root] = False
        while stack:
            node = stack.pop()
            neighbours = np.flatnonzero(adjacency[node] & unvisited).tolist()
            unvisited[neighbours] = False
            forest += [(node, neighbour) for neighbour in neighbours]
            stack += neighbours
    return forest
