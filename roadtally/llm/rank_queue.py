"""A priority queue for small integer ranks, with one bucket per rank indexed by a hierarchical bitmap."""

from itertools import pairwise

import numpy as np

from roadtally.llm.words import mark_run_starts

WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions, keyed by rank.

    A bit in the lowest bitmap level is set when its bucket is non-empty, and a bit in a higher level is set when the
    word below it is non-zero. Finding the minimum of 262,144 ranks therefore takes three find-first-set operations.
    """

    def __init__(self, ranks: int):
        self.ranks = ranks
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or ranks > 1:
            ranks = -(-ranks // WORD_BITS)
            self.levels.append([0] * ranks)

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks above the queue's range are ignored."""
        valid_indices = np.flatnonzero(ranks < self.ranks)
        if not len(valid_indices):
            return
        order = valid_indices[np.argsort(ranks[valid_indices])]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(mark_run_starts(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self.buckets:
                self._open(rank)
            self.buckets[rank].append(positions[start:end])

    def _open(self, rank: int) -> None:
        self.buckets[rank] = []
        for level in self.levels:
            rank, bit = divmod(rank, WORD_BITS)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the bucket with the lowest rank, and return that rank and its positions."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank * WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self.levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))
