"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with strictly increasing second values, using patience sorting."""
    top_values, top_pairs, predecessors = [], [], {}
    for pair in pairs:
        pile = bisect_left(top_values, pair[1])
        predecessors[pair] = top_pairs[pile - 1] if pile else None
        top_values[pile : pile + 1], top_pairs[pile : pile + 1] = [pair[1]], [pair]
    subsequence = top_pairs[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _index_unique_words(words: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    seen = {}
    for pos in span:
        seen[words[pos]] = None if words[pos] in seen else pos
    return {word: pos for word, pos in seen.items() if pos is not None}


def align(
    left: Sequence[Hashable], right: Sequence[Hashable], seed_pair: Pair | None = None
) -> list[Pair]:
    """Return the index pairs of matching words, increasing on both sides and including ``seed_pair`` if provided.

    Words that are unique on both sides are anchors, and their longest increasing subsequence is kept. For each gap
    between anchors, the common prefix and suffix are matched first. The rest is then aligned in the same way, since
    a word may be unique within the gap.
    """
    matches, gaps = [], []

    def split_at_anchors(
        left_span: range, right_span: range, anchors: list[Pair]
    ) -> None:
        matches.extend(anchors)
        bounds = [
            (left_span.start - 1, right_span.start - 1),
            *anchors,
            (left_span.stop, right_span.stop),
        ]
        gaps.extend(
            (range(a + 1, c), range(b + 1, d))
            for (a, b), (c, d) in zip(bounds, bounds[1:])
        )

    split_at_anchors(
        range(len(left)), range(len(right)), [seed_pair] if seed_pair else []
    )
    while gaps:
        left_gap, right_gap = gaps.pop()
        while (
            left_gap
            and right_gap
            and left[left_gap[0]] == right[right_gap[0]]
            and (left_gap.start or not seed_pair)
        ):
            matches.append((left_gap[0], right_gap[0]))
            left_gap, right_gap = left_gap[1:], right_gap[1:]
        while (
            left_gap
            and right_gap
            and left[left_gap[-1]] == right[right_gap[-1]]
            and (left_gap.stop < len(left) or not seed_pair)
        ):
            matches.append((left_gap[-1], right_gap[-1]))
            left_gap, right_gap = left_gap[:-1], right_gap[:-1]
        if left_gap and right_gap:
            right_index = _index_unique_words(right, right_gap)
            common = [
                (pos, right_index[word])
                for word, pos in _index_unique_words(left, left_gap).items()
                if word in right_index
            ]
            if common:
                split_at_anchors(
                    left_gap, right_gap, longest_increasing_subsequence(common)
                )
    return sorted(matches)
