"""Byte-level BPE encoding and decoding that matches the output of the tiktoken library.

All distinct pre-tokens of a slice are stored in one linked list of symbols. A ``RankQueue`` holds the positions of
mergeable pairs, and each step merges the entire lowest-rank bucket. The cost of a merge is independent of the
pre-token's length, so a megabyte without spaces is no more expensive than a megabyte of words.
"""

import base64
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.llm.batches import lengths_to_offsets, apply_text_udf, with_struct_fields
from roadtally.llm.pieces import (
    binary_to_buffers,
    binary_from_buffers,
    encode_by_pieces,
    encode_distinct,
    concat_list_groups,
    encode_with_cache,
)
from roadtally.llm.rank_queue import RankQueue
from roadtally.llm.words import mark_run_starts

# The split pattern that the GPT-2 family of vocabularies was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger slices contain more duplicate pieces and amortize each queue step over more pre-tokens.
ENCODING_SLICE_BYTES = 4 << 20
MAX_CACHED_PIECES = 400_000

TOKEN_IDS = pa.list_(pa.int32())


class _MergeRankIndex:
    """Index of merge ranks between a token on one side of a pair and each token on the other side."""

    def __init__(
        self,
        key_ids: np.ndarray,
        other_ids: np.ndarray,
        merged_ids: np.ndarray,
        no_token: int,
    ):
        order = np.argsort(key_ids)
        self.other = other_ids[order]
        self.merged = merged_ids[order]
        self.no_token = no_token
        self.firsts = np.searchsorted(key_ids[order], np.arange(no_token + 1)).tolist()
        self.scratch = np.full(no_token + 1, no_token, np.int32)

    def ranks(self, token: int, neighbours: np.ndarray) -> np.ndarray:
        token_merges = slice(self.firsts[token], self.firsts[token + 1])
        self.scratch[self.other[token_merges]] = self.merged[token_merges]
        ranks = self.scratch[neighbours]
        self.scratch[self.other[token_merges]] = self.no_token
        return ranks


class BytePairCodec:
    """Encodes and decodes Arrow arrays using a vocabulary in which a token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray):
        self.memory = {}
        self.no_token = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(self.no_token)], pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.byte_pairs = np.full((256, 256), self.no_token, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0], token[1]] = rank
        left, right, merged = merges.T
        self.to_right = _MergeRankIndex(left, right, merged, self.no_token)
        self.to_left = _MergeRankIndex(right, left, merged, self.no_token)

    def encode(self, texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
        """Convert UTF-8 texts to token ids, encoding each match of ``pattern`` separately."""
        find_matches = regex.compile(pattern).findall

        def encode_matches(pieces: pa.Array) -> pa.ListArray:
            match_counts = []

            def pre_tokenize(piece: bytes) -> list[str]:
                matches = find_matches(piece.decode(errors="replace"))
                match_counts.append(len(matches))
                return matches

            pre_tokens = pa.array(
                chain.from_iterable(map(pre_tokenize, pieces.to_pylist())),
                pa.large_string(),
            )
            ids = encode_distinct(
                pre_tokens.cast(pa.large_binary()), self._encode_pre_tokens
            )
            return concat_list_groups(ids, lengths_to_offsets(match_counts))

        if pattern != SPLIT_PATTERN:
            return encode_matches(texts)
        return encode_by_pieces(
            texts,
            lambda pieces: encode_with_cache(
                pieces, encode_matches, self.memory, MAX_CACHED_PIECES
            ),
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        symbols = _SymbolList.of(self, pre_tokens)
        queue = RankQueue(self.no_token)
        queue.push(symbols.pair_rank, np.arange(len(symbols.pair_rank), dtype=np.int32))
        while queue:
            symbols.merge(*queue.pop(), queue)
        return symbols.ids()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. A null list is treated as empty; an unknown id raises ``ValueError``."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.no_token)
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            raise ValueError(
                f"The vocabulary has no id {flat_ids.filter(tokens.is_null())[0]}."
            )
        data, byte_offsets = binary_to_buffers(tokens)
        list_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return binary_from_buffers(data, byte_offsets[list_offsets]).cast(pa.binary())


@dataclass
class _SymbolList:
    """A doubly linked list of the symbols of many pre-tokens, indexed by byte position.

    The last position is a sentinel with no token, and both ends of every pre-token link to it. ``pair_rank`` is
    the current merge rank of each symbol and its successor, so a queue entry with a different rank is stale.
    """

    codec: BytePairCodec
    offsets: np.ndarray
    token: np.ndarray
    before: np.ndarray
    after: np.ndarray
    pair_rank: np.ndarray

    @classmethod
    def of(cls, codec: BytePairCodec, pre_tokens: pa.Array) -> Self:
        """Build a list with one symbol per byte, or a single symbol for a pre-token already in the vocabulary."""
        data, offsets = binary_to_buffers(pre_tokens)
        starts, sentinel = offsets[:-1], len(data)
        token, pair_rank = np.full((2, sentinel + 1), codec.no_token, np.int32)
        token[:-1] = codec.byte_ids[data]
        pair_rank[:-2] = codec.byte_pairs[data[:-1], data[1:]]
        before = np.arange(-1, sentinel, dtype=np.int32)
        after = np.arange(1, sentinel + 2, dtype=np.int32)
        before[starts] = after[offsets[1:] - 1] = sentinel
        pair_rank[offsets[1:] - 1] = codec.no_token
        vocab_ids = pc.index_in(pre_tokens, codec.tokens).fill_null(-1).to_numpy()
        in_vocab = (vocab_ids >= 0) & (np.diff(offsets) > 0)
        in_vocab_positions = np.flatnonzero(np.repeat(in_vocab, np.diff(offsets)))
        token[in_vocab_positions] = pair_rank[in_vocab_positions] = codec.no_token
        token[starts[in_vocab]] = vocab_ids[in_vocab]
        return cls(codec, offsets, token, before, after, pair_rank)

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the sorted, non-stale positions to merge. Where pairs overlap, as in ``aaa``, keep the left one."""
        positions = np.sort(positions[self.pair_rank[positions] == rank])
        overlaps = self.after[positions[:-1]] == positions[1:]
        if overlaps.any():
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            positions = positions[(indices - run_start) % 2 == 0]
        return positions

    def merge(self, rank: int, entries: np.ndarray, queue: RankQueue) -> None:
        """Merge the pairs of one bucket as if from left to right, and enqueue the resulting pairs."""
        positions = self._due(rank, entries)
        if not len(positions):
            return
        removed = self.after[positions]
        left = self.before[positions]
        right = self.after[removed]
        left_token = self.token[left]
        adjacent = np.flatnonzero(left[1:] == removed[:-1])
        left[adjacent + 1], left_token[adjacent + 1] = positions[adjacent], rank
        left_rank = self.codec.to_left.ranks(rank, left_token)
        right_rank = self.codec.to_right.ranks(rank, self.token[right])
        if min(left_rank.min(), right_rank.min()) < rank:
            # A new pair takes priority over the rest of the bucket, so merge only the first pair of each pre-token.
            is_first = mark_run_starts(
                np.searchsorted(self.offsets, positions, "right")
            )
            positions = positions[is_first]
            removed = removed[is_first]
            left = left[is_first]
            right = right[is_first]
            left_rank = left_rank[is_first]
            right_rank = right_rank[is_first]
            queue.push(np.full(len(entries), rank), entries)
        self.token[positions], self.after[positions], self.before[right] = (
            rank,
            right,
            positions,
        )
        self.token[removed] = self.pair_rank[removed] = self.codec.no_token
        self.pair_rank[positions] = right_rank
        self.pair_rank[left] = left_rank
        queue.push(
            np.concatenate([right_rank, left_rank]), np.concatenate([positions, left])
        )

    def ids(self) -> pa.ListArray:
        """Return the remaining token ids of each pre-token."""
        positions = np.flatnonzero(self.token != self.codec.no_token)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, self.offsets).astype(np.int32),
            self.token[positions],
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(fields[0]): int(fields[1])
            for fields in map(bytes.split, lines)
            if fields
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(
            f"{path} is not a byte-level vocabulary: it lacks some single bytes."
        )
    return ranks


def derive_merges(ranks: dict[bytes, int]) -> np.ndarray:
    """Return a (left id, right id, merged id) row for every split of a token into two vocabulary tokens."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
    )
    merges = [
        (ranks[left], ranks[right], rank)
        for left, right, rank in splits
        if left in ranks and right in ranks
    ]
    return np.array(merges, np.int32).reshape(-1, 3)


@dataclass
class Vocabulary:
    """A broadcast BPE vocabulary. Each Python worker caches the ranks and their codec across tasks."""

    state: Broadcast
    pattern: str

    @property
    def codec(self) -> BytePairCodec:
        """The codec for this vocabulary, built on first access."""
        state = self.state.value
        if "codec" not in state:
            state["codec"] = BytePairCodec(state["ranks"], state["merges"])
        return state["codec"]


def load_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a ``.tiktoken`` file on the driver and broadcast it to the executors."""
    ranks = read_ranks(path)
    return Vocabulary(
        spark.sparkContext.broadcast({"ranks": ranks, "merges": derive_merges(ranks)}),
        pattern,
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` for the full ``text`` and, if ``round_trip`` is set, the ``decoded`` bytes.

    Null or empty text produces no ids, and special tokens are encoded as ordinary text. On rank ties, the leftmost
    pair merges first. Duplicate rows are each encoded. Added columns replace any with the same names.
    """
    fields = {"token_ids": TOKEN_IDS} | ({"decoded": pa.binary()} if round_trip else {})

    def encode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.codec.encode(texts, vocabulary.pattern)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.codec.decode(ids)] if round_trip else [ids], list(fields)
        )

    return with_struct_fields(
        docs, apply_text_udf("text", encode, pa.struct(fields), ENCODING_SLICE_BYTES)
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` bytes of ``token_ids``. Null gives empty bytes; an unknown id fails the job."""

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.codec.decode(ids)

    return docs.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))
