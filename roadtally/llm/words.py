"""Vectorized word tokenization and hashing for a slice of texts, without allocating a Python object per word."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import xxhash

from roadtally.llm.batches import lengths_to_offsets

SPACE_BYTE = 0x20

# Odd constants with well-distributed bits: the golden ratio, and the first multiplier of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Words longer than this are rare and are hashed individually.
LONG_WORD_BYTES = 32


def build_translation_table(word_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z, then maps every byte not matching the pattern to a space."""
    return bytes(
        byte if re.match(word_pattern, bytes([byte])) else SPACE_BYTE
        for byte in bytes(range(256)).lower()
    )


NON_BLANK = build_translation_table(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = build_translation_table(rb"[0-9a-z\x80-\xff]")
PUNCTUATION = build_translation_table(rb"[^\x20\x09-\x0d0-9a-z\x80-\xff]")


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * HASH_MIX_MULTIPLIER
    return values ^ (values >> 32)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` words, indexed by its first word."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for shift in range(1, width):
        windows *= HASH_MIX_MULTIPLIER
        windows += hashes[shift : shift + count]
    return windows


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, indexed as one flat sequence.

    Attributes:
        data: The translated texts joined by spaces. Byte offsets within each text are preserved.
        origins: The start offset of each text in ``data``.
        starts, ends: The start and end offsets of each word in ``data``.
        firsts: The index of each text's first word, followed by the total word count.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], table: bytes) -> Self:
        """Tokenize texts into the runs of bytes kept by a table from ``build_translation_table``."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        in_word = np.frombuffer(data, np.uint8) != SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``end`` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )

    def eight_bytes(self, offsets: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each byte offset in ``data``."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[offsets]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        prefixes = (
            self.eight_bytes(self.starts) & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[long_indices] - offset
            chunk = (
                self.eight_bytes(self.starts[long_indices] + offset)
                & PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_indices] = mix(hashes[long_indices] ^ chunk)
            long_indices = long_indices[remaining > 8]
        spans = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        hashes[long_indices] = np.array(
            [xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their leading bits that rejects most non-members in one lookup."""

    def __init__(self, members: np.ndarray):
        prefix_bits = min(max(len(members).bit_length() + 6, 16), 26)
        self.members = members
        self.shift = 64 - prefix_bits
        self.occupied = np.zeros(1 << prefix_bits, bool)
        self.occupied[members >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes``, and the first index of each match in ``members``."""
        candidates = np.flatnonzero(
            self.occupied[(hashes >> self.shift).view(np.int64)]
        )
        member_indices = np.minimum(
            np.searchsorted(self.members, hashes[candidates]), len(self.members) - 1
        )
        is_match = self.members[member_indices] == hashes[candidates]
        return candidates[is_match], member_indices[is_match]
