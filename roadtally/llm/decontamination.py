"""Detect and remove benchmark contamination in training documents.

The word n-grams of the broadcast benchmark items are hashed into a set. Tasks hash and look up every n-gram of
their documents, then compare the words of each match to rule out hash collisions. Documents are never shuffled.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import (
    apply_text_udf,
    unique_column_name,
    to_utf8_bytes,
    with_struct_fields,
)
from roadtally.llm.words import ALPHANUMERIC, HashSet, TokenizedTexts, window_hashes
from roadtally.sources.tables import stage_table

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The n-gram index takes about ten times as much memory in a task.
SHARD_BYTES = 16 << 20

SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


class BenchmarkWindows:
    """Index from the n-gram hashes of benchmark items to their word positions."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ):
        self.item_ids = item_ids
        self.words = TokenizedTexts.of(texts, ALPHANUMERIC)
        self.items = self.words.owners()
        widths = np.minimum(self.words.counts(), window_words)[self.items]
        within_item = (
            np.arange(len(widths)) + widths <= self.words.firsts[self.items + 1]
        )
        word_hashes = self.words.hashes()
        self.by_width = {}
        for width in np.unique(widths).tolist():
            positions = np.flatnonzero(within_item & (widths == width))
            ngram_hashes = window_hashes(word_hashes, width)[positions]
            order = np.argsort(ngram_hashes)
            self.by_width[width] = HashSet(ngram_hashes[order]), positions[order]

    def _items_with(self, ngram: tuple[bytes, ...], slot: int) -> set[int]:
        """Return the indices of the items that contain ``ngram``, comparing words to rule out hash collisions."""
        hash_set, positions = self.by_width[len(ngram)]
        candidates = positions[
            slot : np.searchsorted(hash_set.members, hash_set.members[slot], "right")
        ].tolist()
        return {
            self.items[pos]
            for pos in candidates
            if tuple(self.words.between(pos, pos + len(ngram))) == ngram
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches of each text as a ``MATCHES_TYPE`` struct."""
        words = TokenizedTexts.of(texts.to_pylist(), ALPHANUMERIC)
        word_hashes = words.hashes()
        doc_indices = words.owners()
        items_by_ngram = {}
        ngrams_by_doc = defaultdict(set)
        ranges_by_doc = defaultdict(list)
        for width, (hash_set, _) in self.by_width.items():
            positions, slots = hash_set.find(window_hashes(word_hashes, width))
            within_doc = doc_indices[positions] == doc_indices[positions + width - 1]
            for pos, slot, doc_index in zip(
                *(
                    column[within_doc].tolist()
                    for column in (positions, slots, doc_indices[positions])
                )
            ):
                ngram = tuple(words.between(pos, pos + width))
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._items_with(ngram, slot)
                if items_by_ngram[ngram]:
                    ngrams_by_doc[doc_index].add(ngram)
                    ranges_by_doc[doc_index].append((pos, pos + width))
        matches = [
            {"n_words": count, "spans": [], "item_ids": []}
            for count in words.counts().tolist()
        ]
        for doc_index, ngrams in ngrams_by_doc.items():
            item_ids = {
                self.item_ids[item]
                for ngram in ngrams
                for item in items_by_ngram[ngram]
            }
            matches[doc_index] |= {
                "spans": _merge_spans(words, doc_index, ranges_by_doc[doc_index]),
                "item_ids": sorted(item_ids - {None}),
            }
        return pa.array(matches, MATCHES_TYPE)


def _merge_spans(
    words: TokenizedTexts, text: int, ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges, and return word and byte offsets relative to their text."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_offset = words.firsts[text]
    byte_offset = words.origins[text]
    return [
        (
            start - word_offset,
            end - word_offset,
            words.starts[start] - byte_offset,
            words.ends[end - 1] - byte_offset,
        )
        for start, end in merged
    ]


@dataclass
class _BenchmarkShard:
    """A broadcast shard of benchmark items. Each task builds its n-gram index lazily."""

    items: Broadcast
    window_words: int

    @cached_property
    def windows(self) -> BenchmarkWindows:
        return BenchmarkWindows(
            self.items.value["item_id"], self.items.value["text"], self.window_words
        )

    def hits(self) -> Column:
        return apply_text_udf(
            "text", lambda texts: self.windows.scan(texts), MATCHES_TYPE
        )


def _merge_matches(left: Column, right: Column) -> Column:
    """Combine the matches from two benchmark shards."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end_word", F.greatest(last_span["end_word"], span["end_word"])
        )
        extended_span = extended_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(
            span["first_word"] <= last_span["end_word"], merged_spans
        ).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(left["spans"], right["spans"]))
    item_ids = F.sort_array(F.array_union(left["item_ids"], right["item_ids"]))
    return left.withField(
        "spans", F.aggregate(spans, F.slice(spans, 1, 0), merge_span)
    ).withField("item_ids", item_ids)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a temporary ``MATCHES_TYPE`` column, and its name. Runs one pass per benchmark shard."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.zeroifnull(F.length("item_id")))).first()[
            0
        ]
        or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)
    matches_col = unique_column_name(docs, "hits")
    for shard_index in range(n_shards):
        shard_items = (
            items.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_index)
            .toArrow()
            .to_pydict()
        )
        matches = _BenchmarkShard(
            docs.sparkSession.sparkContext.broadcast(shard_items), window_words
        ).hits()
        docs = (
            stage_table(docs).withColumn(
                matches_col, _merge_matches(F.col(matches_col), matches)
            )
            if shard_index
            else docs.withColumn(matches_col, matches)
        )
    return docs, matches_col


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each row with the passages of its ``text`` that occur in ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. A benchmark larger than ``shard_bytes`` is
    broadcast in several shards, which does not affect the result.

    Added columns, which replace any with the same names:
        n_words: The word count of the text. Null or empty text has no words and no matches.
        spans: The maximal runs of matched words, as zero-based, half-open ranges of word and UTF-8 byte offsets.
        item_ids: The ids of matching items, as sorted strings. Items with a null id match but are not listed.
        n_hit: The number of words covered by any matching n-gram.

    Texts are never truncated. Duplicate documents each get a result; duplicate items count once.
    """
    scanned_df, matches_col = _scan_documents(
        docs, benchmark, window_words, shard_bytes
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return (
        with_struct_fields(scanned_df, F.col(matches_col))
        .drop(matches_col)
        .withColumn("n_hit", n_hit)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the others unchanged."""
    scanned_df, matches_col = _scan_documents(
        docs, benchmark, window_words, shard_bytes
    )
    return scanned_df.filter(F.size(F.col(matches_col)["spans"]) == 0).drop(matches_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from ``text``, keeping all rows. Null text stays null."""
    scanned_df, matches_col = _scan_documents(
        docs, benchmark, window_words, shard_bytes
    )
    spans = F.col(matches_col)["spans"]
    text_bytes = F.col("text").cast("binary")
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text_bytes).cast("long"))
    clean_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    clean_text = F.when(F.size(spans) > 0, F.array_join(clean_segments, "")).otherwise(
        F.col("text")
    )
    return scanned_df.withColumn("text", clean_text).drop(matches_col)
