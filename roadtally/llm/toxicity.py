"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and their prefixes, which generalize to inflections unseen in training. Each term has a weight and
a small vector of latent factors, whose products model pairwise interactions, such as an insult co-occurring with
the name of a group.

Spark counts the terms in a bounded sample of labelled texts and selects the most informative ones. The training
matrix is at most ``max_examples`` rows of ``max_terms`` bits, regardless of text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import apply_text_udf, slice_batches, to_utf8_bytes
from roadtally.llm.corpus import sample_labelled_documents
from roadtally.llm.factorization_machine import FACTORS, FactorizationMachine
from roadtally.llm.words import (
    ALPHANUMERIC,
    PREFIX_BYTE_MASKS,
    GOLDEN_RATIO_64,
    HashSet,
    TokenizedTexts,
    mix,
    sorted_unique,
    window_hashes,
)
from roadtally.operators.reshape import summarize
from roadtally.sources.tables import stage_table

MAX_EXAMPLES = 20_000
MAX_TERMS = 2048

STEM_BYTES = range(4, 9)

# Term hashes reserve this many low bits for the index of a text within its slice.
TEXT_INDEX_BITS = 22
TEXT_INDEX_MASK = np.uint64((1 << TEXT_INDEX_BITS) - 1)

COUNTING_SLICE_BYTES = 4 << 20


def _hash_terms(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and their text indices, first for whole words and then for each prefix length."""
    text_indices = words.owners().view(np.uint64)
    lengths = words.ends - words.starts
    prefixes = words.eight_bytes(words.starts)
    yield words.hashes() & ~TEXT_INDEX_MASK, text_indices
    for size in STEM_BYTES:
        long_indices = np.flatnonzero(lengths > size)
        text_indices = text_indices[long_indices]
        lengths = lengths[long_indices]
        prefixes = prefixes[long_indices]
        stems = prefixes & PREFIX_BYTE_MASKS[size]
        yield (stems ^ stems >> 32) * GOLDEN_RATIO_64 & ~TEXT_INDEX_MASK, text_indices


def _match_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) matches as parallel arrays. ``terms`` must be sorted."""
    vocabulary, entries = HashSet(terms), []
    for hashes, text_indices in _hash_terms(
        TokenizedTexts.of(texts.to_pylist(), ALPHANUMERIC)
    ):
        match_indices, term_indices = vocabulary.find(hashes)
        entries.append(
            text_indices[match_indices].view(np.int64) * len(terms) + term_indices
        )
    return np.divmod(sorted_unique(np.concatenate(entries)), max(len(terms), 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the sorted term hashes that define its features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each UTF-8 text is toxic."""
        return pa.array(
            self.machine.probabilities(*_match_terms(texts, self.terms), len(texts))
        )


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    """Combine two MinHashes of each text's word trigrams into one signature, which near-duplicates usually share."""
    words = TokenizedTexts.of(texts.to_pylist(), ALPHANUMERIC)
    hashes = words.hashes()
    signatures = np.zeros(len(texts), np.uint64)
    for text_index, (start, end) in enumerate(pairwise(words.firsts.tolist())):
        if start < end:
            trigrams = window_hashes(hashes[start:end], min(end - start, 3))
            signatures[text_index] = trigrams.min() ^ mix(trigrams).min()
    return pa.array(signatures.view(np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, COUNTING_SLICE_BYTES):
        words = TokenizedTexts.of(batch["text"].to_pylist(), ALPHANUMERIC)
        entries = sorted_unique(
            np.concatenate(
                [hashes | text_indices for hashes, text_indices in _hash_terms(words)]
            )
        )
        terms, term_indices, counts = np.unique(
            entries >> TEXT_INDEX_BITS, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            term_indices, batch["toxic"].to_numpy()[entries & TEXT_INDEX_MASK]
        ).astype(np.int64)
        yield pa.record_batch(
            {"term": terms.view(np.int64), "n": counts, "toxic": toxic_counts}
        )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top terms whose toxicity rate exceeds the base rate, using a likelihood-ratio test."""
    base_rate = (
        examples.agg((F.sum("toxic") + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    )
    partial_counts = examples.select(
        to_utf8_bytes("text").alias("text"), "toxic"
    ).mapInArrow(_count_terms, "term long, n long, toxic long")
    counts = summarize(partial_counts, ["term"], n="sum(n)", toxic="sum(toxic)").filter(
        f"n > 1 AND toxic > n * {base_rate}D"
    )
    log_likelihood_ratio = F.expr(
        f"toxic * ln(toxic / n / {base_rate}D) + zeroifnull((n - toxic) * ln((n - toxic) / n / {1 - base_rate}D))"
    )
    top_terms = (
        counts.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term")
        .toArrow()
    )
    return np.sort(top_terms["term"].to_numpy().astype(np.uint64) << TEXT_INDEX_BITS)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_factors: int = FACTORS,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` documents labelled in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored, and conflicting labels resolve to toxic. Exact and near-duplicates count once, so that a
    heavily duplicated text cannot make all its words look informative. Without labels, every text scores 0.1.
    """
    doc_labels = summarize(
        labels.filter("toxic IN (0, 1)"), ["doc_id"], toxic="max(toxic)"
    )
    sample = sample_labelled_documents(docs, doc_labels, max_examples)
    with_signatures = sample.select(
        apply_text_udf("text", _compute_minhash_signatures, pa.int64()).alias("sketch"),
        "toxic",
        "text",
    )
    examples = stage_table(
        summarize(with_signatures, ["sketch", "toxic"], text="min(text)")
    )
    terms = _select_informative_terms(examples, max_terms)

    def pack_features(texts: pa.Array) -> pa.Array:
        has_term = np.zeros((len(texts), len(terms)), bool)
        has_term[_match_terms(texts, terms)] = True
        return pa.array(map(bytes, np.packbits(has_term, axis=1)), pa.binary())

    # Any number of texts may share a labelled id, so limiting the labels does not limit the examples.
    features = examples.select(
        "sketch",
        "toxic",
        apply_text_udf("text", pack_features, pa.binary()).alias("bits"),
    )
    table = features.orderBy("sketch", "toxic").limit(max_examples).toArrow()
    packed = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        len(table), -(-len(terms) // 8)
    )
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            packed, table["toxic"].to_numpy(), len(terms), n_factors
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, a toxicity probability from 0 to 1 that depends only on the full ``text``.

    Each term counts once, regardless of frequency or position. A null or empty text scores the same as any text
    with no known terms, and duplicate rows get the same score.
    """
    return docs.withColumn("score", apply_text_udf("text", model.scores, pa.float64()))
