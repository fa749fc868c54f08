"""Select documents similar to a target corpus using importance resampling.

Fits hashed bag-of-n-grams models to the target and raw corpora. A document's importance weight is its likelihood
ratio under the two models. Gumbel top-k sampling (add Gumbel noise to the log weights and take the k largest) then
selects k documents without replacement, in proportion to their weights (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import (
    apply_text_udf,
    slice_batches,
    to_utf8_bytes,
    with_struct_fields,
)
from roadtally.llm.words import ALPHANUMERIC, PUNCTUATION, TokenizedTexts, window_hashes
from roadtally.operators.ordering import OrderedGroups
from roadtally.sources.tables import stage_table

BUCKET_BITS = 16

# Additive smoothing for each bucket's target count and raw-model expected count. Limits the effect of sparse buckets.
SMOOTHING = 20.0

# Log ratios are rounded to millionths of a nat so that a document gets exactly the same key in every pass.
LOG_RATIO_SCALE = 1_000_000

# Longer documents are weighted as an average passage of this many n-grams, so length does not dominate the weight.
PASSAGE_NGRAMS = 512

# A document is considered similar to the target if its mean log ratio is at least -TOLERANCE nats.
TOLERANCE = 0.1

WEIGHT_TYPE = pa.struct({"log_ratio": pa.float64(), "log_weight": pa.float64()})


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return (buckets, text indices) arrays for each feature type: unigrams, bigrams and punctuation runs."""
    raw_texts = texts.to_pylist()
    words = TokenizedTexts.of(raw_texts, ALPHANUMERIC)
    punct = TokenizedTexts.of(raw_texts, PUNCTUATION)
    hashes, text_ids = words.hashes(), words.owners()
    same_text = text_ids[:-1] == text_ids[1:]
    features = (
        (hashes, text_ids),
        (window_hashes(hashes, 2)[same_text], text_ids[1:][same_text]),
        (punct.hashes(), punct.owners()),
    )
    return (
        ((hashes >> 64 - BUCKET_BITS).view(np.int64), text_ids)
        for hashes, text_ids in features
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in slice_batches(batches):
        for buckets, _ in _hash_ngrams(batch["text"]):
            counts += np.bincount(buckets, minlength=len(counts))
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})


def count_ngram_buckets(docs: DataFrame) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""
    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        _count_ngrams, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << BUCKET_BITS
    )


def fit_log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return the target-to-raw log probability ratio per bucket, or all zeros if either corpus has no text.

    Raw counts are leave-one-out: including an n-gram's own occurrence would penalize all rare n-grams.
    """
    target_counts = count_ngram_buckets(target)
    raw_counts = count_ngram_buckets(raw)
    expected = (
        np.maximum(raw_counts - 1, 0) * (target_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else target_counts
    )
    return np.rint(
        LOG_RATIO_SCALE * np.log((target_counts + SMOOTHING) / (expected + SMOOTHING))
    )


def _weights_with_gumbel_key(log_ratios: np.ndarray, seed: int) -> Column:
    """Return a struct of the ``WEIGHT_TYPE`` fields and ``gumbel_key``, deterministic across tasks and passes."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        totals, counts = np.zeros((2, len(texts)))
        for buckets, text_ids in _hash_ngrams(texts):
            totals += np.bincount(text_ids, log_ratios[buckets], len(texts))
            counts += np.bincount(text_ids, minlength=len(texts))
        mean = totals / np.maximum(counts, 1) / LOG_RATIO_SCALE
        return pa.StructArray.from_arrays(
            [mean, mean * np.minimum(counts, PASSAGE_NGRAMS)], fields=list(WEIGHT_TYPE)
        )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weight = apply_text_udf("text", compute_weights, WEIGHT_TYPE)
    return weight.withField("gumbel_key", weight["log_weight"] - F.log(-F.log(uniform)))


def _find_top_k_threshold(keys: DataFrame, size: int) -> float:
    """Return the ``size``-th largest key, using a distributed sort of only the key column."""
    ranked = OrderedGroups.of(
        keys.select("gumbel_key"), [], [F.desc("gumbel_key")]
    ).with_position("position")
    threshold = (
        ranked.result()
        .filter(F.col("position") <= size)
        .agg(F.min("gumbel_key"))
        .first()[0]
    )
    return math.inf if threshold is None else threshold


def _build_selection_column(
    docs: DataFrame, target: DataFrame, size: int | None, seed: int
) -> Column:
    weights = _weights_with_gumbel_key(fit_log_ratios(target, docs), seed)
    keys = stage_table(
        with_struct_fields(docs, weights).select("log_ratio", "gumbel_key")
    )
    if size is None:
        size = keys.filter(F.col("log_ratio") >= -TOLERANCE).count()
    return weights.withField(
        "kept", weights["gumbel_key"] >= _find_top_k_threshold(keys, size)
    )


def add_importance_weights(
    docs: DataFrame, target: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Add importance weights relative to ``target`` and a selection flag to each row (``doc_id``, ``text``).

    Samples ``size`` rows. The default is the number of rows with ``log_ratio >= -TOLERANCE``, so a clean corpus is
    kept in full and a noisy one shrinks by its fraction of low-quality documents.

    Added columns (existing columns with the same names are replaced):
        log_ratio: Mean log ratio per n-gram over the whole text, in nats. 0 for null or empty text.
        log_weight: ``log_ratio`` times the n-gram count, with the count capped at ``PASSAGE_NGRAMS``.
        gumbel_key: ``log_weight`` plus Gumbel noise that depends only on the seed, the nullable id and the text.
        kept: Whether the key is among the ``size`` largest. Duplicate rows tie, and all ties at the cutoff are kept.

    If the target has no text, all weights are equal and every row is kept by default.
    """
    return with_struct_fields(docs, _build_selection_column(docs, target, size, seed))


def importance_resample(
    docs: DataFrame, target: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows selected by ``add_importance_weights``, unchanged and without shuffling the text."""
    return docs.filter(_build_selection_column(docs, target, size, seed)["kept"])
