"""Quality rules based on text statistics and a likelihood ratio between trusted text and the raw corpus.

Only built-in Spark expressions are used. Scoring takes a single pass with no shuffle, because the model is one
integer per hash bucket and is embedded in the query plan as a literal.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import with_struct_fields

# In Spark regexes, whitespace means the ASCII space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = "[#*$%&|<>]"

# The model's tokens are runs of ASCII punctuation and runs of other non-whitespace characters.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

NUM_BUCKETS = 1 << 15

# Added to a bucket's trusted count and to the count expected from the raw corpus, so sparse buckets get small weights.
SMOOTHING = 20.0

# Weights are integers in thousandths of a nat, so their sums are exact and order-independent.
LOG_RATIO_SCALE = 1000

# Text that is equally likely under both models scores about 0 and should pass the filter.
MIN_SCORE = -0.1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _ngram_buckets(token: Column, next_token: Column) -> list[Column]:
    """Return a token's unigram and bigram hash buckets. ``next_token`` is null at the end of the text."""
    return [
        F.hash(token).bitwiseAND(NUM_BUCKETS - 1),
        F.xxhash64(token, next_token).bitwiseAND(NUM_BUCKETS - 1).cast("int"),
    ]


def fit_likelihood_ratio(trusted_docs: DataFrame, raw_docs: DataFrame) -> list[int]:
    """Return each bucket's scaled log-likelihood ratio between the trusted texts and the full raw corpus.

    Raw counts are leave-one-out, since counting an n-gram's own occurrence would make all rare n-grams look untrusted.
    If either input has no text, every weight is 0 and only the base rules reject documents.
    """
    texts = trusted_docs.selectExpr("text", "true AS trusted").unionAll(
        raw_docs.selectExpr("text", "false AS trusted")
    )
    tokens = texts.select("trusted", _tokenize("text").alias("tokens")).selectExpr(
        "*", "posexplode_outer(tokens)"
    )
    buckets = _ngram_buckets(F.col("col"), F.expr("get(tokens, pos + 1)"))
    counts = (
        tokens.select(
            "trusted",
            F.explode_outer(F.when(F.isnotnull("col"), F.array(buckets))).alias(
                "bucket"
            ),
        )
        .groupBy("bucket")
        .agg(
            F.count_if("trusted").alias("trusted"),
            F.count_if(~F.col("trusted")).alias("raw"),
        )
        .filter("bucket IS NOT NULL")
        .collect()
    )
    weights = [0] * NUM_BUCKETS
    raw_total = sum(row.raw for row in counts)
    if raw_total:
        scale = sum(row.trusted for row in counts) / raw_total
        for row in counts:
            ratio = (row.trusted + SMOOTHING) / (
                max(row.raw - 1, 0) * scale + SMOOTHING
            )
            weights[row.bucket] = round(LOG_RATIO_SCALE * math.log(ratio))
    return weights


def _score_text(text: Column, weights: Sequence[int]) -> Column:
    weight_lookup = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<int>")

    def score_tokens(tokens: Column) -> Column:
        def get_weight(token: Column, i: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(token, F.get(tokens, i + 1))
            return weight_lookup[unigram_bucket] + weight_lookup[bigram_bucket]

        return (
            _array_sum(F.transform(tokens, get_weight))
            / F.greatest(2 * F.size(tokens), F.lit(1))
            / LOG_RATIO_SCALE
        )

    return _let(_tokenize(text), score_tokens)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is packed into one integer key, with its hash in the high bits and its position in the low bits.
    Sorting the keys groups equal trigrams, and adjacent ones with the same hash are then compared word by word.
    """

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
            )
        )

    def count_with_mask(position_mask: Column) -> Column:
        def pack_trigram(word: Column, i: Column) -> Column:
            return (
                F.xxhash64(word, words[i + 1], words[i + 2])
                .bitwiseOR(position_mask)
                .bitwiseXOR(i)
            )

        def unpack_position(key: Column) -> Column:
            return F.bitwise_not(key).bitwiseAND(position_mask)

        def is_same_trigram(left: Column, right: Column) -> Column:
            left_words, right_words = (
                F.slice(words, unpack_position(key).cast("int") + 1, 3)
                for key in (left, right)
            )
            return (
                left.bitwiseXOR(right).bitwiseOR(position_mask) == position_mask
            ) & (left_words == right_words)

        def find_duplicate_starts(sorted_keys: Column) -> Column:
            def is_duplicate(key: Column, i: Column) -> Column:
                return is_same_trigram(
                    key, F.get(sorted_keys, i - 1)
                ) | is_same_trigram(key, F.get(sorted_keys, i + 1))

            return F.sort_array(
                F.transform(F.filter(sorted_keys, is_duplicate), unpack_position)
            )

        trigram_keys = F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_trigram
        )
        return _let(
            _let(F.sort_array(trigram_keys), find_duplicate_starts), count_covered_words
        )

    return _let(
        F.pow(2, F.length(F.bin(F.size(words)))).cast("long") - 1, count_with_mask
    )


def _build_quality_struct(weights: Sequence[int], min_score: float) -> Column:
    text = F.coalesce("text", F.lit(""))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*count_cols, _score_text(text, weights).alias("score"))

    def add_quality_flags(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics["score"] >= min_score)
        )

    return _let(
        _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics),
        add_quality_flags,
    )


def evaluate_quality(
    docs: DataFrame, weights: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's full ``text``, using ``fit_likelihood_ratio`` weights.

    Adds these columns, replacing any with the same names:
        n_words, word_chars: Number of words, split on ASCII whitespace, and their total length in code points.
        n_symbols: Number of characters from the set ``#*$%&|<>``.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by trigrams that occur more than once.
        score: Mean log-likelihood ratio per n-gram, in nats. Positive scores are closer to the trusted texts.
        base_failed: Whether the text has fewer than 50 words, or more than half of them are in repeated trigrams.
        kept: Whether the text passes the base rules and scores at least ``min_score`` (inclusive).

    Null text is treated as empty: all its metrics are 0 and it fails. Duplicate rows get the same result.
    """
    return with_struct_fields(docs, _build_quality_struct(weights, min_score))


def apply_quality_rules(
    docs: DataFrame, weights: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` flags as ``kept``, leaving their columns unchanged."""
    # Null-safe equality prevents Catalyst from adding a null check that would evaluate each text twice.
    return docs.filter(
        _build_quality_struct(weights, min_score)["kept"].eqNullSafe(True)
    )
