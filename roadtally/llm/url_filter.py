"""Classify URLs by listed host and path rules, falling back to association rules mined from labelled data.

FP-growth finds token sets that frequently co-occur with a verdict. Each candidate is then evaluated on all labelled
URLs and kept if it meets the support and confidence thresholds and has higher confidence than its subsets. The
top-ranked matching rule sets the verdict, and an inverted index from tokens to rules avoids scanning every rule.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.llm.batches import with_struct_fields
from roadtally.operators.reshape import summarize
from roadtally.operators.skew import salted_join
from roadtally.sources.tables import stage_table

ALLOW, BLOCK = "allow", "block"

MIN_SUPPORT = 0.002
MIN_EXAMPLES = 10
MIN_CONFIDENCE = 0.8

MAX_RULE_TOKENS = 3

# FP-growth enumerates every subset of a frequent itemset, so longer baskets are mined separately with a length limit.
SHORT_BASKET_THRESHOLD = 10

# Candidate rules are broadcast. Above this limit, mining fails rather than silently dropping candidates.
MAX_CANDIDATES = 500_000


@dataclass(frozen=True)
class ListedRule:
    """An allowlist or blocklist rule for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MinedRule:
    """A rule for URLs containing all ``tokens``. ``support`` counts the labelled matches with this verdict."""

    tokens: tuple[str, ...]
    verdict: str
    support: int = 0
    confidence: float = 0.0


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens from the host, path and query, prefixed by URL part, e.g. ``host:bets``."""

    def extract_tokens(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


@dataclass
class _RuleIndex:
    """An inverted index over broadcast rules, built lazily in each task."""

    rules: Broadcast

    @cached_property
    def _numbers_by_token(self) -> dict[str, list[int]]:
        """Map tokens to rule indices, indexing each rule under its least common token across all rules."""
        token_counts = Counter(chain.from_iterable(rule.tokens for rule in self._rules))
        index = defaultdict(list)
        for rule_index, rule in enumerate(self._rules):
            index[min(rule.tokens, key=token_counts.get)].append(rule_index)
        return index

    @cached_property
    def _rules(self) -> list[MinedRule]:
        return [MinedRule(*fields) for fields in self.rules.value]

    def _met(self, tokens: list[str]) -> list[int]:
        contains_all = set(tokens).issuperset
        candidates = chain.from_iterable(
            self._numbers_by_token.get(token, ()) for token in tokens
        )
        return [
            rule_index
            for rule_index in candidates
            if contains_all(self._rules[rule_index].tokens)
        ]

    def numbers(self, tokens: Column) -> Column:
        """Return the indices of all rules that match the tokens."""

        def match_all(token_lists: pa.Array) -> pa.Array:
            return pa.array(
                map(self._met, token_lists.to_pylist()), pa.list_(pa.int32())
            )

        return F.arrow_udf(match_all, "array<int>")(tokens)

    def first(self, tokens: Column) -> Column:
        """Return ``mined_rule`` and ``verdict`` for the first matching rule, or null and ``allow`` if none matches."""

        def describe_first_match(rule_indices: list[int]) -> tuple[str | None, str]:
            rule = (
                self._rules[min(rule_indices)] if rule_indices else MinedRule((), ALLOW)
            )
            return " ".join(rule.tokens) or None, rule.verdict

        def match_first(token_lists: pa.Array) -> pa.Array:
            matches = [
                describe_first_match(self._met(tokens))
                for tokens in token_lists.to_pylist()
            ]
            return pa.array(
                matches, pa.struct({"mined_rule": pa.string(), "verdict": pa.string()})
            )

        return F.arrow_udf(match_first, "mined_rule string, verdict string")(tokens)


def _index(df: DataFrame, rules: Iterable[MinedRule]) -> _RuleIndex:
    return _RuleIndex(
        df.sparkSession.sparkContext.broadcast(
            [(rule.tokens, rule.verdict) for rule in rules]
        )
    )


def _find_frequent_tokens(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Return the (``token``, ``verdict``) pairs that occur at least ``min_count`` times.

    ``combines`` flags the tokens to use in multi-token rules. No combination can improve on a token that always has
    the same verdict. Tokens that occur in exactly the same examples are equivalent, so only the first is flagged.
    """
    counts = summarize(
        occurrences,
        ["token"],
        allowed=F.count_if(F.col("verdict") == ALLOW),
        blocked=F.count_if(F.col("verdict") == BLOCK),
        places="bit_xor(xxhash64(example))",
    )
    frequent = stage_table(counts.filter(F.greatest("allowed", "blocked") >= min_count))
    representatives = summarize(frequent, ["places"], first="min(token)")
    by_verdict = frequent.join(representatives, "places").selectExpr(
        "token",
        "token = first AND least(allowed, blocked) > 0 AS combines",
        f"stack(2, '{ALLOW}', allowed, '{BLOCK}', blocked) AS (verdict, n)",
    )
    return by_verdict.filter(F.col("n") >= min_count).drop("n")


def _mine_short_baskets(
    baskets: DataFrame, n_baskets: int, min_count: int
) -> DataFrame:
    """Use FP-growth to find the ``tokens`` and ``verdict`` that co-occur in at least ``min_count`` baskets."""
    items = baskets.selectExpr("array_append(tokens, verdict) AS items")
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(items).freqItemsets
    )
    verdicts = F.array(F.lit(ALLOW), F.lit(BLOCK))
    return itemsets.filter(F.arrays_overlap("items", verdicts)).select(
        F.array_except("items", verdicts).alias("tokens"),
        F.array_intersect("items", verdicts)[0].alias("verdict"),
    )


def _mine_long_baskets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Use PrefixSpan to find frequent itemsets of up to ``MAX_RULE_TOKENS`` tokens for each verdict."""
    for verdict, n_baskets in (
        baskets.groupBy("verdict").count().filter(F.col("count") >= min_count).collect()
    ):
        sequences = baskets.filter(F.col("verdict") == verdict).selectExpr(
            "array(tokens) AS sequence"
        )
        miner = PrefixSpan(
            minSupport=(min_count - 0.5) / n_baskets, maxPatternLength=MAX_RULE_TOKENS
        )
        patterns = miner.findFrequentSequentialPatterns(sequences)
        yield patterns.select(
            F.flatten("sequence").alias("tokens"), F.lit(verdict).alias("verdict")
        )


def _mine_candidate_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield a superset of the rules supported by at least ``min_count`` baskets.

    Either such a rule's support in the long baskets exceeds ``long_quota``, or the short baskets supply the rest.
    """
    is_short = F.size("tokens") <= SHORT_BASKET_THRESHOLD
    n_short, n_long = baskets.agg(F.count_if(is_short), F.count_if(~is_short)).first()
    long_quota = min(n_long, min_count // 2)
    if n_short >= min_count - long_quota:
        yield _mine_short_baskets(
            baskets.filter(is_short), n_short, min_count - long_quota
        )
    if n_long > long_quota:
        yield from _mine_long_baskets(baskets.filter(~is_short), long_quota + 1)


def _generate_candidate_rules(
    examples: DataFrame, min_count: int, max_candidates: int
) -> list[MinedRule]:
    """Generate rules of up to ``MAX_RULE_TOKENS`` tokens that may have at least ``min_count`` supporting examples."""
    occurrences = examples.select(
        "example", "verdict", F.explode("tokens").alias("token")
    )
    frequent = stage_table(_find_frequent_tokens(occurrences, min_count))
    basket_items = salted_join(
        occurrences, frequent.filter("combines"), ["token", "verdict"]
    )
    baskets = stage_table(
        summarize(basket_items, ["example", "verdict"], tokens="collect_list(token)")
    )
    candidates = frequent.selectExpr("array(token) AS tokens", "verdict")
    for itemsets in _mine_candidate_itemsets(baskets, min_count):
        candidates = candidates.unionAll(
            itemsets.filter(F.size("tokens").between(2, MAX_RULE_TOKENS))
        )
    rules = (
        candidates.select(F.sort_array("tokens"), "verdict")
        .distinct()
        .take(max_candidates + 1)
    )
    if len(rules) > max_candidates:
        raise InputError(
            f"More than {max_candidates} token combinations are frequent. Raise the minimum support."
        )
    return [MinedRule(tuple(tokens), verdict) for tokens, verdict in rules]


def _prune_redundant_rules(rules: Sequence[MinedRule]) -> list[MinedRule]:
    """Keep only the rules with higher confidence than every rule on a proper subset of their tokens."""
    confidence = {rule.tokens: rule.confidence for rule in rules}

    def max_subset_confidence(rule: MinedRule) -> float:
        subsets = chain.from_iterable(
            combinations(rule.tokens, size) for size in range(1, len(rule.tokens))
        )
        return max((confidence.get(subset, 0.0) for subset in subsets), default=0.0)

    return [rule for rule in rules if rule.confidence > max_subset_confidence(rule)]


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_examples: int = MIN_EXAMPLES,
    max_candidates: int = MAX_CANDIDATES,
) -> list[MinedRule]:
    """Mine rules from all (``url``, ``blocked``) rows, ranked by confidence, support, fewest tokens, then tokens.

    A rule has up to three tokens. Its support must reach both the ``min_support`` fraction and ``min_examples`` rows,
    and its confidence must exceed that of its subset rules. All such rules are found regardless of URL length; among
    tokens that occur in exactly the same rows, only the first is used in combinations. Raises ``InputError`` if more
    than ``max_candidates`` combinations are frequent.

    Rows with a null are ignored, and duplicate rows each count. Empty input produces no rules.
    """
    if not (0 < min_support <= 1 and 0.5 < min_confidence <= 1):
        raise InputError(
            "The support must be above 0 and the confidence above 0.5, and both at most 1."
        )
    valid_rows = labelled_urls.filter("url IS NOT NULL AND blocked IS NOT NULL")
    examples = stage_table(
        valid_rows.select(
            F.monotonically_increasing_id().alias("example"),
            url_tokens(F.col("url")).alias("tokens"),
            F.when(F.col("blocked"), BLOCK).otherwise(ALLOW).alias("verdict"),
        )
    )
    total = examples.count()
    min_count = max(math.ceil(min_support * total), min_examples, 1)
    if total < min_count or not (
        candidates := _generate_candidate_rules(examples, min_count, max_candidates)
    ):
        return []
    matches = examples.select(
        "verdict",
        F.explode(_index(examples, candidates).numbers(F.col("tokens"))).alias(
            "number"
        ),
    )
    scored = []
    for row in summarize(
        matches, ["number"], n="count(*)", blocked=F.count_if(F.col("verdict") == BLOCK)
    ).collect():
        rule = candidates[row.number]
        support = row.blocked if rule.verdict == BLOCK else row.n - row.blocked
        scored.append(MinedRule(rule.tokens, rule.verdict, support, support / row.n))
    rules = _prune_redundant_rules(
        [
            rule
            for rule in scored
            if rule.support >= min_count and rule.confidence >= min_confidence
        ]
    )
    return sorted(
        rules,
        key=lambda rule: (
            -rule.confidence,
            -rule.support,
            len(rule.tokens),
            rule.tokens,
        ),
    )


def _match_listed_rule(listed_rules: Sequence[ListedRule]) -> Column:
    """Return ``rule`` and ``verdict`` for the longest listed rule matching ``host`` and ``path``, or null."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            listed_rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add a verdict for each row's ``url``, without a shuffle.

    Adds or replaces these columns:
        host, path: Both empty if the URL is null or has no ``://``.
        rule: The longest matching listed rule, as host and path, or null. Block rules take precedence on ties.
        mined_rule: The tokens of the first matching mined rule, or null.
        verdict: The listed rule's verdict, falling back to the mined rule's and then to ``allow``.

    URLs are never truncated, and duplicate rows get the same verdict.
    """
    url = F.col("url")
    match = _match_listed_rule(listed_rules)
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    classified = with_struct_fields(
        parsed, _index(pages, mined_rules).first(url_tokens(url))
    )
    return classified.withColumns(
        {"rule": match["rule"], "verdict": F.coalesce(match["verdict"], "verdict")}
    )
