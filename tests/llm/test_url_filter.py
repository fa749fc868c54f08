"""Tests for URL filtering with allowlist/blocklist rules and mined association rules. All URLs are fictional."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.llm.queries import LISTED_URL_RULES, url_verdicts
from roadtally.llm.url_filter import (
    ListedRule,
    MinedRule,
    classify_urls,
    mine_url_rules,
)
from tests.compare import make_dataframe, collect_sorted_tuples
from tests.llm.texts import sort_by_id, read_stored_rows

LISTED_CASES = {
    "http://A.Example.NET/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?q=/x": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "https://É.example.com/de/a\nb#c": (
        "É.example.com",
        "/de/a\nb",
        "example.com/de/",
        "block",
    ),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    "https://bets.org/fr/?to=http://a.net/": ("bets.org", "/fr/", "org/fr/", "allow"),
    "https://bets.org/de/": ("bets.org", "/de/", None, "block"),
    "a.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls(count, seed):
    """Yield ``(url, blocked, tokens)`` tuples.

    A URL is blocked if its host contains ``casino``, or if its host contains ``free`` and its path contains ``pills``.
    """
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["casino", "free", "news", "shop", "blog"])
        path = rng.choice(["pills", "maps", "cars"])
        blocked = host == "casino" or (host, path) == ("free", "pills")
        yield f"https://{host}{i}.test/{path}", blocked, (
            f"host:{host}",
            "host:test",
            f"path:{path}",
        )


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark):
    pages = make_dataframe(
        spark, page_id=range(len(LISTED_CASES)), url=list(LISTED_CASES)
    )
    pages = pages.withColumns({name: F.lit(0) for name in ("host", "rule", "verdict")})
    rows = sort_by_id(
        classify_urls(pages, LISTED_URL_RULES, [MinedRule(("host:bets",), "block")]),
        "page_id",
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        LISTED_CASES.values()
    )


def test_block_rule_wins_ties_and_long_urls_are_not_truncated(spark):
    listed_rules = [
        ListedRule("allow", "a.test", "/"),
        ListedRule("block", "test", "/en"),
    ]
    pages = make_dataframe(
        spark, url=["http://a.test/en"] * 2 + [f"http://b.test/{'x/' * 50_000}pills"]
    )
    classified_df = classify_urls(
        pages, listed_rules, [MinedRule(("host:b", "path:pills"), "block")]
    )
    assert collect_sorted_tuples(
        classified_df.select("rule", "mined_rule", "verdict")
    ) == [
        (None, "host:b path:pills", "block"),
        ("test/en", None, "block"),
        ("test/en", None, "block"),
    ]


def test_mined_rules_have_exact_support_and_confidence_and_classify_unseen_urls(spark):
    urls, blocked, baskets = zip(*make_labelled_urls(900, seed=0))
    rules = mine_url_rules(
        make_dataframe(
            spark, url=[*urls, None, "http://x"], blocked=[*blocked, True, None]
        )
    )
    itemsets_per_url = [
        {itemset for size in (1, 2, 3) for itemset in combinations(basket, size)}
        for basket in baskets
    ]
    for rule in rules:
        counts = Counter(
            "block" if is_blocked else "allow"
            for itemsets, is_blocked in zip(itemsets_per_url, blocked)
            if rule.tokens in itemsets
        )
        assert (rule.support, rule.confidence) == (
            counts[rule.verdict],
            counts[rule.verdict] / counts.total(),
        )
        assert rule.support >= 10 and rule.confidence >= 0.8
    assert {rule.tokens for rule in rules if rule.verdict == "block"} == {
        ("host:casino",),
        ("host:free", "path:pills"),
    }

    urls, blocked, _ = zip(*make_labelled_urls(200, seed=1))
    rows = classify_urls(
        make_dataframe(spark, url=urls, blocked=blocked), [], rules
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in rows)


def mine_reference_rules(baskets, blocked, least):
    """Mine all rules of up to three tokens by brute force.

    A rule needs support >= ``least``, confidence >= 80%, and higher confidence than every proper subset of its tokens.
    """
    counts = Counter()
    for basket, is_blocked in zip(baskets, blocked):
        counts.update(
            (itemset, is_blocked)
            for size in (1, 2, 3)
            for itemset in combinations(sorted(basket), size)
        )
    confidences = {
        (itemset, is_blocked): n / (n + counts[itemset, not is_blocked])
        for (itemset, is_blocked), n in counts.items()
        if n >= least
    }
    strong_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if confidence >= 0.8
    }
    return {
        (itemset, "block" if is_blocked else "allow", counts[itemset, is_blocked])
        for (itemset, is_blocked), confidence in strong_rules.items()
        if all(
            confidence > strong_rules.get((subset, is_blocked), 0)
            for n in range(1, len(itemset))
            for subset in combinations(itemset, n)
        )
    }


@pytest.mark.parametrize("n_long", [4, 150, 300])
def test_mined_rules_match_brute_force_with_long_urls(spark, n_long):
    rng = random.Random(n_long)
    words = [a + b for a in "abcde" for b in "abcde"]
    paths = [rng.sample(words, 14 if i < n_long else 7) for i in range(300)]
    blocked = [("aa" in path) == ("bb" in path) for path in paths]
    labelled_df = make_dataframe(
        spark, url=["x:///" + "/".join(path) for path in paths], blocked=blocked
    )
    expected = mine_reference_rules(
        [[f"path:{word}" for word in path] for path in paths], blocked, least=10
    )
    assert ("path:aa", "path:bb") in {tokens for tokens, _, _ in expected}
    assert {
        (rule.tokens, rule.verdict, rule.support)
        for rule in mine_url_rules(labelled_df)
    } == expected


def test_exceeding_max_candidates_raises_instead_of_truncating(spark):
    urls, blocked, _ = zip(*make_labelled_urls(300, seed=0))
    with pytest.raises(InputError, match="minimum support"):
        mine_url_rules(
            make_dataframe(spark, url=urls, blocked=blocked), max_candidates=3
        )


def test_duplicated_long_url_does_not_cause_candidate_explosion(spark):
    long_url = "http://spam.test/" + "/".join(
        a + b for a in "abcdefgh" for b in "abcdefgh"
    )
    labelled_df = make_dataframe(
        spark,
        url=[long_url] * 100 + ["http://fine.test/"] * 200,
        blocked=[True] * 100 + [False] * 200,
    )
    classified_df = classify_urls(
        labelled_df.distinct(), [], mine_url_rules(labelled_df)
    )
    assert collect_sorted_tuples(classified_df.select("blocked", "verdict")) == [
        (False, "allow"),
        (True, "block"),
    ]
    conflicting_labels_df = labelled_df.unionAll(
        make_dataframe(spark, url=[long_url] * 5, blocked=[False] * 5)
    )
    assert len(mine_url_rules(conflicting_labels_df, max_candidates=100)) == 66


def test_mining_returns_no_rules_without_labels_or_tokens(spark):
    labelled_df = make_dataframe(spark, url=[""] * 30, blocked=[True] * 30)
    assert mine_url_rules(labelled_df) == mine_url_rules(labelled_df.limit(0)) == []
    assert classify_urls(labelled_df.limit(0), [], []).collect() == []


def test_query_classifies_every_page(spark, sample_dir):
    rows = sort_by_id(url_verdicts(spark, sample_dir), "page_id")
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in LISTED_URL_RULES}
    assert [row.page_id for row in rows] == sorted(
        page["page_id"] for page in read_stored_rows(sample_dir, "pages")
    )
    assert {(row.rule, row.verdict) for row in rows if row.rule} == set(
        verdict_by_rule.items()
    )
