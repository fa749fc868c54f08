"""Tests for quality filtering rules and importance resampling."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadtally.llm.importance_resampling import (
    importance_resample,
    add_importance_weights,
)
from roadtally.llm.quality_rules import (
    NUM_BUCKETS,
    apply_quality_rules,
    fit_likelihood_ratio,
    evaluate_quality,
)
from roadtally.llm.queries import quality_verdicts, resampled_quality
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    junk,
    generate_prose,
    read_stored_rows,
)

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def mixed(spark):
    """Return 200 clean documents of varying length followed by 40 junk documents."""
    clean_texts = [generate_prose(seed, 60 + seed**2 // 20) for seed in range(200)]
    return documents(
        spark, [*clean_texts, *(junk(seed, 60 + seed) for seed in range(40))]
    )


@pytest.fixture(scope="module")
def trusted(spark):
    """Return clean reference documents that are disjoint from the ``mixed`` fixture."""
    return documents(spark, [generate_prose(seed, 800) for seed in range(1000, 1200)])


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \n\r\n\r\nb <#> $\n\xa0\n\xa0",
        *(" ".join(unique_words[:size]) for size in (2, 3, 49, 50, 64)),
        *(" ".join(unique_words[:size] + unique_words[:25]) for size in (74, 75)),
        *("".join(rng.choices("abc  \n", k=rng.randint(0, 400))) for _ in range(100)),
        generate_prose(0, 150_000),
    ]
    rows = sort_by_id(
        evaluate_quality(documents(spark, texts).repartition(2), [0] * NUM_BUCKETS)
    )
    assert [tuple(row[name] for name in MEASURES) for row in rows] == list(
        map(plain_measures, texts)
    )
    assert all(row.kept != row.base_failed and row.score == 0 for row in rows)


def test_likelihood_ratio_rejects_junk_that_passes_base_rules(mixed, trusted):
    weights = fit_likelihood_ratio(trusted, mixed)
    rows = sort_by_id(evaluate_quality(mixed, weights))
    assert not any(row.base_failed for row in rows)
    assert [row.doc_id for row in rows if row.kept] == list(range(200))
    assert collect_sorted_tuples(
        apply_quality_rules(mixed, weights).select("doc_id")
    ) == [(doc_id,) for doc_id in range(200)]


def test_score_is_mean_weight_and_threshold_is_inclusive(spark):
    docs = documents(spark, [generate_prose(0, 60), generate_prose(1, 600)])
    assert (
        collect_sorted_tuples(
            evaluate_quality(docs, [-100] * NUM_BUCKETS).select("score", "kept")
        )
        == [(-0.1, True)] * 2
    )
    assert apply_quality_rules(docs, [-101] * NUM_BUCKETS).collect() == []


def test_rules_handle_empty_input_duplicates_and_column_collisions(spark):
    docs = documents(
        spark, [generate_prose(0, 60)] * 2 + [None], [None, None, 1]
    ).withColumn("kept", F.lit("mine"))
    assert (
        set(fit_likelihood_ratio(docs.limit(0), docs))
        == set(fit_likelihood_ratio(docs, docs.limit(0)))
        == {0}
    )
    assert (
        collect_sorted_tuples(apply_quality_rules(docs, [0] * NUM_BUCKETS))
        == [(None, generate_prose(0, 60), "mine")] * 2
    )
    assert collect_sorted_tuples(
        evaluate_quality(docs, [0] * NUM_BUCKETS).select("kept")
    ) == [(False,), (True,), (True,)]
    assert evaluate_quality(docs.limit(0), [0] * NUM_BUCKETS).collect() == []


def test_rules_query_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    quality_verdicts(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_resampling_drops_only_junk_documents(mixed, trusted):
    resampled_df = importance_resample(mixed.withColumn("kept", F.lit("mine")), trusted)
    assert collect_sorted_tuples(resampled_df.select("doc_id", "kept")) == [
        (doc_id, "mine") for doc_id in range(200)
    ]


def test_resampling_selects_top_k_keys_with_gumbel_noise(large):
    docs = documents(large, [generate_prose(seed, 20) for seed in range(3000)])
    rows = add_importance_weights(
        docs, documents(large, [generate_prose(-1, 5000)]), size=700
    ).collect()
    assert [row.kept for row in sorted(rows, key=lambda row: -row.gumbel_key)] == [
        True
    ] * 700 + [False] * 2300
    cdf_values = sorted(
        math.exp(-math.exp(row.log_weight - row.gumbel_key)) for row in rows
    )
    assert (
        max(abs(value - rank / len(rows)) for rank, value in enumerate(cdf_values))
        < 0.04
    )


def test_resampling_handles_edge_cases_empty_target_and_empty_input(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "same", "same"],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    rows = sort_by_id(add_importance_weights(docs, docs.limit(0)))
    assert [(row.log_weight, row.kept) for row in rows] == [(0, True)] * len(rows)
    assert importance_resample(docs.where("doc_id IS NULL"), docs, size=1).count() == 2
    assert importance_resample(docs.limit(0), docs).collect() == []


@pytest.mark.parametrize(
    ("query", "junk_kept"), [(quality_verdicts, 0.15), (resampled_quality, 0.3)]
)
def test_queries_keep_high_quality_and_drop_most_low_quality_documents(
    spark, sample_dir, query, junk_kept
):
    kept_by_id = {row.doc_id: row.kept for row in query(spark, sample_dir).collect()}
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    kept_by_label = {0: [], 1: []}
    for label in read_stored_rows(sample_dir, "labels"):
        if len(text_by_id[label["doc_id"]].split()) >= 50:
            kept_by_label[label["quality"]].append(kept_by_id[label["doc_id"]])
    assert kept_by_id.keys() == text_by_id.keys()
    assert sum(kept_by_label[1]) > 0.97 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < junk_kept * len(kept_by_label[0])
