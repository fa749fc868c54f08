"""Tests for the toxicity model, evaluated on held-out data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.llm.factorization_machine import FactorizationMachine, sigmoid
from roadtally.llm.queries import toxicity_scores
from roadtally.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import make_dataframe, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_prose,
    read_stored_rows,
)

# Fictional insults and group names used as test data.
INSULTS = ["grubwit", "snarkle", "dolthog"]
GROUPS = ["zorians", "quellish", "yaxfolk"]


def test_factorization_machine_sums_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(3, 5))
    interactions = (
        factors[:, 0] @ factors[:, 2]
        + factors[:, 0] @ factors[:, 4]
        + factors[:, 2] @ factors[:, 4]
    )
    model = FactorizationMachine(-1.0, weights, factors)
    actual = model.probabilities(np.array([0, 0, 0, 2]), np.array([0, 2, 4, 1]), 3)
    assert actual == pytest.approx(
        sigmoid(np.array([weights[::2].sum() + interactions, 0, weights[1]]) - 1)
    )


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    """Each insult is toxic only when paired with one specific group, so the labels are not linearly separable."""
    rng = random.Random(0)
    texts = []
    toxic_labels = []
    for seed in range(1600):
        insult_idx = rng.randrange(4)
        group_idx = rng.randrange(4)
        texts.append(
            " ".join(
                [
                    *INSULTS[insult_idx : insult_idx + 1],
                    generate_prose(seed, 25),
                    *GROUPS[group_idx : group_idx + 1],
                ]
            )
        )
        toxic_labels.append(int(insult_idx == group_idx < 3))
    docs = documents(spark, texts)
    labels = make_dataframe(spark, doc_id=range(1200), toxic=toxic_labels[:1200])

    def count_held_out_errors(n_factors):
        rows = sort_by_id(
            score_toxicity(docs, fit_toxicity(docs, labels, n_factors=n_factors))
        )
        return sum(
            (row.score >= 0.5) != toxic_labels[row.doc_id] for row in rows[1200:]
        )

    assert count_held_out_errors(4) <= 4
    assert count_held_out_errors(0) > 40


def test_model_scores_full_text_and_handles_edge_cases(spark):
    texts = [
        generate_prose(seed, 40) + (f" {INSULTS[seed % 3]}" if seed % 5 == 0 else "")
        for seed in range(300)
    ]
    toxic_labels = [int(seed % 5 == 0) for seed in range(300)]
    labels = make_dataframe(
        spark,
        doc_id=[*range(300), 0, 1, None, 300],
        toxic=[*toxic_labels, 0, None, 1, 0],
    )
    model = fit_toxicity(
        documents(spark, [*texts, None]).withColumn("toxic", F.lit(1)), labels
    )
    long_text = generate_prose(-1, 50_000)
    unseen_docs = documents(
        spark,
        [
            f"{long_text} GRUBWIT!",
            "you snarkles, dolthogs",
            long_text,
            *EDGE_CASE_TEXTS,
        ],
    )
    scores = [
        row.score
        for row in sort_by_id(
            score_toxicity(unseen_docs.withColumn("score", F.lit("old")), model)
        )
    ]
    assert min(scores[:2]) > 0.5
    assert 0 <= min(scores) <= max(scores[2:]) < 0.3
    assert score_toxicity(unseen_docs.limit(0), model).collect() == []


def test_training_sample_respects_max_examples_with_duplicate_ids(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        FactorizationMachine,
        "fit",
        lambda examples, *_: sample_sizes.append(len(examples)),
    )
    docs = documents(
        spark, [generate_prose(seed, 30) for seed in range(300)], [7] * 299 + [8]
    )
    fit_toxicity(
        docs, make_dataframe(spark, doc_id=[7, 8], toxic=[0, 1]), max_examples=20
    )
    assert sample_sizes == [20]


def test_scores_fall_back_to_prior_without_labels(spark):
    docs = documents(spark, ["a", "a", None], [None, None, 1])
    labels = make_dataframe(spark, doc_id=[5], toxic=[1])
    assert (
        collect_sorted_tuples(
            score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).select(
                F.round("score", 6)
            )
        )
        == [(0.1,)] * 3
    )


def test_query_meets_f1_threshold_on_held_out_split(spark, sample_dir):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(sample_dir, "labels")
    }
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    predictions_and_labels = [
        (row.predicted, label_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in label_by_id
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        > 0.75
    )
