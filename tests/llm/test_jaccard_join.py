"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.llm.jaccard_join import (
    find_optimal_boundary,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from roadtally.llm.queries import near_copy_components
from roadtally.llm.shingle_sets import count_pairwise_overlaps
from tests.compare import assert_same_rows, make_dataframe, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_reference_sql,
)


def reference_shingle_sets(texts, width):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + bool(words))
        }
        for words in tokenized
    ]


def reference_similar_pairs(shingle_sets, percent):
    similarities = {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= percent * (
            union_size := len(left_set) + len(right_set) - overlap
        ):
            similarities[left_id, right_id] = overlap / union_size
    return similarities


def brute_force_clusters(texts, width, percent):
    shingle_sets, component_ids = reference_shingle_sets(texts, width), list(
        range(len(texts))
    )
    for left_id, right_id in reference_similar_pairs(shingle_sets, percent):
        min_label, max_label = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(
            0, 1
        ) or words[i : i + 1]
    return " ".join(words)


def make_edge_case_texts():
    """Generate edge cases for near-duplicate detection.

    Covers pairs of varying length above and below the threshold, transitive chains, large clusters,
    shared passages and tiny vocabularies.
    """
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "A",
        "a  B",
        "a b",
        generate_prose(0, 20_000),
        generate_prose(0, 19_000),
    ]
    for size in range(4, 120, 2):
        base = generate_prose(size, size)
        texts += [
            base,
            apply_random_edits(base, 1, rng),
            f"{base} {generate_prose(-size, rng.randint(1, size // 4))}",
        ]
    texts += [
        " ".join(generate_prose(200, 400).split()[start : start + 100])
        for start in range(0, 300, 7)
    ]
    texts += [
        apply_random_edits(generate_prose(201, 100), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    texts += [
        f"{generate_prose(202, 60)} {generate_prose(seed, rng.randint(1, 14))}"
        for seed in range(300, 360)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(100)]
    rng.shuffle(texts)
    return texts


def test_pairwise_overlaps_are_exact_for_small_and_large_sets():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(0, rng.integers(1, 20_000), 4000)).astype(np.uint64)
        for _ in range(40)
    ]
    overlaps = count_pairwise_overlaps(sets)
    for i, j in combinations(range(40), 2):
        assert overlaps[i, j] == overlaps[j, i] == len(np.intersect1d(sets[i], sets[j]))


@pytest.mark.parametrize(
    ("session", "width", "percent", "boundary", "block_seats"),
    [
        ("large", 4, 85, None, 768),
        ("spark", 4, 85, 0, 6),
        ("spark", 5, 80, 45, 12),
        ("spark", 2, 60, 200, 768),
    ],
)
def test_components_match_brute_force_regardless_of_partitioning(
    request, session, width, percent, boundary, block_seats
):
    texts = make_edge_case_texts()
    docs = documents(request.getfixturevalue(session), texts)
    assert collect_sorted_tuples(
        jaccard_components(docs, width, percent, boundary, block_seats)
    ) == brute_force_clusters(texts, width, percent)


def test_join_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_edge_case_texts()
    sets = reference_shingle_sets(texts, 5)
    links = reference_similar_pairs(sets, 80)
    class_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    joined = jaccard_join(documents(spark, texts), boundary=45, block_seats=36)
    expected_links = [
        (a, b, similarity)
        for (a, b), similarity in links.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert collect_sorted_tuples(joined.links) == expected_links
    link_counts = Counter(chain.from_iterable(links))
    assert collect_sorted_tuples(joined.link_counts()) == [
        (i, len(sets[i]), class_ids[i], link_counts[i]) for i in range(len(texts))
    ]


def test_excerpts_in_another_partition_do_not_split_near_duplicate_clusters(spark):
    bases = [generate_prose(seed, 950) for seed in range(1, 21)]
    near_duplicates = [
        f"{base} {generate_prose(seed - 100 * variant, 50)}"
        for seed, base in enumerate(bases)
        for variant in (1, 2)
    ]
    excerpts = [
        " ".join(base.split()[start : start + 30])
        for base in bases
        for start in (200, 400)
    ]
    rdd = spark.sparkContext.parallelize(list(enumerate(near_duplicates + excerpts)), 2)
    docs = spark.createDataFrame(rdd, "doc_id long, text string")
    assert collect_sorted_tuples(
        jaccard_components(docs, 4, 85)
    ) == brute_force_clusters(near_duplicates + excerpts, 4, 85)


def test_match_is_found_when_different_texts_share_id_and_size(spark):
    def make_words(prefix, count, num_digits):
        return [f"{prefix}{i:0{num_digits}}" for i in range(count)]

    # Longer words sort first in a prefix, so the shared word is late in the near-duplicates
    # and early in the unrelated text.
    shared_word = make_words("d", 1, 7)
    common_words = make_words("c", 90, 8) + shared_word + make_words("e", 859, 6)
    texts = [
        make_words("a", 50, 9) + common_words,
        shared_word + make_words("f", 999, 6),
        make_words("b", 51, 9) + common_words,
    ]
    original_df, unrelated_df, near_duplicate_df = (
        documents(spark, [" ".join(text)], [doc_id])
        for text, doc_id in zip(texts, [1, 1, 2])
    )
    components_df = jaccard_components(
        original_df.unionAll(unrelated_df).unionAll(near_duplicate_df), 1, 85
    )
    assert collect_sorted_tuples(components_df) == [
        (1, 1000, 1),
        (1, 1000, 1),
        (2, 1001, 1),
    ]


def test_join_handles_exact_threshold_edge_case_ids_column_collisions_and_empty_input(
    spark,
):
    texts = ["a b c d e", "a b c d", "a b c d", "A b c d", "a b c d e", None, None]
    docs = documents(spark, texts, [1, 2, 2, 3, None, 4, 5]).withColumns(
        {"a": F.lit(1), "class_id": F.lit(1)}
    )
    joined = jaccard_join(docs, shingle_words=1)
    assert collect_sorted_tuples(joined.links) == [(1, 2, 0.8)]
    assert collect_sorted_tuples(joined.link_counts()) == [
        (None, 5, None, 0),
        (1, 5, 1, 3),
        (2, 4, 2, 3),
        (2, 4, 2, 3),
        (3, 4, 2, 3),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
    ]
    assert jaccard_join(docs.limit(0)).link_counts().collect() == []


def test_components_use_inclusive_threshold_and_handle_edge_case_ids(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(words),
        " ".join(words[:17]),
        " ".join(words[4:]),
        " ".join(words),
        "p q",
        "p q",
        "r",
        "r",
        "",
    ]
    docs = documents(spark, texts, [5, 2**62, 7, None, 8, 8, 8, -9, 10]).withColumns(
        {"id": F.lit(1), "size": F.lit(1)}
    )
    assert collect_sorted_tuples(jaccard_components(docs, 1, 85)) == [
        (None, 20, None),
        (-9, 1, -9),
        (5, 20, 5),
        (7, 16, 7),
        (8, 1, -9),
        (8, 2, -9),
        (8, 2, -9),
        (10, 0, 10),
        (2**62, 17, 5),
    ]


def test_optimal_boundary_maximizes_cumulative_savings(spark):
    assert (
        find_optimal_boundary(
            make_dataframe(spark, size=[3, 9, 12, 40], saving=[5, -2, 4, -90])
        )
        == 12
    )
    assert find_optimal_boundary(make_dataframe(spark, size=[30], saving=[-1])) == 0


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_prose(1, 200)
    docs = documents(
        spark,
        [f"{text} more", text, text, generate_prose(2, 200), None, None, text],
        [3, 1, 1, 4, 5, 6, None],
    )
    deduplicated_df = drop_near_duplicates(
        docs.withColumns({"component_id": F.lit("mine"), "n": F.lit(0)})
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id", "n"]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "component_id")) == [
        (doc_id, "mine") for doc_id in (None, 1, 4, 5, 6)
    ]


def test_accepts_empty_input_and_rejects_low_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(InputError, match="above 50"):
        jaccard_components(documents(spark, []), percent=50)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("near_copy_components", sample_dir)
    assert len(expected["component_id"].unique()) < expected.num_rows
    assert_same_rows(near_copy_components(spark, sample_dir), expected)
