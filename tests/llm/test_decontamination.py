"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadtally.llm import decontamination
from roadtally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from roadtally.llm.queries import benchmark_contamination
from tests.compare import assert_same_rows, make_dataframe, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_prose,
    run_reference_sql,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    long_item = generate_prose(1, 30)
    rng = random.Random(0)
    item_texts = [
        long_item,
        long_item,
        generate_prose(2, 10),
        "Été, 12",
        "x y x",
        "y",
        None,
        "?!",
        generate_prose(3, 40),
    ]
    items = [*zip([10, 9, 2, 3, None, 5, 6, 7, 8], item_texts), (10, long_item)]
    texts = [
        *EDGE_CASE_TEXTS,
        long_item.replace(" ", " -\n").replace("a", "A"),
        " ".join(generate_prose(2, 10).split()[:9]),
        generate_prose(2, 10).split()[9],
        "ÉTÉ 12 or Été 12",
        f"{generate_prose(4, 30_000)} {generate_prose(3, 40)} {long_item}",
        *(" ".join(rng.choices("xyz", k=12)) for _ in range(20)),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    actual = sort_by_id(
        find_contamination(documents(spark, texts), benchmark, shard_bytes=shard_bytes)
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == [
        brute_force_contamination(text, items) for text in texts
    ]


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, width: hashes[width - 1 :] * 0
    )
    hits = decontamination.BenchmarkWindows(["1", "2"], [b"a b", b"c d"], 10).scan(
        pa.array([b"a c d", b"e f"])
    )
    assert hits.field("item_ids").to_pylist() == [["2"], []]


def test_removes_contaminated_spans_or_documents_and_preserves_other_columns(spark):
    benchmark = make_dataframe(spark, item_id=[1], text=["one two"])
    docs = documents(
        spark, ["Été: ONE, two! and one two", "clean", "clean", None], [1, 2, 2, None]
    )
    docs = docs.withColumns({"spans": F.lit("mine"), "_hits": F.lit(0)})
    clean_rows = [
        (None, None, "mine", 0),
        (2, "clean", "mine", 0),
        (2, "clean", "mine", 0),
    ]
    assert collect_sorted_tuples(drop_contaminated(docs, benchmark)) == clean_rows
    assert collect_sorted_tuples(remove_contaminated_spans(docs, benchmark)) == [
        clean_rows[0],
        (1, "Été: ! and ", "mine", 0),
        *clean_rows[1:],
    ]
    assert list(
        map(tuple, sort_by_id(find_contamination(docs, benchmark))[0].spans)
    ) == [(1, 3, 7, 15), (4, 6, 21, 28)]


def test_empty_tables(spark):
    benchmark = make_dataframe(spark, item_id=[1], text=["a"])
    docs = documents(spark, ["a"])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert collect_sorted_tuples(drop_contaminated(docs, benchmark.limit(0))) == [
        (0, "a")
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("benchmark_contamination", sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
