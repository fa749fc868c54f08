"""Tests for the text tokenization, hashing and batching helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtally.llm.batches import slice_bounds, with_struct_fields
from roadtally.llm.corpus import sample_trusted_documents
from roadtally.llm.words import NON_BLANK, HashSet, TokenizedTexts
from tests.compare import make_dataframe, collect_sorted_tuples
from tests.llm.texts import documents


@settings(deadline=None)
@given(st.lists(st.text("aAb é\n\x00", max_size=80).map(str.encode), max_size=6))
def test_tokenization_matches_regex_and_hashes_map_one_to_one_to_words(texts):
    tokenized = TokenizedTexts.of(texts, NON_BLANK)
    expected = [re.findall(rb"\S+", text.lower()) for text in texts]
    assert [
        tokenized.between(*tokenized.firsts[n : n + 2]) for n in range(len(texts))
    ] == expected
    words = [word for text in expected for word in text]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_hash_of_long_word_depends_on_every_byte():
    variants = [
        b"a" * position + b"b" + b"a" * (59 - position) for position in range(60)
    ]
    assert len(set(TokenizedTexts.of(variants, NON_BLANK).hashes())) == 60


def test_hash_set_finds_only_exact_matches():
    positions, slots = HashSet(np.array([5, 9, 2**64 - 2], np.uint64)).find(
        np.array([9, 6, 2**64 - 1, 5], np.uint64)
    )
    assert (positions.tolist(), slots.tolist()) == ([0, 3], [1, 0])


def test_slice_bounds_cover_all_rows_without_splitting_texts():
    assert slice_bounds(pa.array([b"aaa", b"bb", b"c" * 20, b"", b"d"]), 4) == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
    assert slice_bounds(pa.array([], pa.binary())) == []


def test_with_struct_fields_replaces_same_named_columns_and_preserves_others(spark):
    df = make_dataframe(spark, N=[1], _n=["kept"], **{"a.b": [3]})
    result_df = with_struct_fields(df, F.struct((F.col("N") + 1).alias("n")))
    assert (result_df.columns, collect_sorted_tuples(result_df)) == (
        ["_n", "a.b", "n"],
        [("kept", 3, 2)],
    )


def test_trusted_sample_respects_limit_and_excludes_low_quality_documents(spark):
    docs_df = documents(spark, [str(number) for number in range(50)])
    labels_df = make_dataframe(
        spark,
        doc_id=[1, 1, 2, 2, 3, 4, None, *range(10, 50)],
        quality=[1, 1, 1, 0, None, 0] + [1] * 41,
    )
    assert sorted(
        int(row.text) for row in sample_trusted_documents(docs_df, labels_df).collect()
    ) == [1, *range(10, 50)]
    assert sample_trusted_documents(docs_df, labels_df.dropna(), 7).count() == 7
