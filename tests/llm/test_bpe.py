"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtally.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    load_vocabulary,
    derive_merges,
    read_ranks,
)
from roadtally.llm.queries import MULTILINGUAL_RANKS, bpe_round_trip
from roadtally.llm.rank_queue import RankQueue
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_prose,
    read_stored_rows,
    tiktoken_encoding,
    vocabulary_file,
)


@pytest.fixture(scope="module")
def codec():
    ranks = read_ranks(vocabulary_file(MULTILINGUAL_RANKS))
    return BytePairCodec(ranks, derive_merges(ranks))


@pytest.fixture(scope="module")
def library():
    return tiktoken_encoding(MULTILINGUAL_RANKS)


def binary(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def test_rank_queue_pops_lowest_rank_with_interleaved_pushes():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 4096, 64, 4096, 300_000]), np.arange(5))
    popped = [queue.pop()]
    queue.push(np.array([0]), np.array([7]))
    while queue:
        popped.append(queue.pop())
    assert [(rank, sorted(positions)) for rank, positions in popped] == [
        (64, [2]),
        (0, [7]),
        (4096, [1, 3]),
        (299_999, [0]),
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(
            "ast'1.é\xa0à \n\t\x85\x1c\u2003\u2028\u1680\u205f\u3000日😀", max_size=40
        ),
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(binary(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids) == binary(texts)


def test_very_long_pre_tokens(codec, library):
    texts = [
        "a" * 20_001,
        generate_prose(0, 5000).replace(" ", ""),
        " " * 5000 + "x",
        "=-" * 5000,
    ]
    assert codec.encode(binary(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]
    long_input = binary([generate_prose(1, 400_000).replace(" ", "")])
    assert codec.decode(codec.encode(long_input)) == long_input


@pytest.mark.parametrize("seed", range(12))
def test_matches_tiktoken_with_random_ranks_and_custom_pattern(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("aaabbb ", k=rng.randint(0, 80))) for _ in range(200)]
    ids = BytePairCodec(ranks, derive_merges(ranks)).encode(
        binary(texts), "[ab ]{1,50}"
    )
    assert ids.to_pylist() == tiktoken_encoding(
        ranks, "[ab ]{1,50}"
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("unknown", [-1, 50_256, None])
def test_decode_rejects_unknown_token_id(codec, unknown):
    with pytest.raises(ValueError, match="no id"):
        codec.decode(pa.array([[1, unknown]], pa.list_(pa.int32())))


def test_handles_edge_case_rows_and_column_name_collisions(spark, library):
    vocabulary = load_vocabulary(spark, vocabulary_file(MULTILINGUAL_RANKS))
    texts = [*EDGE_CASE_TEXTS[:-1], "same", "same"]
    docs = documents(spark, texts, [*range(len(texts) - 2), None, None]).withColumn(
        "token_ids", F.lit("old")
    )
    rows = sort_by_id(decode_documents(encode_documents(docs, vocabulary), vocabulary))
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert encode_documents(docs.limit(0), vocabulary).collect() == []
    assert (
        decode_documents(
            spark.sql("SELECT CAST(NULL AS array<int>) token_ids"), vocabulary
        )
        .first()
        .decoded
        == b""
    )


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        ids = library.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(bpe_round_trip(spark, sample_dir)) == sorted(expected)
