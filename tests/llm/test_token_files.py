"""Tests for the token shard file format, with round trips checked against the tokenizers library."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from zstandard import ZstdError

from roadtally.llm.pieces import encode_with_cache
from roadtally.llm.queries import TRAINING_TOKENIZER, token_file_checksums
from roadtally.llm.token_files import (
    load_tokenizer,
    read_token_files,
    write_token_files,
)
from roadtally.llm.token_shards import ShardReader, ShardWriter, to_planes
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_prose,
    read_stored_rows,
    vocabulary_file,
)

FRAGMENTS = [*"ast'1.é\xa0 \n\t\x85\u2003日😀", "<|endoftext|>"]


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_shard(ids, ids_per_block, plane_bits):
    stream = io.BytesIO()
    writer = ShardWriter(stream, ids_per_block, plane_bits)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue()


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0201, 0x0403, 0x80000000], np.uint32)
    assert to_planes(ids, 8).tolist() == [[1, 3, 0], [2, 4, 0], [0, 0, 0], [0, 0, 128]]
    assert {
        bit: int(plane[0]) for bit, plane in enumerate(to_planes(ids, 1)) if plane[0]
    } == ({0: 0b011, 1: 0b010, 9: 0b001, 10: 0b010, 31: 0b100})


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("block_ids", [1, 13, 500, 4096])
def test_shard_supports_random_access_reads(plane_bits, block_ids):
    ids = np.random.default_rng(0).integers(0, 2**32, 1000, np.uint32)
    reader = ShardReader(io.BytesIO(encode_shard(ids, block_ids, plane_bits)))
    for offset, count in [(0, 1000), (999, 1), (12, 2), (0, 1), (487, 300)]:
        assert (
            reader.read(offset, count).tolist() == ids[offset : offset + count].tolist()
        )
    with pytest.raises(ValueError, match="not in a shard"):
        reader.read(999, 2)


def test_shard_compresses_unused_high_bits_and_detects_corruption():
    shard = encode_shard(
        np.random.default_rng(0).integers(0, 2**12, 100_000), 1 << 16, 1
    )
    assert len(shard) < 1.52 * 100_000
    with pytest.raises(ValueError, match="not a finished"):
        ShardReader(io.BytesIO(shard[:-1]))
    with pytest.raises(ZstdError):
        ShardReader(io.BytesIO(shard[:100] + b"damage" + shard[106:])).read(0, 1)


def test_encodes_only_cache_misses_and_evicts_least_used_pieces():
    def encode_as_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache_misses, cache = [], {}
    for words in (b"a bb ccc", b"dddd a", b"e a", b"bb a e"):
        ids = encode_with_cache(
            pa.array(words.split()), encode_as_lengths, cache, limit=4
        )
        assert ids.to_pylist() == [[len(word)] for word in words.split()]
    assert cache_misses == b"a bb ccc dddd e bb".split()
    encode_with_cache(pa.array([b"long" * 100]), encode_as_lengths, cache, limit=4)
    assert cache["pieces"][0].nbytes < 100


@pytest.fixture(scope="module")
def both_tokenizers(spark):
    path = vocabulary_file(TRAINING_TOKENIZER)
    return load_tokenizer(spark, path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8))
def test_piecewise_encoding_matches_full_text_encoding(both_tokenizers, texts):
    tokenizer, reference_tokenizer = both_tokenizers
    assert tokenizer.splits_at_spaces
    ids = tokenizer.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert ids.to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "plane_bits"), [(TRAINING_TOKENIZER, 8), ("word_bpe_49k.json", 1)]
)
def test_edge_case_rows_are_written_in_order_across_shards(
    large, tmp_path, name, plane_bits
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 200) for seed in range(40)),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(-3, len(texts) - 6), 99, 99, None]
    docs = documents(large, texts[::-1], doc_ids[::-1]).withColumns(
        {"start": F.lit("x"), "tie": F.lit(1)}
    )
    output_dir = str(tmp_path / "odd [folder] 100%")
    index_df = write_token_files(
        docs,
        output_dir,
        load_tokenizer(large, vocabulary_file(name)),
        7,
        100,
        plane_bits,
    )
    expected = [[*tokens, 7] for tokens in reference_token_ids(name, texts)]
    rows = sorted(
        read_token_files(large, output_dir).collect(), key=lambda row: row.start
    )
    assert index_df.select("shard").distinct().count() > 2
    assert [row.doc_id for row in rows] == doc_ids
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected[:-1]))]
    assert sort_by_id(read_token_files(large, output_dir, "doc_id = 20")) == [
        row for row in rows if row.doc_id == 20
    ]


def test_write_overwrites_existing_corpus_even_with_empty_input(spark, tmp_path):
    tokenizer = load_tokenizer(spark, vocabulary_file(TRAINING_TOKENIZER))
    for texts in (["a", "b"], []):
        write_token_files(documents(spark, texts), str(tmp_path), tokenizer, 0)
        assert read_token_files(spark, str(tmp_path)).count() == len(texts)


def test_query_checksums_match_reference_tokenizer(spark, sample_dir):
    stored_docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    )
    token_arrays = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(
            TRAINING_TOKENIZER, [text for _, text in stored_docs]
        )
    ]
    docs_with_offsets = zip(
        stored_docs, accumulate(map(len, token_arrays), initial=0), token_arrays
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in docs_with_offsets
    ]
    assert collect_sorted_tuples(token_file_checksums(spark, sample_dir)) == expected
