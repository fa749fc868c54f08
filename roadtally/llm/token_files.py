"""Write a corpus as one ordered stream of token ids in binary shards, and read documents back from them.

    shards/*.ids      Token ids in the ``token_shards`` format. Each task writes one file.
    index.parquet     Per document: doc_id, start (global offset), n_tokens, shard and position (offset in the shard).

Each task attempt writes to a unique file name, and only files referenced by the index are read. Spark writes the
index last, so a lost executor or an aborted job can leave orphaned files but never an incorrect result.
"""

import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadtally.errors import InputError
from roadtally.llm.batches import lengths_to_offsets, slice_batches, to_utf8_bytes
from roadtally.llm.pieces import (
    binary_to_buffers,
    binary_from_buffers,
    encode_by_pieces,
    encode_with_cache,
    mark_safe_splits,
)
from roadtally.llm.token_shards import ShardReader, ShardWriter
from roadtally.sources import filesystem
from roadtally.sources.tables import stage_table, write_table

SHARD_FOLDER = "shards"
INDEX_TABLE = "index.parquet"

IDS_PER_BLOCK = 1 << 16
SLICE_BYTES = 4 << 20

# Shards are distributed across read tasks in splits of this many ids. A task holds one split in memory at a time.
IDS_PER_READ = 1 << 20

# The tokenizers library is fastest on strings of a few hundred words, and uses about 100 bytes per token.
PIECES_PER_STRING = 256
STRINGS_PER_CALL = 16


@dataclass
class BroadcastTokenizer:
    """A tokenizer backed by a broadcast definition.

    A Python worker reuses its copy of a broadcast across tasks, so the broadcast value also caches the loaded
    tokenizer and the ids of previously encoded pieces.
    """

    state: Broadcast
    splits_at_spaces: bool

    def _loaded(self) -> tuple[Tokenizer, np.ndarray]:
        """Return the cached tokenizer and token lengths. A byte-level vocabulary uses one character per byte."""
        state = self.state.value
        if "loaded" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            vocabulary = tokenizer.get_vocab()
            lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
            lengths[list(vocabulary.values())] = list(map(len, vocabulary))
            state["loaded"] = tokenizer, lengths
        return state["loaded"]

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        tokenizer, _ = self._loaded()
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        id_arrays = []
        for start in range(0, len(strings) or 1, STRINGS_PER_CALL):
            batch = strings[start : start + STRINGS_PER_CALL]
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(id_arrays)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Concatenate pieces where safe, encode them, and recover the piece boundaries from the token lengths."""
        (data, offsets), (_, token_lengths) = binary_to_buffers(pieces), self._loaded()
        split_mask = ~mark_safe_splits(data)[offsets]
        split_mask[::PIECES_PER_STRING] = True
        ids = self._encode_whole(
            binary_from_buffers(data, offsets[split_mask])
        ).flatten()
        id_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode valid UTF-8 texts as token ids, without adding special tokens."""
        if not self.splits_at_spaces:
            return self._encode_whole(texts)
        return encode_by_pieces(
            texts,
            lambda pieces: encode_with_cache(
                pieces, self._encode_pieces, self.state.value
            ),
        )


def _splits_at_spaces(definition: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, for which ``pieces`` gives the same ids as whole texts."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("dropout")
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def load_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Read a ``tokenizers`` definition file on the driver and broadcast it to the executors."""
    definition = Path(path).read_text(encoding="utf-8")
    state = spark.sparkContext.broadcast({"definition": definition})
    return BroadcastTokenizer(state, _splits_at_spaces(json.loads(definition)))


def _resolve_path(folder_url: str, file_name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop folder URL and a file name to a PyArrow file system and path that tasks can use."""
    if folder_url.startswith("file:"):
        return (
            pyarrow.fs.LocalFileSystem(),
            f"{folder_url.removeprefix('file:')}/{file_name}",
        )
    fs, folder = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder_url))
    return fs, f"{folder}/{file_name}"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    eos_id: int,
    ids_per_block: int = IDS_PER_BLOCK,
    plane_bits: int = 8,
) -> DataFrame:
    """Tokenize each ``text`` in full and write its ids, followed by ``eos_id``, in ascending ``doc_id`` order.

    Ids are stored as byte planes, or as bit planes with ``plane_bits=1``. A null or empty text yields only the EOS
    id. Rows with a null ``doc_id`` sort last, rows with a duplicate ``doc_id`` are all written in text hash order,
    and other columns are ignored. Empty input produces an empty index. Rewriting a folder overwrites its index and
    orphans the old shards. Returns the index.
    """
    if plane_bits not in (1, 8) or ids_per_block < 1:
        raise InputError("Planes have 1 or 8 bits, and a block has at least one id.")
    shard_folder = filesystem.make_folder(
        docs.sparkSession, filesystem.join(folder, SHARD_FOLDER)
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.ids"
        fs, path = _resolve_path(shard_folder, shard_name)
        with fs.open_output_stream(path) as stream:
            writer = ShardWriter(stream, ids_per_block, plane_bits)
            for batch in chain([first_slice], slices):
                ids = tokenizer.encode(batch["text"])
                counts = ids.value_lengths().to_numpy().astype(np.int64)
                positions = writer.count + lengths_to_offsets(counts + 1)[:-1]
                writer.append(
                    np.insert(ids.flatten().to_numpy(), np.cumsum(counts), eos_id)
                )
                columns = [
                    batch["doc_id"],
                    counts + 1,
                    pa.repeat(shard_name, len(batch)),
                    positions,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_tokens", "shard", "position"]
                )
            writer.finish()

    text = to_utf8_bytes(F.make_valid_utf8("text")).alias("text")
    texts = docs.select(
        F.col("doc_id").cast("long"), text, F.xxhash64("text").alias("tie")
    )
    ordered = texts.orderBy(F.asc_nulls_last("doc_id"), "tie")
    locations = stage_table(
        ordered.mapInArrow(
            write_shard, "doc_id long, n_tokens long, shard string, position long"
        )
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets = (
        locations.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "shard",
            F.zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("shard_start"),
        )
    )
    index = locations.join(F.broadcast(shard_offsets), "shard")
    index = index.selectExpr(
        "doc_id", "shard_start + position AS start", "n_tokens", "shard", "position"
    )
    return write_table(index, filesystem.join(folder, INDEX_TABLE))


def read_token_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for the documents whose index rows match ``where``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the EOS id. Only the required chunks are read.
    """
    index = spark.read.parquet(
        filesystem.escape_glob(filesystem.join(folder, INDEX_TABLE))
    ).filter(where)
    shard_folder = filesystem.qualify_path(spark, filesystem.join(folder, SHARD_FOLDER))
    output_schema = pa.schema(
        {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    )

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_entries in groupby(entries, itemgetter("shard")):
            fs, path = _resolve_path(shard_folder, shard)
            with fs.open_input_file(path) as stream:
                reader = ShardReader(stream)
                for _, split in groupby(shard_entries, itemgetter("stretch")):
                    rows = [
                        row
                        | {
                            "ids": reader.read(
                                row["position"], row["n_tokens"]
                            ).tobytes()
                        }
                        for row in split
                    ]
                    yield pa.RecordBatch.from_pylist(rows, output_schema)

    # Index rows are far smaller than the ids they point to, so Spark must not size the partitions by them.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = index.withColumn(
        "stretch", F.expr(f"position DIV {IDS_PER_READ}")
    ).repartition(n_partitions, "shard", "stretch")
    sorted_splits = splits.sortWithinPartitions("shard", "position")
    return sorted_splits.mapInArrow(
        read_documents, "doc_id long, start long, ids binary"
    )
