"""Synthetic texts and tables for the tests."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from roadtally.llm.bpe import SPLIT_PATTERN, read_ranks
from roadtally.llm.corpus import CORPUS_SCHEMAS
from roadtally.statements import build_statement

SYLLABLES = "ba de fi go lu ma ne pi ro su té vö".split()
COMMON_WORDS = "the of and to in is".split()

# Null, empty and blank texts, every kind of whitespace, characters of one to four bytes, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "A b\x0bC\x0cd\re\x1cf\x85g\xa0h\u2003 i\u3000\n\nj  ",
    "İstanbul ÉTÉ été 'S it's \x00 日本語 😀😀 <|endoftext|> 12,5 e\u0301",
    "x" * 70_000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate seeded random text from synthetic words, with about one third common English words."""
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(COMMON_WORDS) if rng.random() < 0.33 else word for word in rare_words
    )


def junk(seed: int, num_words: int) -> str:
    """Generate low-quality text by appending symbols to every word of synthetic prose."""
    return " ".join(
        word + "#$%"[len(word) % 3] * 3
        for word in generate_prose(seed, num_words).split()
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def sort_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    """Collect the rows and sort them by ``id_column``, nulls last."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column])
    )


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a corpus table from Parquet without using Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL file in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        return pa.table(connection.sql(build_statement(name)))


def vocabulary_file(name: str) -> str:
    """Return the path of a public vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tiktoken_encoding(
    ranks: dict[bytes, int] | str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Build a tiktoken encoding from BPE ranks or the name of a public vocabulary file."""
    ranks = read_ranks(vocabulary_file(ranks)) if isinstance(ranks, str) else ranks
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
