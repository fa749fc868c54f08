"""Corpus preprocessing pipeline: two quality filters, near-duplicate removal, decontamination and tokenization.

Each stage reads the full output of the previous stage. Intermediate results are written to shared storage, so
losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import to_utf8_bytes
from roadtally.llm.bpe import encode_documents, load_vocabulary
from roadtally.llm.corpus import read_table, sample_trusted_documents
from roadtally.llm.decontamination import drop_contaminated
from roadtally.llm.importance_resampling import importance_resample
from roadtally.llm.jaccard_join import drop_near_duplicates
from roadtally.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from roadtally.llm.queries import MULTILINGUAL_RANKS, get_tokenizer_path
from roadtally.sources.tables import write_table
from roadtally.sources.workspace import resolve_output_folder, resolve_output_path


def _load_trusted_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return sample_trusted_documents(docs, read_table(spark, sf_dir, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive, or dissimilar to those labelled good."""
    return apply_quality_rules(
        docs, fit_likelihood_ratio(_load_trusted_documents(spark, docs, sf_dir), docs)
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply importance resampling with the documents labelled good as the target distribution.

    Null and empty texts get a neutral weight. If there are no labels, all documents are kept.
    """
    return importance_resample(docs, _load_trusted_documents(spark, docs, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each cluster.

    Exact duplicate rows are reduced to one. Documents with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its token ids and a round-trip check. Null or empty text has no tokens."""
    vocabulary = load_vocabulary(spark, get_tokenizer_path(MULTILINGUAL_RANKS))
    return encode_documents(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == to_utf8_bytes("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet table named after it in ``output_dir``. Filter stages pass retained rows through
    unchanged, including any extra columns, and every stage accepts an empty table.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), resolve_output_path(spark, name, folder)
        )
    return docs
