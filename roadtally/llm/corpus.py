"""Read the corpus tables and draw bounded samples of labelled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.sources import filesystem

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

MAX_TRUSTED_DOCUMENTS = 50_000

SAMPLING_BUCKETS = 1 << 48


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``<name>.parquet``."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    if not filesystem.exists(spark, path):
        raise InputError(f"The table {path} does not exist.")
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(filesystem.escape_glob(path))


def sample_by_hash(df: DataFrame, key: str, expected_rows: int) -> DataFrame:
    """Deterministically sample about ``expected_rows`` rows by hashing ``key``, or all rows if there are fewer."""
    fraction = min(expected_rows / max(df.count(), 1), 1.0)
    return df.filter(
        F.pmod(F.xxhash64(key), SAMPLING_BUCKETS) < fraction * SAMPLING_BUCKETS
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``text`` and the label columns for at most ``max_documents`` rows of ``labels`` (one per ``doc_id``).

    The limit keeps the labels small enough to broadcast, which avoids shuffling the text.
    """
    candidate_labels = sample_by_hash(labels, "doc_id", 2 * max_documents + 100)
    sampled_labels = candidate_labels.orderBy(
        F.pmod(F.xxhash64("doc_id"), SAMPLING_BUCKETS), "doc_id"
    ).limit(max_documents)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Return the ``text`` of at most ``max_documents`` documents that are labelled good and never labelled bad."""
    trusted_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
    )
    return sample_labelled_documents(
        docs, trusted_labels.select("doc_id"), max_documents
    )
