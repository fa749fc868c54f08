"""Queries that run each operator on a directory's text tables and return one summary row per document or page."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.llm.bpe import encode_documents, load_vocabulary
from roadtally.llm.corpus import read_table, sample_trusted_documents
from roadtally.llm.decontamination import find_contamination
from roadtally.llm.importance_resampling import add_importance_weights
from roadtally.llm.jaccard_join import jaccard_components
from roadtally.llm.license_scan import scan_licenses
from roadtally.llm.main_text import extract_main_text, fit_shape_odds
from roadtally.llm.quality_rules import fit_likelihood_ratio, evaluate_quality
from roadtally.llm.token_files import (
    load_tokenizer,
    read_token_files,
    write_token_files,
)
from roadtally.llm.toxicity import fit_toxicity, score_toxicity
from roadtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_url_rules,
    url_path,
)
from roadtally.operators.reshape import summarize
from roadtally.operators.skew import salted_join
from roadtally.sources.workspace import resolve_output_path

LISTED_URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0

TOXICITY_THRESHOLD = 0.3


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)


def _hash_array(col_name: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(col_name).cast("array<string>")), 256)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The last number in a page's URL path is its document id. Rules are mined from pages with a labelled document,
    treating low-quality or toxic documents as examples to block.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = summarize(
        read_table(spark, data_dir, "labels"),
        ["doc_id"],
        blocked="bool_or(quality = 0 OR toxic = 1)",
    )
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"(?<!\d)(\d++)\D*+$", 1
    ).try_cast("long")
    labelled = salted_join(
        pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"]
    )
    classified = classify_urls(pages, LISTED_URL_RULES, mine_url_rules(labelled))
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the ids of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_array("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and all licenses detected in it."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "coverage",
        F.size("notices").cast("long").alias("n_notices"),
        F.concat_ws(",", F.sort_array(F.array_distinct("notices.license"))).alias(
            "licenses"
        ),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(
        spark, get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_array("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, at 85% Jaccard similarity of four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_shape_odds(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def resampled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the trusted documents, and flag the documents selected by resampling."""
    docs = read_table(spark, data_dir, "documents")
    weighted = add_importance_weights(
        docs, sample_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    return weighted.select("doc_id", "log_ratio", "log_weight", "gumbel_key", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, and flag whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = fit_likelihood_ratio(
        sample_trusted_documents(docs, read_table(spark, data_dir, "labels")), docs
    )
    return evaluate_quality(docs, weights).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read them back and checksum each document's token ids."""
    shard_dir = resolve_output_path(spark, "tokens", output_dir)
    tokenizer = load_tokenizer(
        spark, get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    write_token_files(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        tokenizer,
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, shard_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
