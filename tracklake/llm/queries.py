"""Queries that run each corpus operator on a full table with production settings, one report row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    monotonically_increasing_id,
    sha2,
    transform,
)

from tracklake.llm.corpus import read_corpus_table, word_count
from tracklake.llm.decontamination import find_contamination
from tracklake.llm.language_id import train_language_model
from tracklake.llm.license_scan import scan_licenses
from tracklake.llm.line_dedup import dedupe_lines
from tracklake.llm.minhash import SimilarityConfig
from tracklake.llm.mixing import MixtureConfig, allocate_copies, explode_copies
from tracklake.llm.near_dedup import near_duplicate_groups
from tracklake.llm.repetition import assess_quality
from tracklake.llm.secret_scan import PATTERNS, scan_secrets
from tracklake.llm.substring_dedup import remove_repeated_substrings
from tracklake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    train_url_model,
    weak_labels,
)
from tracklake.sources.scratch import materialize

MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each row, regardless of id, with its source's size and target."""
    row_id = monotonically_increasing_id().alias("row")
    size = word_count("text").alias("size")
    document_sizes = materialize(
        _documents(spark, data_dir).select(row_id, "doc_id", "source", size)
    )
    allocations = allocate_copies(document_sizes, MIXTURE, col("size")).select(
        "document.row", "*"
    )
    sampled_sizes = (
        explode_copies(allocations).groupBy("row").agg(F.sum("size").alias("taken"))
    )
    report = allocations.join(sampled_sizes, "row", "left").fillna(0, "taken")
    return report.select(
        "document.doc_id", "size", "source_size", "target", "taken", "copies"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans dropped from each document when all repeated 200-byte substrings are removed."""
    return remove_repeated_substrings(
        _documents(spark, data_dir), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (85% similarity on three-word shingles) and whether it is kept."""
    return near_duplicate_groups(
        _documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, symbol and repetition metrics, and whether it passes the quality rules."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assessed = assess_quality(_documents(spark, data_dir))
    return assessed.select(
        "doc_id", *base_cols, "kept", "n_covered_words", "longest_repeat"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions or quotes, and its highest template containment score."""
    return scan_licenses(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "coalesce(array_max(matches.containment), 0d) AS score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = train_language_model(documents.where(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped line counts per document when long lines shared by five documents are kept only in the last."""
    deduped = dedupe_lines(_documents(spark, data_dir).select("doc_id", "text"))
    return deduped.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, the matching benchmark items and the minimum edit distance."""
    contamination = find_contamination(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS items",
        "array_min(leaks.edits) AS fewest_edits",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained to detect unwanted hosts.

    The rules only select specific sites and languages and do not generalize, so they are not used as training labels.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = filter_urls(pages, URL_RULES, train_url_model(weak_labels(pages)))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "score")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
