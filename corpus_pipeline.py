"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. Each stage
returns the ``documents`` columns, and the last also adds a ``copy`` number. Texts are never truncated, extra columns
are passed through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tracklake.llm.corpus import read_corpus_table
from tracklake.llm.decontamination import drop_contaminated
from tracklake.llm.line_dedup import dedupe_lines, apply_deduped_text
from tracklake.llm.minhash import SimilarityConfig
from tracklake.llm.mixing import mix_sources
from tracklake.llm.near_dedup import drop_near_duplicates
from tracklake.llm.queries import MIXTURE
from tracklake.llm.repetition import filter_by_quality
from tracklake.sources.scratch import materialize_step


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive. Null and empty texts count as too short."""
    return filter_by_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, and drop documents that contain only those lines.

    Null and empty texts are left unchanged. ``n_chars`` is recomputed, and is null for a null text.
    """
    return apply_deduped_text(dedupe_lines(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group; null IDs sort last.

    Texts with no words never match other documents. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept; an empty benchmark drops nothing."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match each source's target weight.

    Null is treated as its own source, duplicate rows count separately, and a source with no words produces no rows.
    """
    return mix_sources(docs, MIXTURE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory for the next stage.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize_step(partial(stage, spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.frame, materialized
    return docs
