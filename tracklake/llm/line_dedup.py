"""Deduplicate boilerplate lines: a long line shared by many documents is kept in only one of them.

Lines are identified by a 128-bit hash after normalization, which strips surrounding ASCII whitespace and
lowercases A-Z. Hashes are added to a ``LineRunStore`` in batches; texts are reread only to remove the lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tracklake.llm.arrays import Columns, map_text_chunks, encode_utf8
from tracklake.llm.corpus import wrap_with_row_key, row_key
from tracklake.llm.line_runs import LineRunStore
from tracklake.sources.scratch import ScratchFolder, materialize


@dataclass(frozen=True)
class BoilerplateRule:
    """Minimum length (in code points) and document frequency for a normalized line to count as boilerplate."""

    min_chars: int = 40
    min_documents: int = 5


def dedupe_lines(
    documents: DataFrame, rule: BoilerplateRule = BoilerplateRule(), batches: int = 4
) -> DataFrame:
    """Return each input row as ``document``, with ``n_lines``, ``n_dropped`` and the deduplicated ``text``.

    Texts are split on line feeds. A boilerplate line is kept only in the document with the largest ``doc_id``
    that contains it; other lines are unchanged. The corpus is added to a new run store in ``batches`` parts and
    then deduplicated against all of them, so the result does not depend on the batch count.

    A null or empty text counts as one empty line. Rows with the same ID count as one document, as do all rows
    with a null ID, which sorts below every other ID.
    """
    if batches < 1:
        raise ValueError("The corpus goes into the runs in at least one batch.")
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    store = LineRunStore(spark, ScratchFolder(spark, "line-runs").path, id_type=id_type)
    lines = _explode_line_hashes(documents, rule)
    for batch_id in range(batches):
        store.add(
            lines.where(pmod(xxhash64("doc_id"), lit(batches)) == batch_id),
            rule.min_documents,
        )
    return _remove_frequent_lines(
        documents, lines, store.frequent_lines(rule.min_documents)
    )


def dedupe_new_lines(
    batch: DataFrame,
    batch_id: int,
    store: LineRunStore,
    rule: BoilerplateRule = BoilerplateRule(),
) -> DataFrame:
    """Add new documents to a persistent store and deduplicate them against all batches so far, as in ``dedupe_lines``.

    Batch IDs start at 0. A batch already in the store is deduplicated but not added again, so reruns are safe.
    Stored runs are read in place; only the batch's own lines are shuffled or staged.
    """
    if batch_id > store.batches():
        raise ValueError(
            f"Batch {store.batches()} must be added before batch {batch_id}."
        )
    lines = _explode_line_hashes(batch, rule)
    if batch_id == store.batches():
        store.add(lines, rule.min_documents)
    return _remove_frequent_lines(
        batch, lines, store.frequent_lines(rule.min_documents, among=lines)
    )


def apply_deduped_text(deduped_df: DataFrame) -> DataFrame:
    """Return the original rows with their deduplicated text, dropping rows that deduplication left blank."""
    text = when(col("n_dropped") > 0, col("text")).otherwise(col("document.text"))
    retained_df = deduped_df.where(
        (col("n_dropped") == 0) | col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return retained_df.select(
        col("document").withField("text", text).alias("document")
    ).select("document.*")


def _explode_line_hashes(documents: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return ``key``, ``doc_id``, ``line`` number and ``hash`` for each line that meets the minimum length."""
    line_hashes = map_text_chunks(
        partial(_hash_lines, rule.min_chars),
        "lines array<struct<line: int, hash: binary>>",
    )
    hashed_df = documents.select(row_key(), "doc_id", line_hashes.alias("hashed"))
    return materialize(hashed_df.select("key", "doc_id", inline("hashed.lines")))


def _hash_lines(min_chars: int, texts: list[bytes]) -> Columns:
    def hash_text_lines(text: bytes) -> list[tuple[int, bytes]]:
        lines = enumerate(map(bytes.strip, text.lower().split(b"\n")))
        return [
            (i, xxhash.xxh3_128_digest(line))
            for i, line in lines
            if len(line.decode(errors="replace")) >= min_chars
        ]

    return {"lines": [hash_text_lines(text) for text in texts]}


def _remove_frequent_lines(
    documents: DataFrame, lines: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    # Materializing the frequent lines drops their bucketing, so Spark can split partitions skewed by a hot line.
    duplicates = lines.join(materialize(frequent_lines), "hash").where(
        "NOT doc_id <=> owner"
    )
    lines_to_drop = materialize(
        duplicates.groupBy("key").agg(collect_set("line").alias("dropped"))
    )
    drop_lines_udf = arrow_udf(
        _drop_lines, "n_lines bigint, n_dropped bigint, text binary"
    ).asNondeterministic()
    # The line numbers grow with the corpus but are much smaller, so use a shuffle hash join to avoid sorting texts.
    joined_df = wrap_with_row_key(documents).join(
        lines_to_drop.hint("shuffle_hash"), "key", "left"
    )
    result = joined_df.select(
        "document", drop_lines_udf(encode_utf8("document.text"), "dropped").alias("cut")
    )
    return result.select(
        "document",
        "cut.n_lines",
        "cut.n_dropped",
        col("cut.text").cast("string").alias("text"),
    )


def _drop_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    rows = []
    for text_scalar, line_numbers in zip(texts, dropped.to_pylist(), strict=True):
        text, to_drop = text_scalar.as_py(), set(line_numbers or ())
        deduped = (
            b"\n".join(
                line for i, line in enumerate(text.split(b"\n")) if i not in to_drop
            )
            if to_drop
            else text
        )
        rows.append((text.count(b"\n") + 1, len(to_drop), deduped))
    return pa.array(
        rows,
        pa.struct(
            {"n_lines": pa.int64(), "n_dropped": pa.int64(), "text": pa.binary()}
        ),
    )
