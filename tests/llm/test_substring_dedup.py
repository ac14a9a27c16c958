"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.helpers import multiset, rows
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    random_text,
    read_stored_rows,
)
from tracklake.llm.queries import repeated_substrings
from tracklake.llm.substring_dedup import remove_repeated_substrings


def brute_force(records, min_length):
    texts = [(text or "").encode() for _, text in records]
    window_counts = Counter(
        text[offset : offset + min_length]
        for text in texts
        for offset in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(records, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - min_length + 1):
            if window_counts[text[offset : offset + min_length]] > 1:
                duplicate_mask[offset : offset + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte
            for byte, masked in zip(text, duplicate_mask, strict=True)
            if not masked
        )


def run_dedup(spark, records, *dedup_args):
    result = remove_repeated_substrings(
        make_documents(spark, records), *dedup_args
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


def make_overlapping_texts(min_length):
    """Generate documents from shared substrings near the length threshold, unique text and periodic runs."""
    rng = random.Random(min_length)
    pool = random_text(8 * min_length, "pool")

    def make_segment():
        length = rng.randint(min_length - 3, min_length + 3) * rng.choice([1, 1, 2])
        start = rng.randrange(len(pool))
        period = "".join(rng.choices("abé", k=rng.randint(1, 7)))
        return rng.choice(
            [
                pool[start : start + length],
                random_text(3, rng.random()),
                (period * length)[:length],
            ]
        )

    return [
        (doc_id, "".join(make_segment() for _ in range(rng.randint(0, 5))))
        for doc_id in range(80)
    ]


@pytest.mark.parametrize(("size", "spacing"), [(200, None), (33, None), (12, 1)])
def test_matches_brute_force_with_small_arrow_batches(spark, configure, size, spacing):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    records = make_overlapping_texts(size)
    assert run_dedup(spark, records, size, spacing) == Counter(
        brute_force(records, size)
    )


def test_worker_failures_do_not_change_output(spark, losing_workers):
    records = make_overlapping_texts(200)
    assert run_dedup(spark, records) == Counter(brute_force(records, 200))


def test_removes_frequent_substring_and_keeps_duplicate_below_threshold(
    spark, as_if_large
):
    frequent, short = (
        random_text(60, seed).replace("é", "e")[:size]
        for seed, size in (("hot", 200), ("short", 199))
    )
    records = [
        (n, f"{random_text(9, n)}{frequent}{random_text(9, -n)}") for n in range(1500)
    ] + [(-1, f"<{short}>"), (-2, f"[{short}]")]
    result = run_dedup(spark, records)
    assert result == Counter(brute_force(records, 200))
    assert (-1, 201, (), f"<{short}>".encode()) in result


def test_whole_characters_removes_partially_duplicated_characters(spark):
    shared = random_text(60, "shared")
    # In UTF-8, the letters before the shared text have the same last byte, and the emoji after it have the same first three.
    documents_df = make_documents(
        spark, [(1, f"aé{shared}😀b"), (2, f"cĩ{shared}😁"), (3, "é")]
    )
    result = remove_repeated_substrings(documents_df, whole_characters=True)
    assert rows(result, "doc_id", "kept") == multiset(
        (1, b"ab"), (2, b"c"), (3, "é".encode())
    )


@pytest.mark.parametrize(
    "records", [edge_case_rows(), [], [(1, "short")]], ids=["odd", "empty", "short"]
)
def test_handles_edge_case_inputs(spark, records):
    assert run_dedup(spark, records) == Counter(brute_force(records, 200))


def test_report_matches_brute_force(spark, small_dir):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_stored_rows(small_dir)], 200
    )
    assert rows(repeated_substrings(spark, small_dir)) == multiset(
        *(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
            for doc_id, n_bytes, spans, deduped in expected
        )
    )
