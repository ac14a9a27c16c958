"""Test decontamination against a reference edit-distance implementation. Edited passages are deliberately corrupted."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import multiset, frame, rows
from tests.llm.corpora import (
    assert_extras_unchanged,
    make_documents,
    edge_case_rows,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tracklake.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    normalise,
)
from tracklake.llm.edit_search import embed, substring_distance
from tracklake.llm.queries import benchmark_leaks

BENCHMARK_ITEMS = [random_text(size, f"item {size}") for size in range(10, 70, 2)]


def make_benchmark(spark, items):
    return with_conflicting_columns(
        frame(spark, "item_id bigint, text string", list(items))
    )


def reference_substring_distance(pattern, text):
    text_bytes = np.frombuffer(text, np.uint8)
    positions = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for byte in pattern:
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_bytes != byte)),
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return dp_row.min()


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_vector_distance_matches_reference(pattern, text):
    assert substring_distance(
        pattern.encode(), text.encode()
    ) == reference_substring_distance(pattern.encode(), text.encode())


def test_embedding_maps_single_deletion_to_small_hamming_distance():
    text = random_text(80, "walk").encode()
    data = np.frombuffer(text + text[:5] + text[6:], np.uint8)
    random_bytes = np.random.default_rng(0).integers(
        256, size=(2 * len(text), 2, 50, 1), dtype=np.uint8
    )
    embeddings = embed(
        data, np.array([0, len(text)]), np.array([len(text), len(data)]), random_bytes
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.05


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_fuzzy_matching_meets_target_recall_with_exact_distances(spark, block_bytes):
    rng = random.Random(9)
    records = []
    expected = multiset()
    for doc_id in range(600):
        item_id = doc_id % len(BENCHMARK_ITEMS)
        pattern = normalise(BENCHMARK_ITEMS[item_id].encode())
        chars = list(BENCHMARK_ITEMS[item_id])
        for _ in range(int(len(pattern) * rng.uniform(0.03, 0.13))):
            chars[rng.randrange(len(chars))] = rng.choice(["", "q", "qz"])
        records.append(
            (
                doc_id,
                random_text(doc_id % 30, doc_id)
                + "".join(chars)
                + random_text(doc_id % 7, -doc_id),
            )
        )
        distance = reference_substring_distance(
            pattern, normalise(records[-1][1].encode())
        )
        if distance <= len(pattern) // 10:
            expected[doc_id, item_id, distance] = 1
    rule = ContaminationRule(block_bytes=block_bytes)
    leaks_df = find_contamination(
        make_documents(spark, records),
        make_benchmark(spark, enumerate(BENCHMARK_ITEMS)),
        rule,
    )
    actual = rows(leaks_df.selectExpr("doc_id", "inline(leaks)"))
    assert actual <= expected
    assert len(actual) >= rule.target_recall * len(expected) > 250


def test_edge_case_documents_and_benchmark_items(spark):
    benchmark_df = make_benchmark(
        spark,
        [
            (1, BENCHMARK_ITEMS[0]),
            (1, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[0]),
            (2, None),
            (3, ""),
            (4, "z z z"),
        ],
    )
    reformatted_item = BENCHMARK_ITEMS[0].upper().replace(" ", "!!\n")
    docs_df = make_documents(
        spark,
        [*edge_case_rows(), (None, random_text(40_000, "before") + reformatted_item)],
    )
    assert rows(
        find_contamination(docs_df, benchmark_df).selectExpr("inline(leaks)")
    ) == multiset((1, 0), (None, 0))
    assert rows(drop_contaminated(docs_df, benchmark_df), "doc_id", "text") == multiset(
        *edge_case_rows()
    )
    assert_extras_unchanged(drop_contaminated(docs_df, benchmark_df))


def test_multi_block_benchmark_materializes_matches_but_not_documents(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    contaminated_rows = [
        (None, " ".join(BENCHMARK_ITEMS)),
        (8, BENCHMARK_ITEMS[0]),
        (9, BENCHMARK_ITEMS[1]),
        (9, BENCHMARK_ITEMS[1]),
    ]
    docs_df = make_documents(spark, [*edge_case_rows(), *contaminated_rows])
    benchmark_df = make_benchmark(spark, enumerate(BENCHMARK_ITEMS))
    leak_counts_df = find_contamination(
        docs_df, benchmark_df, ContaminationRule(block_bytes=3000)
    ).selectExpr("doc_id", "size(leaks)")
    assert rows(leak_counts_df) == multiset(
        *((doc_id, 0) for doc_id, _ in edge_case_rows()),
        (None, len(BENCHMARK_ITEMS)),
        (8, 1),
        (9, 1),
        (9, 1),
    )
    stored_columns = {
        name
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
        for name in pq.read_schema(file).names
    }
    assert stored_columns == {"key", "leak", "known"}


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_duplicate_item_ids_yield_one_leak_with_minimum_distance(spark, block_bytes):
    contaminated_text = " ".join(
        [
            BENCHMARK_ITEMS[0],
            *(f"{item[:30]}q{item[30:]}" for item in BENCHMARK_ITEMS[1:]),
        ]
    )
    benchmark_df = make_benchmark(spark, [(None, item) for item in BENCHMARK_ITEMS])
    leaks_df = find_contamination(
        make_documents(spark, [(1, contaminated_text)]),
        benchmark_df,
        ContaminationRule(block_bytes=block_bytes),
    )
    assert rows(leaks_df.selectExpr("inline(leaks)")) == multiset((None, 0))


def test_long_benchmark_lines_match_independently(spark):
    item = f"{BENCHMARK_ITEMS[1]}\nShort line.\n{BENCHMARK_ITEMS[2]}"
    docs_df = make_documents(
        spark,
        [
            (1, item),
            (2, f"{random_text(30, 2)} {BENCHMARK_ITEMS[2]}"),
            (3, f"{random_text(30, 3)} Short line."),
        ],
    )
    leaks_df = find_contamination(
        docs_df, make_benchmark(spark, [(7, item)])
    ).selectExpr("doc_id", "inline(leaks)")
    assert rows(leaks_df) == multiset((1, 7, 0), (2, 7, 0))


def test_empty_input(spark):
    assert find_contamination(
        make_documents(spark, [(1, BENCHMARK_ITEMS[0])]), make_benchmark(spark, [])
    ).collect() == [(1, [])]
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )


def test_report_flags_contaminated_documents(spark, medium_dir):
    get_passages = ContaminationRule().passages
    passages_by_item = {
        row["item_id"]: get_passages(row["text"].encode())
        for row in read_stored_rows(medium_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalise(row["text"].encode())
        for row in read_stored_rows(medium_dir)
    }
    report = benchmark_leaks(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        text, reported_ids = texts[row.doc_id], [
            int(item_id) for item_id in row["items"].split(",") if item_id
        ]
        assert row.contaminated == bool(reported_ids)
        assert {
            item_id
            for item_id, passages in passages_by_item.items()
            if any(passage in text for passage in passages)
        } <= set(reported_ids)
        assert all(
            any(
                reference_substring_distance(passage, text) <= len(passage) // 10
                for passage in passages_by_item[item_id]
            )
            for item_id in reported_ids
        )
