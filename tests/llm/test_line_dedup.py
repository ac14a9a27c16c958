"""Test line deduplication against an in-memory reference implementation, and the lifecycle of its stored runs."""

import random
from collections import defaultdict

import pytest

from tests.helpers import assert_tables_equal, multiset, frame, rows
from tests.llm.corpora import (
    ascii_lower,
    assert_extras_unchanged,
    make_documents,
    run_duckdb_on_documents,
    edge_case_rows,
    random_text,
)
from tracklake.llm.duckdb_sql import BOILERPLATE_LINES_SQL
from tracklake.llm.line_dedup import dedupe_lines, dedupe_new_lines, apply_deduped_text
from tracklake.llm.line_runs import LineRunStore
from tracklake.llm.queries import boilerplate_lines

COLUMNS = ("document.doc_id", "n_lines", "n_dropped", "text")


def brute_force(records, seen_records):
    def normalise(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in seen_records:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    frequent_lines = {
        line: ids - {None}
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in records:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if normalise(line) not in frequent_lines
            or doc_id == max(frequent_lines[normalise(line)])
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_corpus():
    rng = random.Random(8)
    line_pool = [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "x" * 39 + " ",
        *(random_text(10, seed) for seed in range(60)),
    ]

    def sample_line():
        return rng.choice(["{}", " {}\r", "\t{}"]).format(
            rng.choice([str, str.title])(rng.choice(line_pool))
        )

    doc_ids = [*rng.sample(range(1000), 90), None, None, 7, 7]
    return [
        (doc_id, "\n".join(sample_line() for _ in range(rng.randint(1, 7))))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_result_is_independent_of_batch_count(spark, batches):
    records = make_corpus() + edge_case_rows()
    assert rows(
        dedupe_lines(make_documents(spark, records), batches=batches), *COLUMNS
    ) == multiset(*brute_force(records, records))


def test_incremental_dedup_resumes_across_compaction_and_replay(spark, tmp_path):
    records = make_corpus()[:90]
    for batch_id in (0, 1, 2, 2, 3, 4):
        store = LineRunStore(spark, str(tmp_path), fanout=2, buckets=2 + batch_id)
        batch = records[18 * batch_id : 18 * batch_id + 18]
        seen_records = records[: 18 * batch_id + 18]
        assert rows(
            dedupe_new_lines(make_documents(spark, batch), batch_id, store), *COLUMNS
        ) == multiset(*brute_force(batch, seen_records))
    assert [run[:4] for run in store.live_runs()] == [(0, 4, 2, 2), (4, 5, 0, 2)]
    assert len(store.superseded_folders()) == 6
    assert (
        "Exchange"
        not in store.frequent_lines(5)._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="Batch 5"):
        dedupe_new_lines(make_documents(spark, []), 6, store)


def test_frequent_lines_filters_to_batch_without_shuffling_runs(spark, tmp_path):
    store = LineRunStore(spark, str(tmp_path), buckets=3)
    lines_df = spark.range(500).selectExpr(
        "binary(string(id % 100)) AS hash", "id AS doc_id"
    )
    store.add(lines_df, 5)
    frequent_df = store.frequent_lines(5, among=lines_df.where("doc_id IN (7, 107)"))
    plan = frequent_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("FileScan")]
    assert rows(frequent_df) == multiset((b"7", 407))


def test_supports_string_ids(spark):
    records = [(f"page-{doc_id}", text) for doc_id, text in make_corpus()]
    deduped_df = dedupe_lines(
        frame(spark, "doc_id string, text string", records), batches=2
    )
    assert rows(deduped_df, *COLUMNS) == multiset(*brute_force(records, records))


def test_drops_only_documents_emptied_by_dedup(spark, as_if_large):
    boilerplate = random_text(10, "shared")
    records = [
        (1, None),
        (2, ""),
        (3, f"own\n{boilerplate}"),
        *((doc_id, f"{boilerplate}\n") for doc_id in range(4, 3000)),
    ]
    deduped_df = apply_deduped_text(
        dedupe_lines(make_documents(spark, records), batches=2)
    )
    assert rows(deduped_df, "doc_id", "text") == multiset(
        (1, None), (2, ""), (3, "own"), (2999, f"{boilerplate}\n")
    )
    assert_extras_unchanged(deduped_df)


def test_report_matches_duckdb(spark, medium_dir):
    assert_tables_equal(
        boilerplate_lines(spark, medium_dir).toArrow(),
        run_duckdb_on_documents(medium_dir, BOILERPLATE_LINES_SQL),
    )


def test_empty_input(spark):
    assert dedupe_lines(make_documents(spark, []), batches=2).collect() == []
