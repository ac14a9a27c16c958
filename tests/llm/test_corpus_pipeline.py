"""Test end to end that every pipeline stage is applied and clean documents are preserved."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import arrow_table
from tests.llm.corpora import edge_case_rows, random_text
from tracklake.llm.corpus import CORPUS_SCHEMAS
from tracklake.sources.tables import table_path


def run(spark, data_dir, documents, benchmark_items):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": -1} for doc_id, text in documents
    ]
    for name, table_rows in (
        ("documents", records),
        ("benchmark", list(enumerate(benchmark_items))),
    ):
        pq.write_table(
            arrow_table(CORPUS_SCHEMAS[name], table_rows),
            table_path(str(data_dir), name),
        )
    result_df = corpus_pipeline.run(spark, str(data_dir))
    assert result_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    return result_df.collect()


def test_removes_low_quality_text_boilerplate_duplicates_and_leaks(spark, tmp_path):
    footer = random_text(12, "footer")
    item = "\n".join(
        random_text(15, part) for part in ("question", "choices", "answer")
    )
    clean_texts = {doc_id: random_text(150, doc_id) for doc_id in range(100, 120)}
    documents = [
        *((doc_id, f"{text}\n{footer}") for doc_id, text in clean_texts.items()),
        (50, "spam " * 200),
        *(
            (doc_id, f"{random_text(50, doc_id)} {item} {random_text(50, -doc_id)}")
            for doc_id in range(51, 60)
        ),
        (200, f"{clean_texts[100]} with a new end"),
        *edge_case_rows(),
    ]
    output_rows = run(spark, tmp_path, documents, [item])
    valid_edge_cases = {
        row for row in edge_case_rows() if len((row[1] or "").split()) >= 50
    }
    expected = clean_texts | {119: f"{clean_texts[119]}\n{footer}"}
    assert sorted(
        (str(row.doc_id), row.text) for row in output_rows if row["copy"] == 1
    ) == sorted(
        (str(doc_id), text) for doc_id, text in [*expected.items(), *valid_edge_cases]
    )
    assert {row["copy"] for row in output_rows} == {1, 2}
    assert all(row.n_chars == len(row.text) for row in output_rows)


def test_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
