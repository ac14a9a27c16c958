"""Test the language identification model's held-out accuracy, calibration, sparsity and edge-case handling."""

import random
import zlib
from dataclasses import replace
from math import log
from statistics import mean

import numpy as np
import pytest

from tests.helpers import multiset, frame, rows
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from tracklake.llm.language_id import TrainingConfig, train_language_model
from tracklake.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def snippets(medium_dir):
    """Sample labelled snippets short enough that their language is often ambiguous."""
    rng = random.Random(7)
    row_offsets = (
        (row, rng.randrange(len(row["text"])))
        for row in read_stored_rows(medium_dir) * 4
    )
    return [
        (row["text"][start : start + 10] + "a", row["lang"])
        for row, start in row_offsets
    ]


@pytest.fixture(scope="module")
def model(spark, snippets):
    invalid_examples = [(None, "xx"), ("123", "xx"), ("unlabelled", None)]
    return train_language_model(
        with_conflicting_columns(
            frame(spark, LABELLED_SCHEMA, snippets[:3000] + invalid_examples)
        )
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_stored_rows(medium_dir)}
    report = document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in report if row.held_out)
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in report)


def test_confidence_scores_are_calibrated(spark, model, snippets):
    held_out = snippets[3000:]

    def evaluate(candidate):
        predictions = candidate.predict(
            make_documents(spark, enumerate(text for text, _ in held_out))
        ).collect()
        return [
            (row.score, row.lang_pred == held_out[row.doc_id][1]) for row in predictions
        ]

    def log_loss(results):
        return -mean(
            log(score if correct else 1 - score + 1e-12) for score, correct in results
        )

    results = evaluate(model)
    assert mean(score for score, _ in results) == pytest.approx(
        mean(correct for _, correct in results), abs=0.04
    )
    assert all(
        log_loss(results)
        < log_loss(evaluate(replace(model, temperature=model.temperature * factor)))
        for factor in (0.5, 2)
    )


def test_l1_penalty_produces_sparse_weights(spark, model, snippets):
    sparse_model = train_language_model(
        frame(spark, LABELLED_SCHEMA, snippets[:3000]), TrainingConfig(l1=0.5)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 4
    )


def test_edge_case_rows_and_non_alphabetic_text(spark, model):
    assert model.languages == ("de", "en", "es", "fr")
    records = [*edge_case_rows(), (20, "12 + 3 = 😀"), (21, "日本語")]
    predictions_df = model.predict(make_documents(spark, records)).selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0"
    )
    undetermined = [not any(map(str.isalpha, text or "")) for _, text in records]
    assert rows(predictions_df) == multiset(
        *((row[0], flag, flag) for row, flag in zip(records, undetermined, strict=True))
    )
    assert model.predict(make_documents(spark, [])).collect() == []


def test_logits_are_independent_of_other_texts_in_batch(model):
    assert model.logits([b"der", b"the end", b""])[1] == pytest.approx(
        model.logits([b"the end"])[0]
    )


@pytest.mark.parametrize(
    ("examples", "answer"),
    [([], ("und", 0.0)), ([("one text", "xx")] * 3, ("xx", 1.0))],
)
def test_empty_or_single_class_training_data(spark, examples, answer):
    trained_model = train_language_model(frame(spark, LABELLED_SCHEMA, examples))
    assert trained_model.predict(make_documents(spark, [(1, "words")])).collect() == [
        (1, *answer)
    ]
