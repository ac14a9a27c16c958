"""Test the license scan's containment join against a brute-force comparison of all blocks and templates."""

import random
import re
from itertools import pairwise

import pytest

from tests.helpers import multiset, rows
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    edge_case_rows,
    random_text,
    read_stored_rows,
)
from tracklake.llm.license_scan import scan_licenses
from tracklake.llm.license_templates import PHRASES, TEMPLATES
from tracklake.llm.queries import license_notices


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(doc_id, text, percent):
    stride = max(len(words(template.text)) for template in TEMPLATES)
    bigrams = list(pairwise(words(text)))
    for template_id, template in enumerate(TEMPLATES):
        template_bigrams = set(pairwise(words(template.text)))
        for start in range(0, len(bigrams), stride):
            overlap = len(
                template_bigrams.intersection(bigrams[start : start + 2 * stride])
            )
            if 100 * overlap >= percent * len(template_bigrams):
                yield doc_id, start, template_id, template.label, overlap / len(
                    template_bigrams
                )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)

    def make_noisy_notice():
        noise_rate = rng.choice([0, 0.05, 0.2])
        tokens = (
            word if rng.random() > noise_rate else "x"
            for word in rng.choice(TEMPLATES).text.split()
        )
        return f"{random_text(rng.randint(0, 60), rng.random())} {' '.join(tokens)} "

    records = [
        (doc_id, "".join(make_noisy_notice() for _ in range(doc_id % 4)))
        for doc_id in range(200)
    ]
    matches_df = scan_licenses(
        make_documents(spark, records), percent=percent
    ).selectExpr("doc_id", "inline(matches)")
    assert rows(matches_df) == multiset(
        *(match for row in records for match in brute_force(*row, percent))
    )


def test_labels_for_wrapped_notices_similar_licenses_and_edge_cases(spark):
    expected_labels = {
        "/* Redistribution and use in source\n * and binary forms, with or without\n * changes, are permitted "
        "provided that the following conditions are met */": "bsd",
        "Licensed under CC BY-NC-SA 4.0. ALL RIGHTS RESERVED": "all-rights-reserved,cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "it ends with MIT": "",
        "license opens the next": "",
    }
    records = [*enumerate(expected_labels, 100), *edge_case_rows()]
    result_df = scan_licenses(make_documents(spark, records)).selectExpr(
        "doc_id", "array_join(labels, ',')"
    )
    assert rows(result_df) == multiset(
        *((doc_id, expected_labels.get(text, "")) for doc_id, text in records)
    )


def test_empty_input_and_null_text(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert scan_licenses(make_documents(spark, [(1, None)])).collect() == [
        (1, 0, [], [], [])
    ]


def test_report_matches_reference_phrase_search(spark, medium_dir):
    tokens_by_doc = {
        row["doc_id"]: words(row["text"]) for row in read_stored_rows(medium_dir)
    }
    report = license_notices(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(tokens_by_doc)
    for row in report:
        tokens = tokens_by_doc[row.doc_id]
        ngrams = (
            (start, " ".join(tokens[start : start + n]))
            for n in (2, 3)
            for start in range(len(tokens) - n + 1)
        )
        labels_by_offset = {
            start: PHRASES[ngram] for start, ngram in ngrams if ngram in PHRASES
        }
        assert row[1:5] == (
            len(tokens),
            len(labels_by_offset),
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row.labels.split(","))
        assert row.score == 0 or 0.8 <= row.score <= 1
