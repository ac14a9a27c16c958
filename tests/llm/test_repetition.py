"""Test document quality metrics against a brute-force reference implementation."""

import random
from collections import Counter

from tests.helpers import multiset, rows
from tests.llm.corpora import (
    assert_extras_unchanged,
    make_documents,
    edge_case_rows,
    random_text,
    read_stored_rows,
    words,
)
from tracklake.llm.queries import document_quality
from tracklake.llm.repetition import assess_quality, filter_by_quality

COLUMNS = (
    *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_covered_words", "longest_repeat", "base_failed", "kept"),
)


def count_covered_words(tokens, n):
    ngrams = [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
    )


def longest_repeat(tokens):
    low, step = 0, 1
    while step:
        low, step = (
            (low + step, 2 * step)
            if count_covered_words(tokens, low + step)
            else (low, step // 2)
        )
    return low if low >= 5 else 0


def brute_force(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_words = len(tokens)
    n_repeat_words = count_covered_words(tokens, 3)
    n_covered_words = count_covered_words(tokens, 5)
    max_repeat_length = longest_repeat(tokens)
    base_failed = n_words < 50 or 100 * n_repeat_words > 50 * n_words
    counts = (
        sum(map(len, tokens)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    passed = (
        not base_failed
        and n_covered_words <= 0.4 * n_words
        and max_repeat_length <= 200
    )
    return (
        doc_id,
        n_words,
        *counts,
        n_repeat_words,
        n_covered_words,
        max_repeat_length,
        base_failed,
        passed,
    )


def test_metrics_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "A\v",
        "é|\r\n",
        "\n",
        "<long-word-one> ",
        "<long-word-two> ",
        "\xa0",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 9)], k=rng.randint(0, 150)))
        for _ in range(300)
    ]
    records = [*enumerate(texts), *edge_case_rows()]
    assert rows(assess_quality(make_documents(spark, records)), *COLUMNS) == multiset(
        *(brute_force(*row) for row in records)
    )


def test_repetition_thresholds_reject_documents_that_pass_base_rules(spark):
    def make_repetitive_text(repeat_length, n_words):
        return f"{random_text(repeat_length, 1)} {random_text(n_words - 2 * repeat_length, 2)} {random_text(repeat_length, 1)}"

    texts = [
        make_repetitive_text(20, 100),
        make_repetitive_text(21, 100),
        make_repetitive_text(200, 2000),
        make_repetitive_text(201, 2000),
        random_text(50, 3),
    ]
    docs_df = make_documents(spark, enumerate([*texts, random_text(49, 3)]))
    assert rows(assess_quality(docs_df).where("base_failed"), "doc_id") == multiset(
        (5,)
    )
    assert rows(filter_by_quality(docs_df), "doc_id") == multiset((0,), (2,), (4,))
    assert_extras_unchanged(filter_by_quality(docs_df))


def test_empty_input_and_null_text(spark):
    assert assess_quality(make_documents(spark, [])).collect() == []
    assert rows(
        assess_quality(make_documents(spark, [(1, None)])), *COLUMNS
    ) == multiset(brute_force(1, None))


def test_report_matches_brute_force(spark, small_dir):
    expected = (
        brute_force(row["doc_id"], row["text"]) for row in read_stored_rows(small_dir)
    )
    assert rows(document_quality(spark, small_dir), *COLUMNS) == multiset(*expected)
