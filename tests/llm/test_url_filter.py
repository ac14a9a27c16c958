"""Tests for URL filter rules, features and held-out accuracy. All URLs are synthetic."""

import random
import re
from math import log2

import pytest

from tests.helpers import multiset, frame, rows
from tests.llm.corpora import random_text, read_stored_rows, with_conflicting_columns
from tracklake.llm.queries import URL_RULES, url_verdicts
from tracklake.llm.url_filter import (
    UNWANTED_WORDS,
    filter_urls,
    lexical_features,
    match_rules,
    train_url_model,
    url_parts,
    weak_labels,
)

LABELLED_SCHEMA = "url string, blocked boolean"
CASES = {
    "http://WWW.Example.com/en/1?x#y": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, None),
    "x://É.net/fr/a\nb://c.com/": ("É.net", "/fr/a\nb://c.com/", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, None),
    "http://a.org/" + "é9" * 50_000: ("a.org", "/" + "é9" * 50_000, None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return with_conflicting_columns(
        frame(spark, "page_id bigint, url string", [(None, url) for url in urls])
    )


def make_labelled_urls(count, seed):
    """Yield (url, blocked) pairs, blocking random hex hosts, URLs with over two query parameters and the .invalid TLD."""
    rng = random.Random(seed)
    for _ in range(count):
        host = (
            f"{rng.getrandbits(60):x}"
            if (is_hex_host := rng.random() < 0.2)
            else random_text(1, rng.random())
        )
        tld = rng.choice(["test", "test", "example", "invalid"])
        param_count = rng.choice([0, 0, 1, 2, 5])
        url = f"https://{host}.{tld}/{random_text(1, rng.random())}?" + "&".join(
            ["a=b"] * param_count
        )
        yield url, is_hex_host or param_count > 2 or tld == "invalid"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        *make_labelled_urls(1500, 1),
        (None, True),
        ("http://unlabelled.test/", None),
    ]
    return train_url_model(
        with_conflicting_columns(frame(spark, LABELLED_SCHEMA, examples)),
        max_examples=1000,
    )


def test_longest_matching_rule_takes_precedence(spark):
    matched_df = match_rules(pages(spark, CASES), URL_RULES)
    assert rows(matched_df, "url", "host", "path", "rule", "verdict") == multiset(
        *((url, *row) for url, row in CASES.items())
    )


def test_lexical_features(spark):
    parsed_df = frame(spark, "url string", [("x://a-1.a-1./p/q?k=1&m#f",)]).select(
        "url", *url_parts()
    )
    features = parsed_df.withColumns(lexical_features()).first()
    assert (
        features.url_length,
        features.host_depth,
        features.path_depth,
        features.host_hyphens,
    ) == (24, 2, 2, 2)
    assert (
        features.parameters,
        features.valued_parameters,
        features.host_digit_ratio,
    ) == (2, 1, 0.25)
    assert features.host_entropy == pytest.approx(log2(4))


def test_weak_labels_match_whole_words_in_host(spark):
    expected = {
        "http://My-CASINO7.test/": True,
        "http://essex-roads.test/poker": False,
        "casino": None,
        None: None,
    }
    assert rows(weak_labels(pages(spark, expected))) == multiset(*expected.items())


def test_model_accuracy_on_held_out_urls(spark, model):
    scored_df = model.with_scores(
        frame(spark, LABELLED_SCHEMA, list(make_labelled_urls(500, 2)))
    )
    assert scored_df.where("blocked = (score > 0.5)").count() >= 490


def test_rules_override_model_and_edge_case_urls_get_verdicts(spark, model):
    result = filter_urls(pages(spark, [*CASES, *CASES]), URL_RULES, model).collect()
    assert len(result) == 2 * len(CASES)
    assert all(
        row.verdict == (CASES[row.url][3] or ("block" if row.score > 0.5 else "allow"))
        for row in result
    )
    assert filter_urls(pages(spark, []), URL_RULES, model).collect() == []


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], "allow"), ([("http://a.test/", True)], "block")]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, examples, verdict
):
    verdicts_df = filter_urls(
        pages(spark, ["http://b.test/"]),
        [],
        train_url_model(frame(spark, LABELLED_SCHEMA, examples)),
    )
    assert rows(verdicts_df, "verdict") == multiset((verdict,))


def test_report_classifies_every_page(spark, medium_dir):
    report = url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in report) == sorted(
        row["page_id"] for row in read_stored_rows(medium_dir, "pages")
    )
    assert {row.verdict for row in report} == {"allow", "block"}
    unmatched_rows = [row for row in report if row.rule is None]
    expected_blocked_ids = {
        row.page_id
        for row in unmatched_rows
        if set(re.findall("[a-z]+", row.host)) & set(UNWANTED_WORDS)
    }
    assert {
        row.page_id for row in unmatched_rows if row.verdict == "block"
    } == expected_blocked_ids
    assert 0 < len(expected_blocked_ids) < 0.2 * len(unmatched_rows)
