"""Allow or block pages by URL using rules, with a gradient-boosted tree classifier as the fallback.

The classifier uses only lexical features and URL suffix statistics. Everything runs as built-in Spark
expressions or Spark ML; no URL is processed in Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tracklake.sources.scratch import ScratchTable, materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate unwanted sites: adult content, gambling, drug spam, advertising and abuse.
UNWANTED_WORDS = (
    *("adult", "escort", "hentai", "nsfw", "porn", "sex", "xxx"),
    *("bet", "bets", "betting", "casino", "gambling", "jackpot", "poker", "slots"),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "popunder", "tracker"),
    *("keygen", "malware", "phishing", "scam", "spam", "warez"),
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_PATTERNS = {
    "domain": ("host", r"\.([^.:]++)(?::\d*+)?\z"),
    "extension": ("path", r"\.(\w{1,5})\z"),
}

# Pseudo-count used to smooth each suffix's block rate towards the overall block rate.
_PRIOR_URL_COUNT = 20


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree classifier and the suffix statistics it was trained with.

    If the training data lacks either class, ``trees`` is None and every URL scores the overall ``block_rate``.
    """

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None

    def with_scores(self, urls: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that ``url`` should be blocked."""
        if self.trees is None:
            return urls.withColumn("score", lit(self.block_rate))
        scored = self.trees.transform(
            _build_features(urls, self.suffixes, self.block_rate)
        )
        row = col("row").withField("score", vector_to_array("probability")[1])
        return scored.select(row.alias("row")).select("row.*")


def weak_labels(urls: DataFrame, keywords: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Generate weak labels for unlabelled URLs: a ``url`` is ``blocked`` if its host contains one of ``keywords``.

    Keywords must match a whole run of the letters a-z. A URL that is null or has no host gets a null label.
    """
    has_keyword = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(keywords)).cast("array<string>")
    )
    return urls.select("url", *url_parts()).select(
        "url", when(col("host") != "", has_keyword).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    num_trees: int = 15,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``, ignoring rows where either is null.

    Suffix statistics cover all distinct labelled URLs. The classifier is fitted on the ``max_examples`` URLs
    with the smallest hashes. A URL with conflicting labels counts as blocked.
    """
    deduplicated = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").cast("int").alias("label"))
    )
    with ScratchTable(deduplicated, block_rate=avg("label")) as urls:
        block_rate = urls.aggregates["block_rate"] or 0.0
        parsed = _with_suffixes(urls.frame.select("label", *url_parts()))
        by_suffix = parsed.unpivot(
            "label", [*_SUFFIX_PATTERNS], "kind", "suffix"
        ).groupBy("kind", "suffix")
        suffix_stats = materialize(
            by_suffix.agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
        )
        if block_rate in (0, 1):
            return UrlModel(suffix_stats, block_rate, None)
        sample_key = xxhash64(lit(seed), "url") / 2.0**64 + 0.5
        sample = (
            urls.frame.where(sample_key <= 2.0 * max_examples / urls.rows)
            .orderBy(sample_key)
            .limit(max_examples)
        )
        with ScratchTable(
            _build_features(sample, suffix_stats, block_rate).select(
                "features", "row.label"
            )
        ) as examples:
            classifier = GBTClassifier(
                maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
            )
            return UrlModel(suffix_stats, block_rate, classifier.fit(examples.frame))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Apply ``match_rules`` and add the model's ``score``. Unmatched URLs scoring above ``threshold`` are blocked."""
    model_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return model.with_scores(match_rules(pages, rules)).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host`` and ``path``, plus ``rule`` and ``verdict`` if a rule matches.

    The longest matching rule applies, with ties broken by rule order. A URL that is null or has no ``://`` gets an
    empty host and path. Other columns are not read, and null and duplicate ids are preserved.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = pages.select("page_id", "url", *url_parts())
    return parsed.select(
        "page_id",
        "url",
        "host",
        "path",
        best_match[0].alias("rule"),
        best_match[1].alias("verdict"),
    )


def url_parts() -> list[Column]:
    """Parse the ``url`` column into ``host`` (A-Z lower-cased), ``path`` and ``query``; missing parts are empty."""
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        query.alias("query"),
    ]


def lexical_features() -> dict[str, Column]:
    """Return numeric feature expressions over the ``url``, ``host``, ``path`` and ``query`` columns."""

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / greatest(length(column), lit(1))

    return {
        **{f"{part}_length": length(part) for part in ("url", "host", "path", "query")},
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "parameters": count_matches("query", "[^&;]+"),
        "valued_parameters": count_matches("query", "=[^&;]+"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
    }


def _entropy(column: str) -> Column:
    """Compute Shannon entropy in bits per character. Non-ASCII counts as one symbol to bound passes over long URLs."""
    distinct_chars_sql = "array_remove(array_distinct(split(text, '')), '')"
    frequency_sql = "(1 - length(replace(text, letter)) / length(text))"
    entropy_sql = f"aggregate({distinct_chars_sql}, 0d, (sum, letter) -> sum - {frequency_sql} * log2({frequency_sql}))"
    return expr(
        f"transform(array(regexp_replace({column}, '[^ -~]', '~')), text -> {entropy_sql})[0]"
    )


def _with_suffixes(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {
            kind: regexp_extract(part, pattern, 1)
            for kind, (part, pattern) in _SUFFIX_PATTERNS.items()
        }
    )


def _build_features(
    urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``features`` vector."""
    parsed = urls.select(
        struct("*").alias("row"), coalesce("url", lit("")).alias("url"), *url_parts()
    )
    enriched = _with_suffixes(parsed)
    features = list(lexical_features().values())
    smoothed_rate = (col("blocked") + _PRIOR_URL_COUNT * block_rate) / (
        col("urls") + _PRIOR_URL_COUNT
    )
    for kind in _SUFFIX_PATTERNS:
        kind_stats = suffix_stats.where(col("kind") == kind).select(
            "suffix", smoothed_rate, "urls"
        )
        enriched = enriched.join(
            kind_stats.toDF(kind, f"{kind}_rate", f"{kind}_urls"), kind, "left"
        )
        features += [
            coalesce(f"{kind}_rate", lit(block_rate)),
            coalesce(f"{kind}_urls", lit(0)),
        ]
    return enriched.select(
        "row", array_to_vector(array(*features).cast("array<double>")).alias("features")
    )
