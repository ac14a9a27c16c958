"""Quality rules that reject short or repetitive documents.

A word-level suffix array is built for each document. An LCP (longest common prefix) interval corresponds to a
repeated substring, and the deepest interval containing a suffix gives the longest repeat starting there. Repeats
that also cannot be extended to the left are maximal. Their spans are merged, and thresholds apply to both the
fraction of words they cover and the length of the longest repeat. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    WHITE_SPACE,
    Columns,
    PackedTexts,
    map_text_chunks,
    reduce_segments,
    find_runs,
)

SYMBOL_CHARS = b"#*$%&|<>"
WINDOW_WORDS = 3

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_covered_words bigint, longest_repeat bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, measured in words.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of them in
    repeated trigrams. In addition, maximal repeats of at least ``min_repeat`` words may cover at most the
    fraction ``max_covered`` of the text, and none may be longer than ``max_repeat``.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 5
    max_covered: float = 0.4
    max_repeat: int = 200

    def __post_init__(self) -> None:
        if self.min_repeat < 2:
            raise ValueError("A repeat has at least two words.")


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row independently and return ``doc_id``, the metrics below, ``base_failed`` and ``kept``.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    - ``n_symbols``: occurrences of characters in ``SYMBOL_CHARS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once, including its first occurrence.
    - ``n_covered_words``, ``longest_repeat``: words covered by maximal repeats of at least ``rules.min_repeat``
      words, and the length of the longest such repeat. Occurrences may overlap.

    Null and empty texts get 0 for every metric and fail as too short. Null and duplicate ids are passed through.
    """
    return _with_quality(documents.select("doc_id", "text"), rules).select(
        "document.doc_id", "quality.*"
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    return _with_quality(documents, rules).where("quality.kept").select("document.*")


def _with_quality(documents: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = map_text_chunks(
        partial(_compute_metrics, min_repeat=rules.min_repeat), _METRICS_SCHEMA
    )
    with_metrics = documents.select(
        struct("*").alias("document"), metrics.alias("quality")
    )
    return with_metrics.withColumn(
        "quality", _with_quality_flags(col("quality"), rules)
    )


def _with_quality_flags(quality: Column, rules: QualityRules) -> Column:
    n_words = quality["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * quality["n_repeat_words"] > rules.max_window_percent * n_words
    )
    repetition_passed = (quality["n_covered_words"] <= rules.max_covered * n_words) & (
        quality["longest_repeat"] <= rules.max_repeat
    )
    return quality.withField("base_failed", base_failed).withField(
        "kept", ~base_failed & repetition_passed
    )


def _compute_metrics(texts: list[bytes], min_repeat: int) -> Columns:
    words, bounds = PackedTexts(texts).words()
    word_counts = np.diff(bounds)
    # Salt the words per text so that a single suffix array can cover the whole chunk.
    symbols = words + np.repeat(
        np.arange(len(texts), dtype=np.uint64) * GOLDEN_GAMMA, word_counts
    )
    starts, lengths = maximal_repeats(symbols)

    def count_covered_words(min_length: int) -> np.ndarray:
        begin = starts[lengths >= min_length]
        end = (starts + lengths)[lengths >= min_length]
        end[:-1] = np.minimum(end[:-1], begin[1:])
        return reduce_segments(np.add, end - begin, np.searchsorted(begin, bounds))

    return {
        "n_words": word_counts,
        "word_chars": [
            len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATIONS))
            for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOL_CHARS)) for text in texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": count_covered_words(WINDOW_WORDS),
        "n_covered_words": count_covered_words(min_repeat),
        "longest_repeat": reduce_segments(
            np.maximum,
            lengths * (lengths >= min_repeat),
            np.searchsorted(starts, bounds),
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths, in order, of repeats of two or more symbols not contained in a longer repeat."""
    suffix_array, ranks = _suffix_array(symbols)
    bigram_ranks = ranks[min(1, len(ranks) - 1)][suffix_array]
    match_idx = np.flatnonzero(bigram_ranks[1:] == bigram_ranks[:-1])
    left = suffix_array[match_idx]
    right = suffix_array[match_idx + 1]
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        lcp += (ranks[level][left + lcp] == ranks[level][right + lcp]) * (1 << level)
    max_lcp = np.zeros(len(symbols), np.int64)
    max_lcp[left] = lcp
    max_lcp[right] = np.maximum(max_lcp[right], lcp)
    starts = np.flatnonzero((max_lcp > 0) & (np.diff(max_lcp, prepend=0) >= 0))
    return starts, max_lcp[starts]


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the ranks for prefix lengths 1, 2, 4, etc. Each round re-sorts only the ties."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.full(size + 1, size, np.int32)
    ranks: list[np.ndarray] = []
    while True:
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied[key_order]]
        starts, lengths = find_runs(keys[key_order])
        rank[suffixes] = np.repeat(tied[starts], lengths)
        ranks.append(rank.copy())
        tied = tied[np.repeat(lengths > 1, lengths)]
        if not len(tied):
            return suffix_array, ranks
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32
            | rank[suffixes + 2 ** (len(ranks) - 1)]
        )
