"""Credential detection in prose, source code and configuration.

Three fixed regex patterns detect the simple cases. In addition, a lexer parses assignments in common syntaxes
into a name and its literals. References to earlier assignments are resolved, so a value is also scored against
any sensitive names it later propagates to. Documents are scanned independently, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tracklake.llm.arrays import Columns, map_text_chunks
from tracklake.llm.assignments import (
    ASSIGNMENT_PREFILTER,
    WORDS_OR_CODE,
    Assignment,
    parse_assignments,
)

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Kind -> (regex, minimum secret length). The secret is the last capture group, or the whole match if there is none.
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Confidence that a name holds a secret, based on its suffix after conversion to snake_case.
NAME_WEIGHTS = (
    (
        re.compile(
            r"(pass(word|wd|phrase)|secret|(api|access|private|secret|signing|master)_?key)$"
        ),
        1.0,
    ),
    (
        re.compile(r"(token|credentials?|authorization|(^|_)(pwd|pass|auth|bearer))$"),
        0.9,
    ),
    (re.compile(r"(^|_)(key|salt|dsn|cookie|signature)$"), 0.55),
)
PLACEHOLDER_PATTERN = re.compile(
    r"(?i)change_?me|example|placeholder|redacted|dummy|^your[ _-]|^[<{%$].*[>})]$|^(.)\1*+$"
)

_MIN_LITERAL_LENGTH = 6
_HIGH_ENTROPY_BITS = 64

_PREFILTER_PATTERN = ASSIGNMENT_PREFILTER + "|AKIA|[0-9a-f]{24}"


class Secret(NamedTuple):
    """A detected secret. See ``scan_secrets`` for field descriptions."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float


def scan_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each input row, with secrets sorted by start, then in ``KINDS`` order.

    Each secret has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``value_start`` and a ``score``.
    Fixed-pattern findings score 1 and span the whole match, which may begin with a name; the range to redact is
    ``value_start`` to ``end``. A ``literal`` is assigned directly to a sensitive name, while a ``propagated`` value
    reaches it through other names. Both span the unquoted value and are reported if they score at least
    ``min_score``, unless a fixed pattern already matched the full value. Null and empty texts have no secrets.
    Null and duplicate ids are passed through.
    """
    schema = "secrets array<struct<kind: string, start: int, end: int, value_start: int, score: double>>"
    return documents.select(
        "doc_id",
        map_text_chunks(partial(_scan, min_score), schema)["secrets"].alias("secrets"),
    )


def _scan(min_score: float, texts: list[bytes]) -> Columns:
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
    ).to_pylist()
    decoded = (
        text.decode(errors="replace") if is_candidate else ""
        for text, is_candidate in zip(texts, candidate_mask, strict=True)
    )
    return {
        "secrets": [find_secrets(text, min_score) if text else [] for text in decoded]
    }


def find_secrets(text: str, min_score: float = 0.5) -> list[Secret]:
    """Return the secrets detected in a single text."""
    findings = []
    for kind, (pattern, min_length) in PATTERNS.items():
        matches = (
            match
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        )
        findings += [
            Secret(kind, *match.span(), match.start(pattern.groups), 1.0)
            for match in matches
        ]
    end_by_start = dict(sorted((secret.value_start, secret.end) for secret in findings))
    propagated_weights: dict[Assignment, float] = {}
    # Names only refer to earlier assignments, so one reverse pass propagates each weight to all its sources.
    for assignment in reversed(list(parse_assignments(text))):
        direct_weight = _name_weight(assignment.name)
        weight = max(direct_weight, propagated_weights.get(assignment, 0.0))
        kind = "literal" if weight == direct_weight else "propagated"
        for source in assignment.sources:
            propagated_weights[source] = max(
                propagated_weights.get(source, 0.0), weight
            )
        for start, end in assignment.literals if weight else ():
            score = weight * _score_value(text[start:end])
            if score >= min_score and end > end_by_start.get(start, 0):
                end_by_start[start] = end
                findings.append(Secret(kind, start, end, start, score))
    return sorted(
        findings,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def _name_weight(name: str) -> float:
    normalized_name = (
        re.sub(r"(?<=[a-z])(?=[A-Z])|[.-]", "_", name).lower().rstrip("_0123456789")
    )
    return next(
        (
            weight
            for suffix_pattern, weight in NAME_WEIGHTS
            if suffix_pattern.search(normalized_name)
        ),
        0.0,
    )


def _score_value(value: str) -> float:
    """Score a value from 0.5 to 1 by character entropy, or 0 for short values, placeholders and sentences."""
    if (
        len(value) < _MIN_LITERAL_LENGTH
        or PLACEHOLDER_PATTERN.search(value)
        or (" " in value and WORDS_OR_CODE.fullmatch(value))
    ):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return 0.5 + 0.5 * min(entropy_bits / _HIGH_ENTROPY_BITS, 1.0)
