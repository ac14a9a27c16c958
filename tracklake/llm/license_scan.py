"""Detect license notices with an exact set-containment join between text blocks and templates.

Tokens are word bigrams, so matching depends on wording but ignores line breaks and comment markers. Blocks are
twice as long as the longest template and overlap by half, so every template-length passage fits within one
block. Tokens are ordered by ascending block frequency across the corpus, and the join uses the prefix, length
and positional filters of Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
The filters produce no false negatives. Only the caller-supplied templates are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    collect_list,
    explode,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from tracklake.llm.arrays import (
    ASCII_SEPARATORS,
    GOLDEN_GAMMA,
    Columns,
    KeyTable,
    PackedTexts,
    map_text_chunks,
    to_list_array,
    find_runs,
)
from tracklake.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tracklake.sources.scratch import materialize

_SCAN_SCHEMA = (
    "n_words bigint, mentions array<struct<word: bigint, label: string>>, "
    "blocks array<struct<word: bigint, tokens: array<int>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``mentions``, ``matches`` and ``labels`` for each input row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0.

    - ``mentions``: the starting ``word`` index and ``label`` of each occurrence of one of ``phrases``.
    - ``matches``: each block containing at least ``percent`` of a template's tokens, with the block's starting
      ``word`` index, the ``template`` index in ``templates``, its ``label`` and the ``containment``.
    - ``labels``: the sorted, distinct labels of the mentions and of the best matches in each family.

    All three are empty for a null or empty text. Rows are scanned independently, regardless of their ID.
    """
    template_words = [_hash_words(template.text) for template in templates]
    patterns = [(_hash_words(phrase), label) for phrase, label in phrases.items()]
    if (
        min(map(len, template_words), default=0) < 2
        or not all(len(words) for words, _ in patterns)
        or not 0 < percent <= 100
    ):
        raise ValueError(
            "Templates need two words, phrases one, and the containment is 1 to 100 percent."
        )
    vocabulary = np.unique(
        np.concatenate([_hash_bigrams(words) for words in template_words])
    )
    token_sets = [
        np.searchsorted(vocabulary, np.unique(_hash_bigrams(words)))
        for words in template_words
    ]
    scan = map_text_chunks(
        partial(
            _scan_texts, patterns, KeyTable(vocabulary), max(map(len, template_words))
        ),
        _SCAN_SCHEMA,
    )
    keyed_df = documents.select(
        monotonically_increasing_id().alias("row"), "doc_id", scan.alias("read")
    )
    scanned_df = materialize(keyed_df.select("row", "doc_id", "read.*"))

    blocks = scanned_df.select("row", inline("blocks"))
    matches = _containment_join(
        blocks,
        templates,
        token_sets,
        _rank_tokens_by_rarity(blocks, len(vocabulary)),
        percent,
    )
    match_list = collect_list(struct("word", "template", "label", "containment"))
    family_matches = matches.groupBy("row", "family").agg(
        match_list.alias("found"), F.max("containment").alias("best")
    )
    row_matches = family_matches.groupBy("row").agg(
        expr("sort_array(flatten(collect_list(found))) AS matches"),
        expr(
            "flatten(collect_list(filter(found, match -> match.containment = best).label)) AS labels"
        ),
    )
    return scanned_df.join(row_matches, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "mentions",
        "coalesce(matches, array()) AS matches",
        "sort_array(array_union(mentions.label, coalesce(labels, array()))) AS labels",
    )


def _rank_tokens_by_rarity(blocks: DataFrame, vocab_size: int) -> np.ndarray:
    """Rank template tokens by ascending block frequency. Collects one count per token to the driver."""
    frequency = np.zeros(vocab_size, np.int64)
    for token, block_count in (
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    ):
        frequency[token] = block_count
    return np.argsort(np.argsort(frequency, stable=True))


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[LicenseTemplate],
    token_sets: list[np.ndarray],
    ranks: np.ndarray,
    percent: int,
) -> DataFrame:
    """Return each matching (block, template) pair once, joined on its first shared token."""
    prefixes = []
    for template_id, (template, tokens) in enumerate(
        zip(templates, token_sets, strict=True)
    ):
        ranked_tokens = np.sort(ranks[tokens]).tolist()
        min_overlap = -(-percent * len(ranked_tokens) // 100)
        metadata = {
            "template": template_id,
            "label": template.label,
            "family": template.family or f"#{template_id}",
        }
        for pos, token in enumerate(
            ranked_tokens[: len(ranked_tokens) - min_overlap + 1]
        ):
            prefixes.append(
                metadata
                | {
                    "token": token,
                    "before": pos,
                    "wording": ranked_tokens,
                    "needed": min_overlap,
                }
            )
    prefix_index = broadcast(
        blocks.sparkSession.createDataFrame(pa.Table.from_pylist(prefixes))
    )
    min_tokens = min(prefix["needed"] for prefix in prefixes)

    rank_lookup = from_json(lit(str(ranks.tolist())), "array<bigint>")
    candidates = blocks.where(size("tokens") >= min_tokens)
    candidates = candidates.withColumn(
        "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
    )
    prefix = F.slice("tokens", 1, size("tokens") - min_tokens + 1)
    return (
        candidates.select("*", posexplode(prefix).alias("place", "token"))
        .join(prefix_index, "token")
        .where("size(tokens) >= needed")
        .where("least(size(tokens) - place, size(wording) - before) >= needed")
        .where("NOT arrays_overlap(slice(tokens, 1, place), slice(wording, 1, before))")
        .withColumn("shared", size(array_intersect("tokens", "wording")))
        .where("shared >= needed")
        .selectExpr(
            "row",
            "word",
            "template",
            "label",
            "family",
            "shared / size(wording) AS containment",
        )
    )


def _hash_words(text: str) -> np.ndarray:
    return PackedTexts([text.encode().lower()]).words(ASCII_SEPARATORS)[0]


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return words[:-1] * GOLDEN_GAMMA + words[1:]


def _scan_texts(
    phrases: list[tuple[np.ndarray, str]],
    vocabulary: KeyTable,
    stride: int,
    texts: list[bytes],
) -> Columns:
    words, bounds = PackedTexts([text.lower() for text in texts]).words(
        ASCII_SEPARATORS
    )
    return {
        "n_words": np.diff(bounds),
        "mentions": _find_mentions(words, bounds, phrases),
        "blocks": _build_blocks(words, bounds, vocabulary, stride),
    }


def _find_mentions(
    words: np.ndarray, bounds: np.ndarray, phrases: list[tuple[np.ndarray, str]]
) -> list[list[tuple]]:
    mentions: list[list[tuple]] = [[] for _ in bounds[1:]]
    for phrase, label in phrases:
        starts = np.flatnonzero(words == phrase[0])
        for offset, word in enumerate(phrase[1:], 1):
            starts = starts[words.take(starts + offset, mode="clip") == word]
        for start, text_idx in zip(
            starts, np.searchsorted(bounds, starts, "right") - 1, strict=True
        ):
            if start + len(phrase) <= bounds[text_idx + 1]:
                mentions[text_idx].append((start - bounds[text_idx], label))
    return [sorted(text_mentions) for text_mentions in mentions]


def _build_blocks(
    words: np.ndarray, bounds: np.ndarray, vocabulary: KeyTable, stride: int
) -> pa.ListArray:
    """Return each text's blocks with their distinct template tokens. Other tokens cannot affect containment."""
    start, token_id = vocabulary.find(_hash_bigrams(words))
    text_idx = np.searchsorted(bounds, start, "right") - 1
    entries = np.column_stack(
        [text_idx, (start - bounds[text_idx]) // stride, token_id]
    )[start + 1 < bounds[text_idx + 1]]
    prev_block_entries = entries[entries[:, 1] > 0] - [0, 1, 0]
    text_idx, block_idx, token_id = np.unique(
        np.concatenate([entries, prev_block_entries]), axis=0
    ).T
    block_starts, _ = find_runs(text_idx, block_idx)
    tokens = to_list_array(
        token_id.astype(np.int32), np.append(block_starts, len(token_id))
    )
    blocks = pa.StructArray.from_arrays(
        [block_idx[block_starts] * stride, tokens], ["word", "tokens"]
    )
    return to_list_array(
        blocks, np.searchsorted(text_idx[block_starts], np.arange(len(bounds)))
    )
