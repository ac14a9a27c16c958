"""Detect and remove documents that contain exact or near-exact copies of benchmark items.

Both sides are case-folded and stripped of ASCII whitespace and punctuation, and edit distance is measured on the
remaining UTF-8 bytes. The benchmark is split into blocks of bounded size. Each block becomes an ``EditIndex`` that
is sent to every task, so the search needs no shuffle. The corpus is scanned once per block and never written:
every block except the last materialises only its matches, which are joined back to the documents at the end.
"""

from __future__ import annotations

import logging
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    collect_set,
    explode,
    expr,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tracklake.llm.arrays import ASCII_SEPARATORS, Columns, map_text_chunks, encode_utf8
from tracklake.llm.corpus import row_key
from tracklake.llm.edit_search import PREFIX_BYTES, EditIndex
from tracklake.sources.scratch import ScratchTable, materialize

_RECALL_TRIALS = 1000
_MAX_WALKS = 16
_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class ContaminationRule:
    """Match thresholds and target recall for contamination detection.

    A match may have an edit distance of up to ``edit_percent`` of the item's length. Items shorter than ``min_bytes``
    are inconclusive and are ignored. Lines of at least ``min_line_bytes`` are also matched individually, because a
    question can leak without its answer and line deduplication can split quoted items.

    Exact copies are always found. Embeddings are added until recall reaches ``target_recall``, measured on copies
    of the items with the maximum allowed number of random edits. One index holds about ``block_bytes`` of
    items; a larger benchmark takes several passes.
    """

    edit_percent: int = 10
    min_bytes: int = 32
    min_line_bytes: int = 40
    target_recall: float = 0.99
    block_bytes: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edit_percent <= 10
            or min(self.min_bytes, self.min_line_bytes) < 4 * PREFIX_BYTES
        ):
            raise ValueError(
                f"At most 10 percent may be edited, and items need {4 * PREFIX_BYTES} bytes or more."
            )

    def passages(self, item: bytes) -> list[bytes]:
        """Return the item and its lines, normalised, filtered by minimum length and deduplicated."""
        candidates = [
            (item, self.min_bytes),
            *((line, self.min_line_bytes) for line in item.split(b"\n")),
        ]
        return sorted(
            {
                passage
                for text, min_length in candidates
                if len(passage := normalise(text)) >= min_length
            }
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each input row; a leak is an ``item_id`` with its minimum ``edits``.

    ``benchmark`` has ``item_id`` and ``text``. Every leak is verified, so there are no false positives. Null or empty
    text and an empty benchmark produce no leaks. Duplicate items are reported once, and identical texts with
    different ids once per id. Null and duplicate document ids are passed through.
    """
    return _with_leaks(documents.select("doc_id", "text"), benchmark, rule).select(
        "document.doc_id", "leaks"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    return (
        _with_leaks(documents, benchmark, rule)
        .where(size("leaks") == 0)
        .select("document.*")
    )


def _with_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    leaks_type = f"array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()}, edits: int>>"
    block_leaks = array().cast(leaks_type)
    prior_matches = []
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, rule)):
        if block_idx:
            # Materialise the previous block's matches first so a task holds only one index in memory at a time.
            matches = documents.select(row_key(), block_leaks.alias("found")).select(
                "key", explode("found").alias("leak")
            )
            prior_matches.append(materialize(matches))
        search = partial(_search, build_index(list(block), rule), list(block.values()))
        block_leaks = map_text_chunks(search, f"leaks {leaks_type}", _CHUNK_BYTES)[
            "leaks"
        ]
    result = documents.select(
        row_key(), struct("*").alias("document"), block_leaks.alias("leaks")
    )
    if prior_matches:
        prior_leaks = (
            reduce(DataFrame.union, prior_matches)
            .groupBy("key")
            .agg(collect_set("leak").alias("known"))
        )
        result = result.join(materialize(prior_leaks), "key", "left")
        result = result.withColumn(
            "leaks", sort_array(array_union("leaks", coalesce("known", "leaks")))
        )
        # Items that share an id may be in different blocks. Keep the closest match, which sorts first.
        dedup_expr = "filter(leaks, (leak, at) -> at = 0 OR NOT leak.item_id <=> get(leaks, at - 1).item_id)"
        result = result.withColumn("leaks", expr(dedup_expr))
    return result.select("document", sort_array("leaks").alias("leaks"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, rule: ContaminationRule
) -> Iterator[dict[bytes, list]]:
    """Yield a passage-to-item-ids mapping per block. Sizes the benchmark first, then collects one block at a time."""
    items = benchmark.select("item_id", encode_utf8().alias("text")).distinct()
    with ScratchTable(items, size=F.sum(length("text"))) as scratch:
        n_blocks = -(-(scratch.aggregates["size"] or 0) // rule.block_bytes)
        for block_idx in range(n_blocks):
            block_items = scratch.frame.where(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
            )
            block: dict[bytes, list] = {}
            for item_id, text in sorted(
                block_items.collect(), key=lambda row: row.text
            ):
                for passage in rule.passages(text):
                    block.setdefault(passage, []).append(item_id)
            if block:
                yield block


def normalise(text: bytes) -> bytes:
    """Case-fold the text and remove ASCII whitespace and punctuation."""
    return (
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(None, ASCII_SEPARATORS)
    )


def build_index(items: list[bytes], rule: ContaminationRule) -> EditIndex:
    """Index normalised items, doubling the number of walks until the target recall or ``_MAX_WALKS`` is reached."""
    max_edits = [len(item) * rule.edit_percent // 100 for item in items]
    rng = random.Random(rule.seed)
    sampled = rng.choices(range(len(items)), k=_RECALL_TRIALS)
    edited_copies = [
        _apply_random_edits(items[item], max_edits[item], rng) for item in sampled
    ]
    n_walks = 1
    while True:
        index = EditIndex(items, max_edits, n_walks, rule.seed)
        recall = (
            len(
                {
                    text
                    for text, item, _ in index.collisions(edited_copies)
                    if item == sampled[text]
                }
            )
            / _RECALL_TRIALS
        )
        if recall >= rule.target_recall:
            return index
        if n_walks == _MAX_WALKS:
            logging.getLogger(__name__).warning(
                "Edited copies of these items are found at a rate of %.3f.", recall
            )
            return index
        n_walks *= 2


def _apply_random_edits(item: bytes, n_edits: int, rng: random.Random) -> bytes:
    edited = bytearray(item)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[position : position + n_deleted] = rng.choices(item, k=n_inserted)
    return bytes(edited)


def _search(index: EditIndex, ids: list[list], texts: list[bytes]) -> Columns:
    def to_leaks(distances: dict[int, int]) -> list[tuple]:
        closest_last = sorted(distances, key=distances.get, reverse=True)
        return list(
            {
                item_id: distances[passage]
                for passage in closest_last
                for item_id in ids[passage]
            }.items()
        )

    return {
        "leaks": [
            to_leaks(distances)
            for distances in index.search([normalise(text) for text in texts])
        ]
    }
