"""Remove long repeated byte substrings from a corpus using a distributed suffix array.

Suffixes are ranked by prefix doubling with discarding (Dementiev et al., "Better external memory suffix array
construction", 2008): Spark sorts pairs of a position's rank and the rank at an increasing offset, assigns equal
pairs the same new rank and discards unique positions, until the remaining ones reach the length threshold.

One row per byte would take dozens of times the corpus size in each round, so the suffix array is sparse:

1. *Anchors* are the minimizers of a text, so identical strings have anchors at the same offsets. They split the
   text into *phrases* of about 30 bytes, whose fingerprints are the initial ranks. Rank offsets count phrases.
2. Each window of ``min_bytes`` is assigned to the minimizer of its leading bytes. The phrases contained in all of
   an anchor's windows form its *stem*, and the anchor reaches the threshold once its rank covers the stem.
3. Two windows are equal if their stems have the same rank and the bytes on either side, the *flanks*, match. A
   final sort of the remaining ranks with their flanks therefore resolves duplicates at byte granularity.

All sorts use range partitioning with the position as the last key, which avoids skew however common a passage
is. Fingerprints are 64-bit, and a collision only matters between windows that otherwise match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    PackedTexts,
    iter_chunks,
    offsets,
    concat_ranges,
    find_runs,
    mix64,
    encode_utf8,
)
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import ScratchTable, materialize

_POSITION_SCHEMA = "row bigint, place int, stem int"
_CHUNK_BYTES = 1 << 16


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    spacing: int | None = None,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove repeated substrings and return ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes per input row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes`` substring that also occurs elsewhere, in
    the same document or another, so no occurrence is retained. Occurrences are matched on the original input and
    may overlap, but never cross documents. ``spans`` holds the maximal removed ranges as ``start`` and exclusive
    ``end``. ``kept`` is binary because a span can end mid-character. With ``whole_characters``, such characters
    are removed entirely, so ``kept`` can be cast to a string and used for training.

    Null, empty and short texts are unchanged. Ids are ignored: a duplicate row counts as another occurrence.
    ``spacing`` is the maximum distance between anchors. It only affects performance; at 1, every byte is sorted.
    """
    sampling = _MinimizerSampler.of(min_bytes, spacing)
    indexed = documents.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        encode_utf8().alias("text"),
    )
    corpus = materialize(indexed, compression="zstd")
    texts = corpus.select("row", "text")
    repeated_spans = _find_repeated_windows(
        texts, _find_repeated_stems(texts, sampling), sampling
    )
    spans_by_row = repeated_spans.groupBy("row").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "spans array<struct<start: int, end: int>>, kept binary"
    )
    deduped = remove_spans_udf("text", "starts", "ends", lit(whole_characters))
    result = corpus.join(spans_by_row, "row", "left").select(
        "doc_id", length("text").alias("n_bytes"), deduped.alias("cut")
    )
    return result.select("doc_id", col("n_bytes").cast("bigint"), "cut.*")


def _find_repeated_stems(texts: DataFrame, sampling: _MinimizerSampler) -> DataFrame:
    """Return ``rank``, ``row`` and ``place`` for anchors that still share a rank once their full stem is ranked."""
    pairs = texts.mapInArrow(
        partial(_initial_fingerprint_pairs, sampling),
        f"first bigint, second bigint, {_POSITION_SCHEMA}",
    )
    fully_ranked = []
    for level in count(1):
        ranks, max_stem_length = _rerank(pairs, level)
        depth = 1 << level
        fully_ranked.append(ranks.where(col("stem") <= depth))
        if max_stem_length <= depth:
            break
        # Shorten the final offset so the two halves overlap and stop at the end of the stem.
        pending = ranks.where(col("stem") > depth).withColumnRenamed("rank", "first")
        pending = pending.withColumn(
            "ahead", expr(f"place + least({depth}, stem - {depth})")
        )
        second_ranks = ranks.where(col("stem") >= depth).selectExpr(
            "row", "place AS ahead", "rank AS second"
        )
        pairs = pending.join(second_ranks, ["row", "ahead"]).select(
            "first", "second", "row", "place", "stem"
        )
    return reduce(DataFrame.unionByName, fully_ranked).drop("stem")


def _rerank(pairs: DataFrame, level: int) -> tuple[DataFrame, int]:
    """Sort positions by ``first`` and ``second``, assign equal pairs the same rank and drop unique pairs.

    A rank is the start of its run in sorted order, tagged with the level. The few runs at batch boundaries may
    span batches, so they are merged afterwards. Also returns an upper bound on the remaining stem lengths.
    """
    sorted_pairs = pairs.repartitionByRange(
        "first", "second", "row", "place"
    ).sortWithinPartitions("first", "second")
    indexed = sorted_pairs.withColumn(
        "rank", shiftleft(monotonically_increasing_id(), 5) + level
    )
    ranked = indexed.mapInArrow(
        _rank_runs, f"rank bigint, first bigint, second bigint, {_POSITION_SCHEMA}"
    )
    rank_table = ScratchTable(ranked, stem=F.max("stem"))
    boundary_rows = rank_table.frame.where("first IS NOT NULL")
    merged_runs = boundary_rows.groupBy("first", "second").agg(
        F.min("rank").alias("rank"), F.count("*").alias("length")
    )
    boundary_ranks = lookup_join(
        boundary_rows.drop("rank"), merged_runs.where("length > 1"), ["first", "second"]
    )
    columns = ["rank", "row", "place", "stem"]
    ranks = (
        rank_table.frame.where("first IS NULL")
        .select(columns)
        .union(materialize(boundary_ranks.select(columns)))
    )
    return ranks, rank_table.aggregates["stem"] or 0


def _find_repeated_windows(
    texts: DataFrame, stems: DataFrame, sampling: _MinimizerSampler
) -> DataFrame:
    """Return ``row``, ``start`` and ``end`` for possibly overlapping spans that cover all repeated windows."""
    stems_by_row = stems.groupBy("row").agg(
        collect_list(struct("place", "rank")).alias("stems")
    )
    # Materialize the texts with repeated stems to release the full-corpus shuffle before sorting the flanks.
    flanks = materialize(
        texts.join(stems_by_row, "row"), compression="zstd"
    ).mapInArrow(
        partial(_extract_flanks, sampling),
        "rank bigint, row bigint, start int, lead int, windows int, flanks binary",
    )
    sorted_flanks = flanks.repartitionByRange(
        "rank", "row", "start"
    ).sortWithinPartitions("rank")
    compare = partial(_compare_flanks, sampling.window)
    compared = materialize(
        sorted_flanks.mapInArrow(
            compare, "first bigint, second bigint, row bigint, start int, end int"
        )
    )
    boundary_pairs = compared.where("first IS NOT NULL").selectExpr(
        "first", "second", "row", "start AS place", "0 AS stem"
    )
    cross_batch_repeats, _ = _rerank(boundary_pairs, level=0)
    intra_batch_repeats = compared.where("first IS NULL").select("row", "start", "end")
    return intra_batch_repeats.union(
        cross_batch_repeats.select("row", "place", col("place") + sampling.window)
    )


class _Anchors(NamedTuple):
    """The anchors of a chunk, in order. Positions are relative to the start of the chunk."""

    position: np.ndarray
    text: np.ndarray
    stem: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class _MinimizerSampler:
    """Selects anchors: the leftmost minimum hash among every ``spacing`` consecutive n-grams of ``gram`` bytes."""

    window: int
    gram: int
    spacing: int

    @classmethod
    def of(cls, window: int, spacing: int | None) -> _MinimizerSampler:
        gram = min(max(window // 8, 1), 8)
        spacing = max((window - gram) // 3, 1) if spacing is None else spacing
        if not 1 <= spacing <= (window - gram + 1) // 2:
            raise ValueError(
                "Strings need at least two bytes, and room for two anchors at this spacing."
            )
        return cls(window, gram, spacing)

    def anchors(self, packed: PackedTexts) -> _Anchors:
        """Compute anchor positions, stem lengths in phrases, and windows. Each text must be at least one window long."""
        minimizers = self._minimizers(packed)
        span = self.spacing + self.gram - 1
        starts = packed.bounds[:-1]
        ends = packed.bounds[1:] - 1
        is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        is_run_start[starts] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(minimizers))
        text_idx = packed.owners(run_starts)
        in_bounds = run_starts + span <= ends[text_idx]
        run_starts = run_starts[in_bounds]
        run_lengths = run_lengths[in_bounds]
        text_idx = text_idx[in_bounds]
        position = minimizers[run_starts] & 0xFFFFFFFF
        stem_limit = np.minimum(
            position + self.window - self.spacing + 1, ends[text_idx]
        )
        stem_lengths = np.searchsorted(
            position, minimizers[stem_limit - span] & 0xFFFFFFFF
        ) - np.arange(len(position))
        n_windows = np.clip(
            ends[text_idx] - self.window + 1 - run_starts, 0, run_lengths
        )
        return _Anchors(position, text_idx, stem_lengths, run_starts, n_windows)

    def _minimizers(self, packed: PackedTexts) -> np.ndarray:
        """Return the sliding-window minimum at each offset, with the hash in the high 32 bits and its position in the low."""
        hashes = packed.octets * (GOLDEN_GAMMA << np.uint64(64 - 8 * self.gram))
        minimizers = hashes.view(np.int64)
        minimizers &= -1 << 32
        minimizers |= np.arange(len(minimizers))
        width = 1
        while width < self.spacing:
            step = min(width, self.spacing - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        return minimizers


def _iter_anchored_chunks(
    sampling: _MinimizerSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, PackedTexts, _Anchors]]:
    for batch in batches:
        remaining = batch.filter(
            pc.greater_equal(pc.binary_length(batch["text"]), sampling.window)
        )
        for chunk in iter_chunks(remaining["text"], _CHUNK_BYTES):
            packed = PackedTexts(chunk)
            yield remaining.slice(0, len(chunk)), packed, sampling.anchors(packed)
            remaining = remaining.slice(len(chunk))


def _initial_fingerprint_pairs(
    sampling: _MinimizerSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprints of each anchor's first two phrases, repeating the first for single-phrase stems."""
    for rows, packed, anchors in _iter_anchored_chunks(sampling, batches):
        fingerprints = packed.fingerprints(
            anchors.position[:-1], anchors.position[1:]
        ).view(np.int64)
        anchor_idx = np.flatnonzero(anchors.stem)
        text_idx = anchors.text[anchor_idx]
        stem_lengths = anchors.stem[anchor_idx]
        yield pa.record_batch(
            {
                "first": fingerprints[anchor_idx],
                "second": fingerprints[anchor_idx + (stem_lengths > 1)],
                "row": rows["row"].to_numpy()[text_idx],
                "place": (anchor_idx - np.searchsorted(anchors.text, text_idx)).astype(
                    np.int32
                ),
                "stem": stem_lengths.astype(np.int32),
            }
        )


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank sorted pairs. Only a batch's first and last runs retain their pair values and are kept even if unique."""
    for batch in batches:
        pair_columns = {name: batch[name].to_numpy() for name in ("first", "second")}
        starts, lengths = find_runs(*pair_columns.values())
        is_interior = np.zeros(len(batch), bool)
        is_interior[lengths[0] : starts[-1]] = True
        columns = {"rank": np.repeat(batch["rank"].to_numpy()[starts], lengths)}
        columns |= {
            name: pa.array(values, mask=is_interior)
            for name, values in pair_columns.items()
        }
        columns |= {name: batch[name] for name in ("row", "place", "stem")}
        yield pa.record_batch(columns).filter(
            np.repeat(lengths > 1, lengths) | ~is_interior
        )


def _extract_flanks(
    sampling: _MinimizerSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each ranked anchor's windows, excluding the stem. The first ``lead`` bytes precede the stem."""
    for rows, packed, anchors in _iter_anchored_chunks(sampling, batches):
        anchor_offset, rank = (
            field.to_numpy() for field in rows["stems"].flatten().flatten()
        )
        text_idx = np.repeat(np.arange(len(rows)), rows["stems"].value_lengths())
        anchor_idx = np.searchsorted(anchors.text, text_idx) + anchor_offset
        has_windows = anchors.windows[anchor_idx] > 0
        anchor_idx = anchor_idx[has_windows]
        text_idx = text_idx[has_windows]
        rank = rank[has_windows]
        start = anchors.first_window[anchor_idx]
        n_windows = anchors.windows[anchor_idx]
        stem_end = anchors.position[anchor_idx + anchors.stem[anchor_idx]]
        lead_len = anchors.position[anchor_idx] - start
        tail_len = start + n_windows - 1 + sampling.window - stem_end
        flanks = packed.bytes[
            concat_ranges(
                np.column_stack([start, stem_end]).ravel(),
                np.column_stack([lead_len, tail_len]).ravel(),
            )
        ]
        buffers = [
            None,
            pa.py_buffer(offsets(lead_len + tail_len).astype(np.int32)),
            pa.py_buffer(flanks),
        ]
        yield pa.record_batch(
            {
                "rank": rank,
                "row": rows["row"].to_numpy()[text_idx],
                "start": (start - packed.bounds[text_idx]).astype(np.int32),
                "lead": lead_len.astype(np.int32),
                "windows": n_windows.astype(np.int32),
                "flanks": pa.Array.from_buffers(pa.binary(), len(rank), buffers),
            }
        )


def _compare_flanks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of windows repeated within a batch, plus (rank, hash) pairs for windows whose rank may span batches."""
    for batch in batches:
        rank, row, start, n_windows = (
            batch[name].to_numpy() for name in ("rank", "row", "start", "windows")
        )
        anchor_idx = np.repeat(np.arange(len(batch)), n_windows)
        window_offset = concat_ranges(0, n_windows)
        keys = (
            mix64(rank.view(np.uint64))[anchor_idx]
            + _flank_hashes(batch, anchor_idx, window_offset)
        ).view(np.int64)
        order = np.argsort(keys)
        group_starts, group_sizes = find_runs(keys[order], rank[anchor_idx[order]])
        is_repeated = np.empty(len(keys), bool)
        is_repeated[order] = np.repeat(group_sizes > 1, group_sizes)
        run_starts, run_lengths = find_runs(anchor_idx, is_repeated)
        run_starts, run_lengths = (
            run_starts[is_repeated[run_starts]],
            run_lengths[is_repeated[run_starts]],
        )
        distinct_idx = order[group_starts]
        boundary_idx = distinct_idx[
            ((rank == rank[0]) | (rank == rank[-1]))[anchor_idx[distinct_idx]]
        ]
        output_idx = np.concatenate([run_starts, boundary_idx])
        is_resolved = np.arange(len(output_idx)) < len(run_starts)
        begin = start[anchor_idx[output_idx]] + window_offset[output_idx]
        yield pa.record_batch(
            {
                "first": pa.array(rank[anchor_idx[output_idx]], mask=is_resolved),
                "second": pa.array(keys[output_idx], mask=is_resolved),
                "row": row[anchor_idx[output_idx]],
                "start": begin.astype(np.int32),
                "end": (
                    begin + window + np.pad(run_lengths - 1, (0, len(boundary_idx)))
                ).astype(np.int32),
            }
        )


def _flank_hashes(
    batch: pa.RecordBatch, anchor_idx: np.ndarray, window_offset: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each window's flanks, with exponents relative to the removed stem's position."""
    packed = PackedTexts(batch["flanks"].to_pylist())
    powers = np.cumprod(np.full(len(packed.bytes), GOLDEN_GAMMA))
    prefix_sums = np.cumulative_sum(
        powers * (packed.bytes + np.uint16(1)), include_initial=True
    )
    starts = packed.bounds[:-1]
    widths = np.diff(packed.bounds) - batch["windows"].to_numpy()
    stem_offsets = (starts + batch["lead"].to_numpy()).view(np.uint64)
    inverse_powers = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64)) ** stem_offsets
    begin = starts[anchor_idx] + window_offset
    return (
        prefix_sums[begin + widths[anchor_idx]] - prefix_sums[begin]
    ) * inverse_powers[anchor_idx]


def _remove_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, whole_characters: pa.Array
) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    spans, cleaned_texts = [], []
    for text_scalar, span_starts, span_ends, align_to_chars in zip(
        texts, starts, ends, whole_characters.to_pylist(), strict=True
    ):
        text, merged_spans = text_scalar.as_py(), []
        if span_starts.is_valid:
            begin, end = np.sort(span_starts.values.to_numpy()), np.sort(
                span_ends.values.to_numpy()
            )
            if align_to_chars:
                char_bounds = np.flatnonzero(
                    np.frombuffer(text + b"\0", np.uint8) >> 6 != 0b10
                )
                begin, end = (
                    char_bounds[char_bounds.searchsorted(begin, "right") - 1],
                    char_bounds[char_bounds.searchsorted(end)],
                )
            gaps = begin[1:] > end[:-1]
            begin, end = (
                begin[np.append(True, gaps)].tolist(),
                end[np.append(gaps, True)].tolist(),
            )
            merged_spans = list(zip(begin, end, strict=True))
            text = b"".join(
                text[low:high]
                for low, high in zip([0, *end], [*begin, None], strict=True)
            )
        spans.append(merged_spans)
        cleaned_texts.append(text)
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.StructArray.from_arrays(
        [pa.array(spans, span_type), pa.array(cleaned_texts, pa.binary())],
        ["spans", "kept"],
    )
