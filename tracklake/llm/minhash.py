"""Shingling, MinHash signatures and posting list merging within a tile of documents."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    Columns,
    PackedTexts,
    to_list_array,
    offsets,
    concat_ranges,
    find_runs,
    mix64,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    A document is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased; a shorter
    document forms a single shingle. Two documents are near-duplicates if their Jaccard similarity is at least
    ``percent``. The false negative rate for a pair exactly at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 256
        ):
            raise ValueError(
                "Shingles need a word, the similarity 1 to 100 percent and signatures 1 to 256 values."
            )
        if not self.min_collisions:
            raise ValueError(
                "This similarity needs more coordinates or a higher miss rate."
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate``. The collision count is binomial."""
        n, p = self.coordinates, self.percent / 100
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def sign(texts: list[bytes], similarity: SimilarityConfig) -> Columns:
    """Return each text's sorted ``shingles``, ``n_shingles``, shingle set ``digest`` and MinHash ``signature``.

    Each signature entry is a posting key: a MinHash value with its coordinate in the lowest byte. An empty
    set has an empty signature and a null digest.
    """
    shingles, bounds = _shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(bounds)
    coordinates = np.arange(similarity.coordinates, dtype=np.uint64)
    starts = bounds[:-1][sizes > 0]
    permuted = np.empty_like(shingles)
    min_hashes = [
        np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
        for multiplier in mix64(coordinates + GOLDEN_GAMMA) | 1
    ]
    posting_keys = (
        (np.column_stack(min_hashes) << 8 | coordinates).view(np.int64).ravel()
    )
    digests = [
        xxhash.xxh3_128_digest(shingles[low:high]) if low < high else None
        for low, high in pairwise(bounds)
    ]
    return {
        "shingles": to_list_array(shingles.view(np.int64), bounds),
        "n_shingles": sizes,
        "digest": digests,
        "signature": to_list_array(
            posting_keys, offsets((sizes > 0) * similarity.coordinates)
        ),
    }


def _shingle_sets(
    texts: list[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_bounds = PackedTexts([text.lower() for text in texts]).words()
    lengths = np.diff(word_bounds)
    # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
    starts = word_bounds[:-1] + np.arange(len(texts)) * shingle_size
    padded = np.zeros(len(words) + len(texts) * shingle_size, np.uint64)
    padded[concat_ranges(starts, lengths)] = words
    rolling_hashes = padded
    for step in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + padded[step:]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts, counts)])
    bounds = offsets(counts)
    for low, high in pairwise(bounds.tolist()):
        shingles.view(np.int64)[low:high].sort()
    unique_indices, _ = find_runs(shingles, np.repeat(np.arange(len(texts)), counts))
    return shingles[unique_indices], np.searchsorted(unique_indices, bounds)


def find_tile_edges(
    tile: pa.Table, threshold_pct: int, min_collisions: int
) -> pa.Table:
    """Return verified edges connecting the tile's ``probe`` rows to their near-duplicate ``target`` rows.

    Each probe merges only its shortest posting lists (the prefix), since every match must appear in one of them.
    The long lists are checked only for the resulting candidates (Li, Lu and Lu, "Efficient merging and
    filtering algorithms for approximate string searches", 2008). Documents that already have the probe's
    ``label`` are skipped, so the result is a spanning forest over labels rather than a clique.
    """
    labels = tile["label"].to_numpy().copy()
    is_pending = tile["target"].to_numpy().copy()
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    shingle_sets = tile["shingles"].combine_chunks()
    order = np.argsort(signatures, axis=None)
    posting_keys = signatures.ravel()[order]
    posting_rows = order // signatures.shape[1]
    edges = []
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        is_pending[probe] = False
        is_eligible = is_pending & (labels != labels[probe])
        if not is_eligible.any():
            continue
        starts, ends = (
            np.searchsorted(posting_keys, signatures[probe], side)
            for side in ("left", "right")
        )
        prefix, suffix = np.split(
            np.argsort(ends - starts), [len(starts) - min_collisions + 1]
        )
        prefix_hits = np.bincount(
            posting_rows[concat_ranges(starts[prefix], (ends - starts)[prefix])],
            minlength=len(tile),
        )
        candidates = np.flatnonzero(is_eligible & (prefix_hits > 0))
        hits = prefix_hits[candidates] + (signatures[candidates] == signatures[probe])[
            :, suffix
        ].sum(axis=1)
        neighbors = np.unique(
            labels[
                _verify_candidates(
                    shingle_sets,
                    probe,
                    candidates[hits >= min_collisions],
                    threshold_pct,
                )
            ]
        )
        edges += [(labels[probe], label) for label in neighbors]
        labels[np.isin(labels, neighbors)] = labels[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"source": endpoints[:, 0], "target": endpoints[:, 1]})


def _verify_candidates(
    shingle_sets: pa.ListArray, probe: int, candidates: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the candidates whose exact Jaccard similarity to the probe meets the threshold."""
    shingles = shingle_sets.values.to_numpy()
    bounds = shingle_sets.offsets.to_numpy().astype(np.int64)
    probe_set = shingles[bounds[probe] : bounds[probe + 1]]
    sizes = bounds[candidates + 1] - bounds[candidates]
    candidate_sets = shingles[concat_ranges(bounds[candidates], sizes)]
    overlap = np.add.reduceat(
        probe_set.take(np.searchsorted(probe_set, candidate_sets), mode="clip")
        == candidate_sets,
        offsets(sizes)[:-1],
    )
    return candidates[
        100 * overlap >= threshold_pct * (len(probe_set) + sizes - overlap)
    ]
