"""An index for approximate substring search within a bounded edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step emits the
current byte, then advances or stays based on a random bit determined by the step and the byte. Two walks that diverge
at an edit tend to realign, so a small edit distance becomes a small Hamming distance, which bit sampling detects.

A window starts at every byte of a text. Its length is that of the candidate item, rounded down to one of a few size
buckets. As in Zhang and Zhang, "EmbedJoin", 2017, each item is also indexed at later offsets, one per allowed edit.
Every hash table samples a window's eight-byte prefix in addition to its random coordinates: the prefix survives
the edits at one or more of the offsets, and windows whose prefix matches no item do not need to be embedded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    KeyTable,
    PackedTexts,
    concat_ranges,
    mix64,
)

PREFIX_BYTES = 8
TABLES_PER_WALK = 8
SAMPLES_PER_TABLE = 5

# Size buckets for the bytes after a window's prefix: two per power of two.
_WALK_SIZE_BUCKETS = np.unique(np.exp2(np.arange(-1, 64) / 2).astype(np.uint64))
_EMBEDDING_BATCH_BYTES = 1 << 24


class EditIndex:
    """An LSH index of ``items`` using ``n_walks`` independent embeddings; item i allows ``max_edits[i]`` edits."""

    def __init__(
        self, items: Sequence[bytes], max_edits: Sequence[int], n_walks: int, seed: int
    ) -> None:
        self._items = items
        self._max_edits = max_edits
        self.walks = n_walks
        self._seed = seed
        packed = PackedTexts(items)
        offsets_per_item = np.array(max_edits, np.int64) + 1
        self._item = np.repeat(np.arange(len(items)), offsets_per_item)
        self._offset = concat_ranges(0, offsets_per_item) * PREFIX_BYTES
        starts = packed.bounds[self._item] + self._offset
        suffix_lengths = packed.bounds[self._item + 1] - 1 - starts - PREFIX_BYTES
        sizes = _WALK_SIZE_BUCKETS[
            np.searchsorted(_WALK_SIZE_BUCKETS, suffix_lengths, "right") - 1
        ]
        prefixes, self._opening_sizes = np.unique(
            np.column_stack([packed.octets[starts], sizes]), axis=0
        ).T
        self._openings = KeyTable(prefixes)
        keys = np.empty((len(starts), n_walks * TABLES_PER_WALK), np.uint64)
        for windows, batch_keys in self._hashed(packed, starts, sizes):
            keys[windows] = batch_keys.T
        self._buckets = KeyTable(keys.ravel())

    def search(self, texts: Sequence[bytes]) -> list[dict[int, int]]:
        """For each text, return a mapping from matched item index to the exact edit distance of the match."""
        matches: list[dict[int, int]] = [{} for _ in texts]
        for text_idx, item_idx, start in self.collisions(texts):
            pattern = self._items[item_idx]
            max_edits = self._max_edits[item_idx]
            if best := matches[text_idx].get(item_idx, max_edits + 1):
                distance = substring_distance(
                    pattern,
                    texts[text_idx][
                        max(start - max_edits, 0) : start + len(pattern) + max_edits
                    ],
                )
                if distance < best:
                    matches[text_idx][item_idx] = distance
        return matches

    def collisions(self, texts: Sequence[bytes]) -> list[list[int]]:
        """Return distinct [text index, item index, estimated start] candidates from hash bucket collisions."""
        packed = PackedTexts(texts)
        starts, prefix_idx = self._openings.find(packed.octets)
        candidates = [np.empty((0, 3), np.int64)]
        for windows, keys in self._hashed(
            packed, starts, self._opening_sizes[prefix_idx]
        ):
            probe_idx, bucket_idx = self._buckets.find(keys.ravel())
            pairs = np.unique(
                starts[windows[probe_idx % len(windows)]] << 32
                | bucket_idx // len(keys)
            )
            window_starts = pairs >> 32
            entry_idx = pairs & 0xFFFFFFFF
            text_idx = packed.owners(window_starts)
            match_starts = (
                window_starts - packed.bounds[text_idx] - self._offset[entry_idx]
            )
            candidates.append(
                np.column_stack([text_idx, self._item[entry_idx], match_starts])
            )
        return np.unique(np.concatenate(candidates), axis=0).tolist()

    def _hashed(
        self, packed: PackedTexts, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of equal-sized windows with their hash keys, shaped (tables, windows)."""
        for size in np.unique(sizes).tolist():
            # A walk advances every other step on average, so it needs about this many steps to cover the window.
            n_steps = 2 * size + 1
            rng = np.random.default_rng([self._seed, size])
            hash_params = rng.integers(
                256, size=(n_steps, 2, self.walks, 1), dtype=np.uint8
            )
            # Sample one coordinate per segment of the embedding so that no table covers only a few bytes.
            shape = (SAMPLES_PER_TABLE, self.walks * TABLES_PER_WALK)
            sampled = (
                (np.indices(shape)[0] + rng.random(shape)) * n_steps / SAMPLES_PER_TABLE
            ).astype(int)
            salts = rng.integers(1 << 64, size=(shape[1], 1), dtype=np.uint64)
            table_to_walk = np.arange(shape[1]) // TABLES_PER_WALK
            same_size = np.flatnonzero(sizes == size)
            for windows in np.array_split(
                same_size,
                -(
                    -len(same_size)
                    // max(_EMBEDDING_BATCH_BYTES // n_steps // self.walks, 1)
                ),
            ):
                window_starts = starts[windows]
                ends = np.minimum(
                    window_starts + PREFIX_BYTES + size,
                    packed.bounds[packed.owners(window_starts) + 1] - 1,
                )
                embeddings = embed(
                    packed.bytes, window_starts + PREFIX_BYTES, ends, hash_params
                )
                keys = mix64(packed.octets[window_starts]) + salts
                for coordinates in sampled:
                    keys *= GOLDEN_GAMMA
                    keys += embeddings[coordinates, table_to_walk]
                yield windows, keys


def embed(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hash_params: np.ndarray
) -> np.ndarray:
    """Compute CGK embeddings of byte ranges, shaped (steps, walks, ranges) and zero-padded past each range's end.

    ``hash_params`` holds a multiplier and an addend per step and walk. A walk advances if the hash's top bit is set.
    """
    positions = np.tile(starts, (hash_params.shape[2], 1))
    embeddings = np.empty((len(hash_params), *positions.shape), np.uint8)
    for step_bytes, (multiplier, addend) in zip(embeddings, hash_params, strict=True):
        data.take(positions, out=step_bytes, mode="clip")
        step_bytes *= positions < ends
        positions += step_bytes * multiplier + addend > 127
    return embeddings


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (1999), which encodes each column of the distance matrix as +1 and -1 deltas.
    """
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    best = distance = len(pattern)
    for byte in text:
        match_mask = match_masks[byte]
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        best = min(best, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
    return best
