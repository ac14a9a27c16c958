"""NumPy helpers for vectorised text processing inside a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 constants: the odd increment and the two finaliser multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 1 << 12

Columns = Mapping[str, Any]


def encode_utf8(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def map_text_chunks(
    chunk_fn: Callable[[list[bytes]], Columns],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``chunk_fn`` to chunks of the ``text`` column and return its output as a ``schema_ddl`` struct."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def map_chunks_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(chunk_fn(chunk), arrow_schema)
            for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    # Marked nondeterministic only to stop the optimiser from duplicating the call in every filter and field access.
    return map_chunks_udf.asNondeterministic()(encode_utf8())


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive texts in chunks of about ``chunk_bytes``, never splitting a text."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= chunk_bytes or len(chunk) == CHUNK_TEXTS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class PackedTexts:
    """Texts concatenated into one buffer, each followed by a newline.

    ``bounds`` holds each text's start offset, then the offset just past the last text's newline. ``octets`` views
    the eight bytes starting at each position as a little-endian uint64.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._joined = b"\n".join([*texts, b"\n" * 8])
        self.bounds = offsets([len(text) + 1 for text in texts])
        self.bytes = np.frombuffer(self._joined, np.uint8)
        self.octets = np.ndarray(self.bounds[-1], "<u8", self._joined, strides=(1,))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def words(self, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all words and each text's offset into that array."""
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators + b"\n")] = False
        in_word = np.frombuffer(
            b"\0" + self._joined.translate(is_word_byte.tobytes()), bool
        )
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = word_bounds.reshape(-1, 2).T.copy()
        return self.fingerprints(starts, ends), np.searchsorted(starts, self.bounds)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range."""
        lengths = ends - starts
        n_leading_blocks = (lengths - 1) >> 3
        hashes = self.octets[starts + (n_leading_blocks << 3)] << (
            (-lengths & 7) << 3
        ).view(np.uint64)
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        multiblock_idx = np.flatnonzero(n_leading_blocks)
        counts = n_leading_blocks[multiblock_idx]
        block_idx = concat_ranges(0, counts)
        blocks = self.octets[
            np.repeat(starts[multiblock_idx], counts) + (block_idx << 3)
        ]
        hashes[multiblock_idx] += np.add.reduceat(
            mix64(blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA),
            offsets(counts)[:-1],
        )
        return mix64(hashes)


class KeyTable:
    """A lookup table of non-unique 64-bit keys. Nearly all lookups miss, so a bitmap prefilter rejects them cheaply."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        self._bits = min(len(keys).bit_length() + 7, 26)
        self._used = np.zeros(1 << self._bits, bool)
        self._used[self._slots(keys)] = True

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as ascending indices into ``query_keys`` and the corresponding table key indices."""
        candidates = np.flatnonzero(self._used.take(self._slots(query_keys)))
        starts, ends = (
            np.searchsorted(self._sorted, query_keys[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates, ends - starts),
            self._order[concat_ranges(starts, ends - starts)],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys * GOLDEN_GAMMA
        slots >>= np.uint64(64 - self._bits)
        return slots.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    mixed = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], np.diff(bounds)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` delimited by ``bounds`` with ``ufunc``; empty segments give 0."""
    non_empty = np.diff(bounds) > 0
    reduced = ufunc.reduceat(values, bounds[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per segment of ``values`` delimited by ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
