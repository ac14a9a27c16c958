"""Approximate k-nearest-neighbour search that scales linearly with the number of points.

Points are sorted along a Z-order curve and compared only within short segments of it. A single curve separates
some nearby points, so several randomly rotated and shifted curves are used. Segments have a fixed length, so
dense regions and duplicate points add no extra cost.

Each point is shuffled once per curve, so it is reduced to a surrogate key and a single-precision vector. Ids and
exact distances are resolved only for the selected neighbours.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracklake.operators.joins import shuffled_join
from tracklake.operators.ordering import assign_surrogate_keys
from tracklake.operators.picking import top_per_key

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each curve interleaves nine axes of seven bits, which fills a signed 64-bit position.
_AXES, _BITS = 9, 7
_BASE_CURVE_COUNT = 6
_MIN_SEGMENTS_PER_TASK = 8
# Compute distances for this many points at a time so that they fit in the CPU cache.
_POINTS_PER_CHUNK = 64


def get_curve_count(dimensions: int) -> int:
    """Return the number of curves to search. Each covers only nine axes, so every nine dimensions add another set."""
    return _BASE_CURVE_COUNT * math.ceil(dimensions / _AXES)


def nearest_neighbours(
    points: DataFrame,
    num_points: int,
    k: int,
    spread: float = 1.0,
    curves: int = _BASE_CURVE_COUNT,
    stretch: int = 2048,
) -> DataFrame:
    """Return ``k`` rows per point with ``id``, 1-based ``rank``, ``neighbour`` and exact Euclidean ``distance``.

    ``points`` has ``num_points`` rows, each with a string ``id`` and a ``vector`` of doubles. Coordinates should be
    centred on zero with a standard deviation of about ``spread``. ``stretch`` is the segment length, and more
    ``curves`` improve recall.
    """
    points = assign_surrogate_keys(points.select("id", "vector"), "id", "point")
    indexed = points.mapInArrow(
        partial(_compute_z_order, curves=curves, spread=spread),
        "id string, point bigint, vector array<float>, curve int, position bigint",
    ).selectExpr("point", "vector", "curve", "position", "xxhash64(curve, id) AS tie")
    max_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        1,
        min(
            max_partitions,
            math.ceil(num_points * curves / (stretch * _MIN_SEGMENTS_PER_TASK)),
        ),
    )
    order_by = ["curve", "position", "tie"]
    candidates = (
        indexed.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(
            partial(_search_segments, k=k, stretch=stretch),
            "point bigint, gaps array<float>, others array<bigint>",
        )
    )
    # A point has one top-k list per curve. The lists are in different tasks, so there is no map-side aggregation.
    top_k = f"slice(sort_array(array_distinct(flatten(collect_list(arrays_zip(gaps, others))))), 1, {k})"
    merged = (
        candidates.repartition("point")
        .groupBy("point")
        .agg(expr(f"{top_k}.others AS others"))
    )
    pairs = shuffled_join(
        merged.selectExpr("point", "explode(others) AS other"),
        points.toDF("neighbour", "its_vector", "other"),
        "other",
    ).join(points.hint("merge"), "point")
    squared_diffs = "zip_with(vector, its_vector, (x, y) -> (x - y) * (x - y))"
    distances = pairs.selectExpr(
        "point",
        "id",
        "neighbour",
        f"sqrt(aggregate({squared_diffs}, 0d, (sum, square) -> sum + square)) AS distance",
    )
    ranked = top_per_key(distances, ["point"], ["distance", "neighbour"], k, "rank")
    return ranked.select("id", "rank", "neighbour", "distance")


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _compute_z_order(
    batches: Iterator[pa.RecordBatch], curves: int, spread: float
) -> Iterator[pa.RecordBatch]:
    """Yield each point once per curve, with its Z-order position on a grid spanning +/-4 standard deviations."""
    for batch in batches:
        vectors = _to_matrix(batch) / (4 * spread)
        base_columns = [
            batch["id"],
            batch["point"],
            batch["vector"].cast(pa.list_(pa.float32())),
        ]
        for curve in range(curves):
            rng = np.random.default_rng(curve)
            axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], _AXES)))[0]
            shifted = (vectors @ axes + 1 + rng.uniform(0, 2, axes.shape[1])) / 4
            cells = np.clip(shifted * 2**_BITS, 0, 2**_BITS - 1).astype(np.int64)
            position = np.zeros(len(cells), np.int64)
            for bit in reversed(range(_BITS)):
                for axis in cells.T:
                    position = position << 1 | axis >> bit & 1
            columns = [
                *base_columns,
                pa.array(np.full(len(cells), curve, np.int32)),
                pa.array(position),
            ]
            yield pa.record_batch(
                columns, names=["id", "point", "vector", "curve", "position"]
            )


def _search_segments(
    batches: Iterator[pa.RecordBatch], k: int, stretch: int
) -> Iterator[pa.RecordBatch]:
    """Yield each point with its ``k`` nearest neighbours within its segment."""
    for segment in _split_into_segments(batches, stretch):
        vectors = _to_matrix(segment).astype(np.float64)
        num_neighbours = min(k, len(vectors) - 1)
        if num_neighbours == 0:
            continue
        nearest = _nearest_indices(vectors, num_neighbours)
        distances = np.linalg.norm(vectors[nearest] - vectors[:, None], axis=2).astype(
            np.float32
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * num_neighbours
        neighbour_keys = segment["point"].take(nearest.ravel())
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (distances.ravel(), neighbour_keys)
        ]
        yield pa.record_batch(
            [segment["point"], *list_columns], names=["point", "gaps", "others"]
        )


def _nearest_indices(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest neighbours, excluding the row itself."""
    # Centring makes float32 precise enough. left @ right gives squared distances minus a per-row constant.
    centred = (vectors - vectors.mean(axis=0)).astype(np.float32)
    left = np.column_stack([centred, np.ones(len(centred), np.float32)])
    right = np.vstack([-2 * centred.T, np.square(centred).sum(axis=1)])
    nearest = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), _POINTS_PER_CHUNK):
        scores = left[start : start + _POINTS_PER_CHUNK] @ right
        rows = np.arange(len(scores))
        excluded = start + rows
        for rank in range(k):
            scores[rows, excluded] = np.inf
            excluded = nearest[start + rows, rank] = scores.argmin(axis=1)
    return nearest


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], stretch: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into single-curve segments, merging a short remainder into the preceding segment."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while True:
            curve_ids = pending["curve"].to_numpy()
            curve_row_count = int(
                np.searchsorted(curve_ids, curve_ids[0], side="right")
            )
            size = stretch if curve_row_count >= 2 * stretch else curve_row_count
            if size == pending.num_rows:
                break
            yield pending.slice(0, size)
            pending = pending.slice(size)
    if pending is not None:
        yield pending
