"""Artist embeddings learned from the co-occurrence of artists at nearby playlist positions.

Each artist starts with a random vector, which is repeatedly averaged with the vectors in its context window
and L2-normalised (Rychalska et al., "Cleora", 2021). Unlike word2vec, no single machine holds the vocabulary,
and artist pairs are never materialised. Playlists are split into segments, which are hash-partitioned into
blocks. Each pass sends an artist's vector once to every block that credits it and gets one partial sum back.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, expr, size

from tracklake.layers.playlists import current_pages, playlist_credits, usable_pages
from tracklake.operators.neighbours import get_curve_count, nearest_neighbours
from tracklake.sources.scratch import ScratchTable, materialize

# Pickle this module's functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight of an artist's own vector in each pass, relative to a total neighbour weight of one.
_SELF_WEIGHT = 0.25
# Playlist positions per segment (the ``passage`` column). Segmenting spreads a long playlist over many blocks.
_SEGMENT_LENGTH = 500
# Approximate maximum block size, which determines the block count. A task holds one block in memory at a time.
_CREDITS_PER_BLOCK = 500_000


def artist_embeddings(
    responses: DataFrame, window: int = 3, passes: int = 4, dimensions: int = 32
) -> DataFrame:
    """Return the ``credits`` count and a unit-length ``embedding`` for each credited ``artist_id``.

    Two artists co-occur if their items are at most ``window`` positions apart, with closer items weighted
    higher. Frequently credited artists are down-weighted because co-occurring with them is less informative.
    """
    credits = ScratchTable(
        playlist_credits(usable_pages(current_pages(responses))).selectExpr(
            "playlist_id",
            "bigint(position.page_offset) + position.item_place AS place",
            "artist_id",
        )
    )
    num_blocks = max(
        2 * responses.sparkSession.sparkContext.defaultParallelism,
        credits.rows // _CREDITS_PER_BLOCK + 1,
    )
    # Replicate credits near a segment boundary into the adjacent segment, where they serve as context.
    segment_range_sql = f"sequence(greatest(place - {window}, 0) DIV {_SEGMENT_LENGTH}, (place + {window}) DIV {_SEGMENT_LENGTH})"
    segments = credits.frame.selectExpr(
        "*", f"explode({segment_range_sql}) AS passage"
    ).selectExpr(
        "*",
        f"passage = place DIV {_SEGMENT_LENGTH} AS own",
        f"int(pmod(xxhash64(playlist_id, passage), {num_blocks})) AS block",
    )
    artists = materialize(
        segments.groupBy("artist_id").agg(
            expr("count_if(own) AS credits"), collect_set("block").alias("blocks")
        )
    )

    vector_cols = [f"v{dim}" for dim in range(dimensions)]
    initial_exprs = {
        column: f"xxhash64('{column}', artist_id) / {2**63}d" for column in vector_cols
    }
    initial_embedding = expr(f"array({', '.join(initial_exprs.values())}) AS embedding")
    routing_cols = [explode("blocks").alias("block"), "artist_id", "credits"]
    # Initial vectors depend only on the artist id, so compute them after the shuffle.
    vectors = artists.select("*", initial_embedding)
    block_vectors = (
        artists.select(routing_cols)
        .repartition(num_blocks, "block")
        .select("*", initial_embedding)
    )
    for _ in range(passes):
        partial_sums = (
            segments.repartition(num_blocks, "block")
            .groupBy("block")
            .cogroup(block_vectors.groupBy("block"))
            .applyInArrow(
                lambda block_credits, block_artists: _sum_context_vectors(
                    block_credits, block_artists, window
                ),
                "artist_id string, heard array<double>",
            )
        )
        sums = partial_sums.groupBy("artist_id").agg(
            *(
                expr(f"sum(heard[{dim}]) AS {column}")
                for dim, column in enumerate(vector_cols)
            )
        )
        updated = artists.join(sums.hint("merge"), "artist_id", "left").selectExpr(
            *artists.columns,
            *(
                f"coalesce({column}, {initial_exprs[column]}) AS {column}"
                for column in vector_cols
            ),
        )
        with_norm = updated.selectExpr(
            "*",
            f"sqrt({' + '.join(f'{column} * {column}' for column in vector_cols)}) AS length",
        )
        unit_vector = array(*(expr(f"{column} / length") for column in vector_cols))
        vectors = with_norm.select(*artists.columns, unit_vector.alias("embedding"))
        block_vectors = vectors.select(*routing_cols, "embedding").repartition(
            num_blocks, "block"
        )
    return vectors.drop("blocks")


def related_artists(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Return each artist's ``k`` approximate nearest neighbours by embedding, with their cosine ``similarity``."""
    vectors = embeddings.selectExpr("artist_id AS id", "embedding AS vector")
    points = ScratchTable(vectors, dimensions=F.max(size("vector")))
    dimensions = points.aggregates["dimensions"] or 1
    return nearest_neighbours(
        points.frame, points.rows, k, dimensions**-0.5, get_curve_count(dimensions)
    ).selectExpr(
        "id AS artist_id",
        "rank AS related_rank",
        "neighbour AS related_id",
        "1 - pow(distance, 2) / 2 AS similarity",
    )


def _sum_context_vectors(credits: pa.Table, artists: pa.Table, window: int) -> pa.Table:
    """For each artist with neighbours in one block, return the weighted sum of their vectors and its own.

    Its own vector gets ``_SELF_WEIGHT`` times the total neighbour weight, so per-block sums can simply be added.
    """
    credits = credits.sort_by(
        [(name, "ascending") for name in ("playlist_id", "passage", "place")]
    )
    positions = _slots(credits, window)
    artist_idx = pc.index_in(
        credits["artist_id"], value_set=artists["artist_id"].combine_chunks()
    ).to_numpy()
    offsets = np.arange(-window, window + 1)
    distance_weights = (offsets != 0) / np.maximum(np.abs(offsets), 1)

    def sum_over_window(values: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        return np.convolve(np.bincount(positions, values), kernel)[positions + window]

    # An artist is not its own neighbour, so subtract the contribution of its other credits in the window.
    artist_position_keys = (
        artist_idx.astype(np.int64) * (positions[-1] + window + 1) + positions
    )
    unique_keys, inverse_idx, key_counts = np.unique(
        artist_position_keys, return_inverse=True, return_counts=True
    )
    same_artist_counts, same_artist_weights = np.zeros(
        len(artist_position_keys)
    ), np.zeros(len(artist_position_keys))
    for offset in offsets[offsets != 0]:
        match_idx = np.searchsorted(unique_keys, unique_keys + offset) % len(
            unique_keys
        )
        match_counts = np.where(
            unique_keys[match_idx] == unique_keys + offset, key_counts[match_idx], 0
        )[inverse_idx]
        same_artist_counts += match_counts
        same_artist_weights += match_counts / abs(offset)
    is_target = credits["own"].to_numpy() & (
        sum_over_window(np.ones(len(positions)), offsets != 0) > same_artist_counts
    )

    def sum_over_neighbours(artist_values: np.ndarray) -> np.ndarray:
        values = artist_values[artist_idx]
        return np.bincount(
            artist_idx,
            (sum_over_window(values, distance_weights) - same_artist_weights * values)
            * is_target,
            artists.num_rows,
        )

    weights = artists["credits"].to_numpy() ** -0.5
    vectors = (
        artists["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(artists.num_rows, -1)
    )
    self_weights = _SELF_WEIGHT * sum_over_neighbours(weights)
    target_idx = np.unique(artist_idx[is_target])
    sums = np.column_stack(
        [
            (sum_over_neighbours(weights * component) + self_weights * component)[
                target_idx
            ]
            for component in vectors.T
        ]
    )
    context_sums = pa.ListArray.from_arrays(
        np.arange(len(sums) + 1, dtype=np.int32) * vectors.shape[1], sums.ravel()
    )
    return pa.table(
        {"artist_id": artists["artist_id"].take(target_idx), "heard": context_sums}
    )


def _slots(credits: pa.Table, window: int) -> np.ndarray:
    """Map sorted credits to positions on a single axis, padded so that no context window spans two segments."""
    playlist_idx = (
        credits["playlist_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_same_segment = (np.diff(playlist_idx) == 0) & (
        np.diff(credits["passage"].to_numpy()) == 0
    )
    steps = np.where(
        is_same_segment,
        np.minimum(np.diff(credits["place"].to_numpy()), window + 1),
        window + 1,
    )
    return np.concatenate([[0], np.cumsum(steps)])
