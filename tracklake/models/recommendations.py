"""Recommend artists for playlists using MinHash-based collaborative filtering.

Playlists are never compared pairwise. Each is assigned to several *neighbourhoods* (MinHash buckets of its artists),
so the chance that two playlists share one reflects their Jaccard similarity. Artists are counted once per
neighbourhood, and the most frequent are recommended to all its playlists (Das et al., "Google News
personalization", 2007).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, struct

from tracklake.operators.joins import shuffled_join, tiled_join
from tracklake.operators.ordering import RangePartitions, assign_surrogate_keys
from tracklake.operators.picking import top_per_key
from tracklake.sources.scratch import ScratchTable, materialize

# Artists per page of a neighbourhood's ranking. Joining by page lets a playlist read only the pages it needs.
_PAGE = 256
# Fixed-point scale for scores, so that their sums are exact in any order.
SCORE_UNIT = 10**9

_EXPLODE_ENTRIES_SQL = "inline(arrays_zip(artists, scores)) AS (artist, score)"


def hold_out_one_artist(memberships: DataFrame, min_artists: int = 5) -> DataFrame:
    """Add ``hidden``, marking one artist as held out for evaluation in each playlist with at least ``min_artists``.

    The artist is selected by the last character of the playlist id, so the split is deterministic.
    """
    numbered = (
        RangePartitions.of(memberships, ["playlist_id"], ["artist_id"])
        .with_row_number("place")
        .frame
    )
    return shuffled_join(
        numbered, memberships.groupBy("playlist_id").count(), "playlist_id"
    ).selectExpr(
        "playlist_id",
        "artist_id",
        f"count >= {min_artists} AND place - 1 = ascii(right(playlist_id, 1)) % count AS hidden",
    )


def recommend_artists(
    memberships: DataFrame, size: int = 10, num_hashes: int = 6
) -> DataFrame:
    """Return the top ``size`` artists not already in each playlist, with their ``suggestion_rank``.

    An artist's score is the fraction of a neighbourhood's playlists that contain it, summed over the playlist's
    neighbourhoods; ties go to the smaller id. Each ranking is scanned only until no unread artist can reach the
    top ``size`` (Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2003).
    """
    memberships = materialize(memberships.select("playlist_id", "artist_id"))
    artist_keys = assign_surrogate_keys(
        memberships.select("artist_id").distinct(), "artist_id", "artist"
    )
    playlist_keys = assign_surrogate_keys(
        memberships.select("playlist_id").distinct(), "playlist_id", "playlist"
    )
    keyed_neighbourhoods = shuffled_join(
        build_neighbourhoods(memberships, num_hashes), playlist_keys, "playlist_id"
    )
    neighbourhoods = materialize(keyed_neighbourhoods.drop("playlist_id"))
    keyed_memberships = shuffled_join(
        shuffled_join(memberships, playlist_keys, "playlist_id"),
        artist_keys,
        "artist_id",
    )
    playlist_artists = materialize(keyed_memberships.select("playlist", "artist"))
    rankings = materialize(_build_paged_rankings(playlist_artists, neighbourhoods))

    # The top ``artists + size`` entries include ``size`` new artists even if all the existing ones rank first.
    scan_depths = neighbourhoods.selectExpr(
        "playlist", "neighbourhood", f"(artists + {size}) DIV {_PAGE} + 1 AS pages"
    )
    converged_results = []
    while True:
        with (
            ScratchTable(_with_upper_bounds(scan_depths, rankings)) as scan_state,
            ScratchTable(
                _select_candidates(scan_state.frame, rankings, playlist_artists, size)
            ) as candidates,
        ):
            top_artists = materialize(
                _top_candidates(candidates.frame, scan_state.frame, rankings, size)
            )
            unconverged = ScratchTable(
                _unconverged_playlists(
                    scan_state.frame, top_artists.where(col("suggestion_rank") == size)
                )
            )
        converged_results.append(
            shuffled_join(top_artists, unconverged.frame, "playlist", "left_anti")
        )
        if not unconverged.rows:
            break
        scan_depths = unconverged.frame.withColumn("pages", col("pages") * 4)
    recommendations = shuffled_join(
        shuffled_join(
            reduce(DataFrame.union, converged_results), artist_keys, "artist"
        ),
        playlist_keys,
        "playlist",
    )
    return recommendations.select("playlist_id", "suggestion_rank", "artist_id")


def build_neighbourhoods(memberships: DataFrame, num_hashes: int) -> DataFrame:
    """Return one row per ``playlist_id`` and ``neighbourhood``, with their sizes in ``artists`` and ``playlists``.

    An additional global neighbourhood contains all playlists, so that none runs out of candidates early.
    """
    min_hashes = ", ".join(
        f"min(xxhash64({seed}, artist_id))" for seed in range(num_hashes)
    )
    assignments = (
        memberships.groupBy("playlist_id")
        .agg(
            count("*").alias("artists"),
            expr(f"array(0L, {min_hashes}) AS neighbourhoods"),
        )
        .selectExpr(
            "playlist_id", "artists", "explode(neighbourhoods) AS neighbourhood"
        )
    )
    shared_neighbourhoods = (
        assignments.groupBy("neighbourhood")
        .agg(count("*").alias("playlists"))
        .where("playlists > 1")
    )
    return shuffled_join(assignments, shared_neighbourhoods, "neighbourhood")


def _build_paged_rankings(
    playlist_artists: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return one row per ``neighbourhood`` and ``page``, with ``artists`` and ``scores`` in descending score order."""
    grouped = shuffled_join(playlist_artists, neighbourhoods, "playlist").groupBy(
        "neighbourhood", "artist"
    )
    scores = grouped.agg(
        expr(f"count(*) * {SCORE_UNIT} DIV (max(playlists) + 1) AS score")
    )
    ranked = (
        RangePartitions.of(scores, ["neighbourhood"], [desc("score"), "artist"])
        .with_row_number("place")
        .frame
    )
    return (
        ranked.groupBy("neighbourhood", expr(f"(place - 1) DIV {_PAGE} AS page"))
        .agg(expr("sort_array(collect_list(struct(place, artist, score))) AS entries"))
        .selectExpr(
            "neighbourhood",
            "page",
            "entries.artist AS artists",
            "entries.score AS scores",
        )
    )


def _with_upper_bounds(scan_depths: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add each ranking's first unread artist (``rival``), its score (``ceiling``) and the playlist total (``slack``).

    A fully scanned ranking has a null ``rival`` and a ``ceiling`` of 0.
    """
    first_entries = rankings.selectExpr(
        "neighbourhood", "page AS pages", "artists[0] AS rival", "scores[0] AS ceiling"
    )
    scan_state = shuffled_join(
        scan_depths,
        first_entries.where("pages > 0"),
        ["neighbourhood", "pages"],
        "left",
    ).fillna({"ceiling": 0})
    return scan_state.withColumn(
        "slack", F.sum("ceiling").over(Window.partitionBy("playlist"))
    )


def _select_candidates(
    scan_state: DataFrame, rankings: DataFrame, playlist_artists: DataFrame, size: int
) -> DataFrame:
    """Return new artists on the scanned pages that could reach the top ``size``, with their partial ``score``.

    ``doubt`` is an upper bound on the score an artist can still gain from rankings where it has not been seen yet.
    """
    page_requests = scan_state.selectExpr(
        "*", "explode(sequence(0, pages - 1)) AS page"
    )
    page_key = struct("neighbourhood", "page").alias("address")
    pages = rankings.select(page_key, "artists", "scores")
    scanned_pages = tiled_join(
        page_requests.select(page_key, "playlist", "ceiling", "slack"), pages, "address"
    )
    existing_artists = shuffled_join(
        playlist_artists, scan_state, "playlist", "left_semi"
    ).selectExpr(
        "playlist", "array(artist) AS artists", "array(bigint(NULL)) AS scores"
    )
    # Shuffle pages as arrays and explode them only after repartitioning by playlist for the aggregation.
    num_partitions = int(
        scan_state.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partial_scores = (
        scanned_pages.unionByName(existing_artists, allowMissingColumns=True)
        .repartition(num_partitions, "playlist")
        .selectExpr("playlist", "ceiling", "slack", _EXPLODE_ENTRIES_SQL)
        .groupBy("playlist", "artist")
        .agg(
            expr("sum(score) AS score"),
            expr("max(slack) - sum(ceiling) AS doubt"),
            expr("bool_or(score IS NULL) AS is_own"),
        )
        .where("NOT is_own")
    )
    playlist_window = Window.partitionBy("playlist")
    ranked = partial_scores.withColumn(
        "place", row_number().over(playlist_window.orderBy(desc("score")))
    )
    with_threshold = ranked.withColumn(
        "bar", F.max(expr(f"IF(place = {size}, score, 0)")).over(playlist_window)
    )
    return with_threshold.where("score + doubt >= bar").select(
        "playlist", "artist", "score", "doubt"
    )


def _top_candidates(
    candidates: DataFrame, scan_state: DataFrame, rankings: DataFrame, size: int
) -> DataFrame:
    """Return each playlist's top ``size`` candidates by total score across all its neighbourhoods."""
    incomplete_scans = scan_state.where("rival IS NOT NULL").select(
        "playlist", "neighbourhood", "pages"
    )
    tail_pages = shuffled_join(
        rankings.where("page > 0"),
        incomplete_scans.select("neighbourhood").distinct(),
        "neighbourhood",
    )
    lookup_keys = shuffled_join(
        candidates.where("doubt > 0").select("playlist", "artist"),
        incomplete_scans,
        "playlist",
    )
    tail_scores = shuffled_join(
        lookup_keys,
        tail_pages.selectExpr("neighbourhood", "page", _EXPLODE_ENTRIES_SQL),
        ["neighbourhood", "artist"],
    )
    partial_scores = candidates.drop("doubt").union(
        tail_scores.where("page >= pages").select("playlist", "artist", "score")
    )
    total_scores = partial_scores.groupBy("playlist", "artist").agg(
        F.sum("score").alias("score")
    )
    return top_per_key(
        total_scores, ["playlist"], [desc("score"), "artist"], size, "suggestion_rank"
    )


def _unconverged_playlists(
    scan_state: DataFrame, last_suggestions: DataFrame
) -> DataFrame:
    """Return the ``pages`` scanned per neighbourhood for playlists whose last suggestion could still be outranked.

    At best, an unread artist ties with the first unread entry of every ranking, and then its id cannot be smaller.
    """
    incomplete_by_playlist = scan_state.where("rival IS NOT NULL").groupBy("playlist")
    upper_bounds = incomplete_by_playlist.agg(
        F.max("slack").alias("slack"), F.max("rival").alias("rival")
    )
    unconverged = shuffled_join(upper_bounds, last_suggestions, "playlist").where(
        "(-slack, rival) < (-score, artist)"
    )
    return shuffled_join(scan_state, unconverged, "playlist", "left_semi").select(
        "playlist", "neighbourhood", "pages"
    )
