"""Track rankings, rollups and co-occurrence by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr

from tracklake.analytics import entities
from tracklake.analytics.genre_sets import GenreSets
from tracklake.operators.joins import lookup_join
from tracklake.operators.picking import top_per_key
from tracklake.operators.sets import fingerprint, pairs_within
from tracklake.sources.scratch import materialize


def top_tracks(tracks: DataFrame, artists: DataFrame, size: int = 10) -> DataFrame:
    """Rank each genre's ``size`` most popular tracks, breaking ties by track ID, and look up names only for those."""
    rated_tracks = entities.aggregate_tracks(tracks).where("popularity IS NOT NULL")
    genre_sets = GenreSets.of(tracks, artists)
    order_by = [desc("popularity"), "track_id"]
    # Prune before exploding: a track outside the top N of its genre set cannot be in the top N of any of its genres.
    candidates = top_per_key(
        genre_sets.tracks.join(rated_tracks, "track_id"),
        ["genre_set"],
        order_by,
        size,
        "set_rank",
    )
    ranked = top_per_key(
        genre_sets.per_genre(candidates), ["genre"], order_by, size, "chart_rank"
    )
    top_tracks = materialize(
        ranked.select("genre", "chart_rank", "track_id", "popularity")
    )
    track_names = (
        lookup_join(
            entities.valid_track_rows(tracks), top_tracks, "track_id", "left_semi"
        )
        .groupBy("track_id")
        .agg(expr("min(nullif(trim(track_name), '')) AS track_name"))
    )
    return top_tracks.join(track_names, "track_id").select(
        "genre", "chart_rank", "track_id", "track_name", "popularity"
    )


def compute_cooccurrence(artists: DataFrame) -> DataFrame:
    """Compute the shared artist count and lift for each pair of co-occurring genres.

    Artists with identical genres are pre-aggregated, so pairs are generated once per genre combination.
    """
    artist_genres = materialize(entities.artist_genres(artists))
    combinations = (
        artist_genres.groupBy("artist_id")
        .agg(fingerprint("genre").alias("content"))
        .where("content.size > 1")
        .groupBy("content")
        .agg(F.min("artist_id").alias("artist_id"), count("*").alias("artists"))
    )
    combination_genres = materialize(
        lookup_join(artist_genres, combinations.drop("content"), "artist_id")
    )
    pairs = pairs_within(combination_genres, "artist_id", "genre").groupBy(
        "genre_a", "genre_b"
    )
    pair_counts = pairs.agg(F.sum("artists").alias("artists_both"))
    genre_counts = artist_genres.groupBy("genre").count()
    for side in "ab":
        pair_counts = lookup_join(
            pair_counts,
            genre_counts.toDF(f"genre_{side}", f"artists_{side}"),
            f"genre_{side}",
        )
    lift = (
        expr("artists_both / artists_a / artists_b")
        * artist_genres.agg(count_distinct("artist_id")).scalar()
    )
    return pair_counts.select(
        "genre_a",
        "genre_b",
        "artists_both",
        "artists_a",
        "artists_b",
        lift.alias("lift"),
    )


def rollup_by_release_year(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute track counts and mean popularity by genre and release year, with subtotals.

    Each track has one genre set and one year, so partial aggregates at that grain roll up without double counting.
    """
    genre_sets = GenreSets.of(tracks, artists)
    partial_sums = materialize(
        genre_sets.tracks.join(
            entities.aggregate_tracks(tracks).where("release_year IS NOT NULL"),
            "track_id",
        )
        .groupBy("genre_set", "release_year")
        .agg(
            count("*").alias("tracks"),
            F.sum("popularity").alias("points"),
            count("popularity").alias("rated"),
        )
    )
    totals = (
        genre_sets.per_genre(partial_sums)
        .unionByName(partial_sums.drop("genre_set"), allowMissingColumns=True)
        .groupingSets([["genre", "release_year"], ["genre"]], "genre", "release_year")
        .agg(
            expr("sum(tracks) AS tracks"),
            expr("try_divide(sum(points), sum(rated)) AS mean_popularity"),
        )
    )
    return totals.selectExpr(
        """CASE WHEN genre IS NULL THEN IF(release_year IS NULL, 'total', 'year')
                ELSE IF(release_year IS NULL, 'genre', 'genre_year') END AS grain""",
        "*",
    )
