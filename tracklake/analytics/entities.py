"""Shared analytics entities derived from the bronze tables and playlist snapshots.

IDs are trimmed, rows with missing IDs are dropped, and duplicate rows do not affect the aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lead, row_number

from tracklake.functions.parsing import (
    finite_or_null,
    parse_long,
    parse_popularity,
    parse_release_year,
)
from tracklake.functions.text import genre_tags
from tracklake.operators.cleaning import drop_missing_ids
from tracklake.operators.joins import lookup_join

# Continuous audio features. Key, mode, time signature and duration do not characterise how a track sounds.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)


def max_valid_popularity() -> Column:
    """Return an aggregate expression for the maximum valid value of the ``popularity`` string column."""
    return F.max(parse_popularity("popularity")).alias("popularity")


def aggregate_artists(artists: DataFrame) -> DataFrame:
    """Return the maximum valid ``popularity`` and ``followers`` per ``artist_id``."""
    return (
        drop_missing_ids(artists, "id")
        .groupBy(expr("id AS artist_id"))
        .agg(max_valid_popularity(), F.max(parse_long("followers")).alias("followers"))
    )


def artist_genres(artists: DataFrame) -> DataFrame:
    """Return distinct (``artist_id``, ``genre``) pairs."""
    exploded = drop_missing_ids(artists, "id").select(
        "id", explode(genre_tags("genres"))
    )
    return exploded.toDF("artist_id", "genre").distinct()


def valid_track_rows(tracks: DataFrame) -> DataFrame:
    """Return rows that have both an ``artist_id`` and a ``track_id``, without deduplicating."""
    return drop_missing_ids(tracks, "artist_id", "track_id")


def track_credits(tracks: DataFrame) -> DataFrame:
    """Return distinct (``artist_id``, ``track_id``) pairs."""
    return valid_track_rows(tracks).select("artist_id", "track_id").distinct()


def aggregate_tracks(tracks: DataFrame) -> DataFrame:
    """Return the maximum valid ``popularity`` and earliest ``release_year`` per ``track_id``."""
    return (
        valid_track_rows(tracks)
        .groupBy("track_id")
        .agg(
            max_valid_popularity(),
            F.min(parse_release_year("release_date")).alias("release_year"),
        )
    )


def credits_with_popularity(tracks: DataFrame) -> DataFrame:
    """Return the maximum valid ``popularity`` per ``artist_id`` and ``track_id``."""
    return (
        valid_track_rows(tracks)
        .groupBy("artist_id", "track_id")
        .agg(max_valid_popularity())
    )


def aggregate_audio_features(audio: DataFrame) -> DataFrame:
    """Return the maximum finite value of each ``AUDIO_FEATURES`` column per ``track_id``, or null if there is none."""
    max_exprs = [
        F.max(finite_or_null(col(feature))).alias(feature) for feature in AUDIO_FEATURES
    ]
    return drop_missing_ids(audio, "track_id").groupBy("track_id").agg(*max_exprs)


def playlist_memberships(playlist_artists: DataFrame) -> DataFrame:
    """Return distinct (``playlist_id``, ``artist_id``) pairs."""
    return (
        drop_missing_ids(playlist_artists, "id")
        .selectExpr("playlist_id", "id AS artist_id")
        .distinct()
    )


def snapshot_members(snapshots: DataFrame) -> DataFrame:
    """Return the maximum ``popularity`` per ``playlist_id``, ``snapshot_date`` and ``artist_id``."""
    grouped = drop_missing_ids(snapshots, "id").groupBy(
        "playlist_id", "snapshot_date", expr("id AS artist_id")
    )
    return grouped.agg(F.max("popularity").alias("popularity"))


def sequence_snapshot_members(snapshots: DataFrame) -> DataFrame:
    """Return snapshot members with their snapshot's ``snapshot_no``, ``previous_date`` and ``next_date``.

    A snapshot is numbered even if none of its rows has an artist ID. Each window partition has one row per day.
    """
    playlist_window = Window.partitionBy("playlist_id").orderBy("snapshot_date")
    snapshot_dates = (
        snapshots.select("playlist_id", "snapshot_date")
        .distinct()
        .select(
            "*",
            row_number().over(playlist_window).alias("snapshot_no"),
            lag("snapshot_date").over(playlist_window).alias("previous_date"),
            lead("snapshot_date").over(playlist_window).alias("next_date"),
        )
    )
    return lookup_join(
        snapshot_members(snapshots), snapshot_dates, ["playlist_id", "snapshot_date"]
    )
