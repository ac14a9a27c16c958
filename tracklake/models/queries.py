"""Queries that train and apply the models on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracklake.analytics.entities import playlist_memberships
from tracklake.models import embeddings, exits, genres, recommendations, sound
from tracklake.sources.tables import read_table, read_tables


def audio_mood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks with complete audio features into eight clusters by audio similarity."""
    return sound.mood_clusters(read_table(spark, data_dir, "track_audio"))


def audio_sound_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project tracks with complete audio features onto the first two principal components."""
    return sound.sound_map(read_table(spark, data_dir, "track_audio"))


def approx_audio_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for every track with complete audio features."""
    return sound.similar_tracks(read_table(spark, data_dir, "track_audio"))


def artist_genre_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every artist, tagged or not, from the audio features of its tracks."""
    return genres.suggest_genres(
        *read_tables(spark, data_dir, "raw_artists", "raw_tracks", "track_audio")
    )


def playlist_exit_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 21)
) -> DataFrame:
    """Predict the probability that each artist in a snapshot on or after ``cutoff`` is dropped by the next one."""
    return exits.predict_exits(
        read_table(spark, data_dir, "playlist_snapshots"), cutoff
    )


def playlist_artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new artists for every playlist, holding out one artist per playlist for evaluation."""
    split = recommendations.hold_out_one_artist(
        playlist_memberships(read_table(spark, data_dir, "raw_playlist_artists"))
    )
    return recommendations.recommend_artists(split.where("NOT hidden"))


def artist_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each artist from co-occurrence at nearby playlist positions."""
    return embeddings.artist_embeddings(read_table(spark, data_dir, "api_responses"))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five related artists for every credited artist by embedding similarity."""
    return embeddings.related_artists(artist_embeddings(spark, data_dir))
