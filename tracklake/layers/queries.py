"""Standalone queries that run individual layer stages on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracklake.layers import bronze, playlists, silver
from tracklake.sources.tables import REPORT_DATE, read_table, read_tables


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages used to reconstruct playlists, each with its source response."""
    pages = playlists.usable_pages(
        playlists.current_pages(read_table(spark, data_dir, "api_responses"))
    )
    return pages.selectExpr(
        "playlist_id",
        "page_offset",
        "response_id",
        "fetched_at",
        "size(payload.items) AS items",
    )


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's first position and credit count per playlist, even if no profile has been ingested."""
    members = bronze.playlist_members(read_table(spark, data_dir, "api_responses"))
    return members.select(
        "playlist_id", "artist_id", "position.*", "track_name", "credits"
    )


def playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's items with their positions across all of its pages."""
    pages = playlists.current_pages(read_table(spark, data_dir, "api_responses"))
    return playlists.playlist_items(playlists.usable_pages(pages))


def playlist_artist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each playlist's artists by popularity, breaking ties by first appearance."""
    responses = read_table(spark, data_dir, "api_responses")
    return bronze.rank_by_popularity(
        bronze.playlist_members(responses), bronze.current_profiles(responses)
    )


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest flattened, typed profile of every artist requested by id."""
    return bronze.artist_profiles(read_table(spark, data_dir, "api_responses"))


def search_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each searched name with the artist id of its first result."""
    return bronze.search_artist_ids(read_table(spark, data_dir, "api_responses"))


def clean_playlist_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and trim the bronze playlist artists, and drop incomplete rows."""
    return silver.clean_playlist_artists(
        read_table(spark, data_dir, "raw_playlist_artists")
    )


def clean_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and trim the bronze artist details, and drop incomplete rows."""
    return silver.clean_artists(read_table(spark, data_dir, "raw_artists"))


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and trim the bronze top tracks, fill missing preview URLs and drop incomplete rows."""
    return silver.clean_tracks(read_table(spark, data_dir, "raw_tracks"))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the artist dimension to one row per listed genre, as used by the genre view."""
    return silver.explode_genres(
        silver.dim_artist(read_table(spark, data_dir, "raw_artists"))
    )
