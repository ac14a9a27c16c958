"""Entry points that run the analytics queries on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracklake.analytics import followers, genres, sketches, snapshots
from tracklake.layers import silver
from tracklake.sources.catalog import SILVER, Catalog
from tracklake.sources.tables import REPORT_DATE, read_table, read_tables


def genre_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular tracks in each genre."""
    return genres.top_tracks(*read_tables(spark, data_dir, "raw_tracks", "raw_artists"))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for genre pairs that share artists."""
    return genres.compute_cooccurrence(read_table(spark, data_dir, "raw_artists"))


def genre_release_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track counts and mean popularity by genre and release year, with subtotals."""
    return genres.rollup_by_release_year(
        *read_tables(spark, data_dir, "raw_tracks", "raw_artists")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists that entered or left each playlist between consecutive snapshots."""
    return snapshots.find_membership_changes(
        read_table(spark, data_dir, "playlist_snapshots")
    )


def playlist_artist_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous membership intervals for each playlist and artist."""
    return snapshots.find_membership_intervals(
        read_table(spark, data_dir, "playlist_snapshots")
    )


def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's daily and rolling 7-day share of playlist memberships."""
    return snapshots.compute_genre_shares(
        read_table(spark, data_dir, "playlist_snapshots")
    )


def artist_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's follower growth between profile fetch dates."""
    return followers.compute_follower_growth(
        read_table(spark, data_dir, "api_responses")
    )


def snapshot_followers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot member with its follower count as of the snapshot date."""
    return followers.join_followers_as_of(
        *read_tables(spark, data_dir, "playlist_snapshots", "api_responses")
    )


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct playlist and artist counts per genre."""
    return sketches.estimate_genre_reach(
        read_table(spark, data_dir, "raw_playlist_artists")
    )


def approx_rolling_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily, rolling 7-day and cumulative distinct artist counts from stored daily sketches."""
    daily_sketches = sketches.build_daily_artist_sketches(
        read_table(spark, data_dir, "playlist_snapshots")
    )
    stored_sketches = Catalog.scratch(spark).replace_table(
        SILVER, sketches.DAILY_ARTISTS_TABLE, daily_sketches
    )
    return sketches.estimate_rolling_distinct_artists(stored_sketches)


def approx_follower_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate follower percentiles per genre."""
    return sketches.estimate_follower_percentiles(
        read_table(spark, data_dir, "raw_artists")
    )


def approx_most_credited_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists that account for a large share of all playlist credits, with approximate counts."""
    return sketches.estimate_most_credited_artists(
        read_table(spark, data_dir, "api_responses")
    )
