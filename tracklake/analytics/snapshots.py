"""Playlist membership changes and genre trends across dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    max_by,
    min_by,
)

from tracklake.analytics import entities
from tracklake.functions.dates import trailing_window_ends
from tracklake.functions.text import genre_tags
from tracklake.operators.cleaning import drop_missing_ids


def find_membership_intervals(snapshots: DataFrame) -> DataFrame:
    """Find continuous membership intervals per playlist and artist. A day without a snapshot does not end an interval."""
    return _group_consecutive_snapshots(snapshots).selectExpr(
        "playlist_id",
        "artist_id",
        "first_date",
        "last_date",
        "snapshots",
        "peak_popularity",
        "left_on IS NULL AS ongoing",
    )


def find_membership_changes(snapshots: DataFrame) -> DataFrame:
    """Find the artists that entered or left between consecutive snapshots, using membership interval boundaries."""
    boundaries = _group_consecutive_snapshots(snapshots).selectExpr(
        "playlist_id",
        "artist_id",
        """stack(2, first_date, absent_on, 'entered', left_on, last_date, 'left')
           AS (snapshot_date, previous_date, change)""",
    )
    return boundaries.dropna().select(
        "playlist_id", "snapshot_date", "artist_id", "previous_date", "change"
    )


def compute_genre_shares(snapshots: DataFrame) -> DataFrame:
    """Compute each genre's share of all playlist memberships per day and over the 7-day window ending on that day."""
    valid_rows = drop_missing_ids(snapshots, "id")
    genre_counts = _count_rolling_memberships(
        valid_rows.withColumn("genre", explode(genre_tags("genres"))), "genre"
    ).where("places > 0")
    totals = _count_rolling_memberships(valid_rows).toDF(
        "snapshot_date", "all_places", "all_places_7d"
    )
    return genre_counts.join(totals, "snapshot_date").selectExpr(
        "snapshot_date",
        "genre",
        "places",
        "places / all_places AS share",
        "places_7d / all_places_7d AS share_7d",
    )


def _group_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    """Group each artist's consecutive playlist snapshots into intervals (gaps and islands).

    ``snapshot_no`` minus the row number is constant within an interval. Window partitions have at most one row per day.
    """
    row_number = F.row_number().over(
        Window.partitionBy("playlist_id", "artist_id").orderBy("snapshot_date")
    )
    return (
        entities.sequence_snapshot_members(snapshots)
        .withColumn("stay", col("snapshot_no") - row_number)
        .groupBy("playlist_id", "artist_id", "stay")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshots"),
            F.max("popularity").alias("peak_popularity"),
            min_by("previous_date", "snapshot_date").alias("absent_on"),
            max_by("next_date", "snapshot_date").alias("left_on"),
        )
    )


def _count_rolling_memberships(df: DataFrame, *keys: str) -> DataFrame:
    grouped = df.groupBy(expr("snapshot_date AS day"), *keys)
    daily_counts = grouped.agg(count_distinct("playlist_id", "id").alias("places"))
    return (
        daily_counts.withColumn(
            "snapshot_date", explode(trailing_window_ends("day", 7))
        )
        .groupBy("snapshot_date", *keys)
        .agg(
            expr("sum(IF(day = snapshot_date, places, 0)) AS places"),
            F.sum("places").alias("places_7d"),
        )
    )
