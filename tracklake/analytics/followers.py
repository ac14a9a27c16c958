"""Follower count time series built from repeated artist profile fetches.

Fetches are first deduplicated to the latest per artist and UTC day, so each artist has at most one row per day
regardless of fetch frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, struct

from tracklake.analytics import entities
from tracklake.functions.dates import utc_date
from tracklake.operators.joins import as_of_join
from tracklake.operators.picking import last_per_key
from tracklake.sources.responses import ARTIST, RECENCY_COLUMNS, ok_responses


def compute_follower_growth(responses: DataFrame) -> DataFrame:
    """Compute each artist's follower change and daily growth rate between successive dates with a follower count."""
    daily_counts = last_per_key(
        _extract_follower_counts(responses).where("followers IS NOT NULL"),
        ["artist_id", "fetch_date"],
        RECENCY_COLUMNS,
    )
    previous_fetch = lag(struct("fetch_date", "followers")).over(
        Window.partitionBy("artist_id").orderBy("fetch_date")
    )
    return (
        daily_counts.withColumn("earlier", previous_fetch)
        .where("earlier IS NOT NULL")
        .selectExpr(
            "artist_id",
            "fetch_date",
            "earlier.fetch_date AS previous_date",
            "followers",
            "try_subtract(followers, earlier.followers) AS follower_change",
            "try_divide(follower_change, earlier.followers) / datediff(fetch_date, previous_date) AS daily_growth",
        )
    )


def join_followers_as_of(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each snapshot member to the follower count of its latest profile fetched on or before the snapshot date."""
    daily_counts = last_per_key(
        _extract_follower_counts(responses),
        ["artist_id", "fetch_date"],
        RECENCY_COLUMNS,
    ).selectExpr(
        "artist_id",
        "fetch_date AS snapshot_date",
        "fetched_at AS profile_fetched_at",
        "followers",
    )
    joined = as_of_join(
        entities.snapshot_members(snapshots).drop("popularity"),
        daily_counts,
        "artist_id",
        "snapshot_date",
    )
    return joined.select(
        "playlist_id", "snapshot_date", "artist_id", "profile_fetched_at", "followers"
    )


def _extract_follower_counts(responses: DataFrame) -> DataFrame:
    return ok_responses(responses, ARTIST).select(
        expr("request_key AS artist_id"),
        utc_date("fetched_at").alias("fetch_date"),
        *RECENCY_COLUMNS,
        expr("payload.followers.total AS followers"),
    )
