"""Audits of data loss during extraction: failed calls, incomplete pagination and incorrectly resolved names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, lit

from tracklake.layers import bronze, playlists
from tracklake.operators.joins import lookup_join
from tracklake.sources.responses import with_rejection_reason


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Count distinct responses by endpoint, status and ``outcome`` (``usable`` or a rejection reason)."""
    outcomes = with_rejection_reason(responses).withColumn(
        "outcome", expr("coalesce(reason, 'usable')")
    )
    return outcomes.groupBy("endpoint", "status", "outcome").agg(
        count_distinct("response_id").alias("responses")
    )


def playlist_completeness(responses: DataFrame) -> DataFrame:
    """Report the pages and items read and why pagination stopped, for each playlist with a landed response."""
    pages = playlists.current_pages(responses)
    pagination = playlists.summarise_pagination(
        playlists.with_attempted_pages(pages, responses)
    )
    item_counts = (
        playlists.usable_pages(pages)
        .groupBy("playlist_id")
        .agg(expr("sum(size(payload.items)) AS items"))
    )
    return pagination.join(item_counts, "playlist_id", "left").selectExpr(
        "playlist_id",
        "declared_total",
        "pages_read",
        "coalesce(items, 0) AS items_read",
        "stop_reason",
        "stop_offset",
    )


def name_resolution(responses: DataFrame) -> DataFrame:
    """Report, for each named artist, the search hit for that name and how many other artists share the name."""
    named_artists = (
        bronze.current_profiles(responses)
        .select("artist_id", "payload.name")
        .where("name IS NOT NULL")
    )
    searches = bronze.search_results(responses).withColumn("searched", lit(True))
    name_lookup = (
        named_artists.groupBy("name")
        .agg(expr("count(*) - 1 AS namesakes"))
        .join(searches, "name", "left")
    )
    return lookup_join(named_artists, name_lookup, "name").selectExpr(
        "artist_id",
        "name",
        "hit_id",
        """CASE WHEN searched IS NULL THEN 'not_searched'
                WHEN hit_id IS NULL THEN 'no_hit'
                WHEN hit_id = artist_id THEN 'same'
                ELSE 'other' END AS outcome""",
        "namesakes",
    )
