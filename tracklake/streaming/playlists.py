"""Incremental playlist updates that handle out-of-order and refetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracklake.layers.playlists import credited_artists, current_pages, usable_pages
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.responses import (
    PAYLOAD_SCHEMAS,
    PLAYLIST_TRACKS,
    RECENCY_COLUMNS,
)
from tracklake.sources.scratch import ScratchTable
from tracklake.streaming.jobs import StreamJob

_PAGE_SCHEMA = (
    "playlist_id string, page_offset int, fetched_at timestamp, response_id bigint, "
    f"payload struct<{PAYLOAD_SCHEMAS[PLAYLIST_TRACKS]}>"
)
_MEMBER_SCHEMA = (
    "playlist_id string, artist_id string, credits bigint, track_name string"
)
_MEMBER_KEY = ["playlist_id", "artist_id"]


def playlist_assembly(responses: DataFrame, folder: str) -> StreamJob:
    """Maintain a table of each playlist's credited artists, with their credit count and first track.

    One page can make all later pages usable or unusable, so every playlist affected by a micro-batch is rebuilt
    from its stored pages. Pages are stored as table rows rather than one state object, so a playlist of any length
    is distributed across the cluster. Only changed rows are written.
    """
    spark = responses.sparkSession
    pages = KeyedTable(
        spark,
        f"{folder}/pages",
        _PAGE_SCHEMA,
        ["playlist_id", "page_offset"],
        RECENCY_COLUMNS,
    )
    members = KeyedTable(spark, f"{folder}/table", _MEMBER_SCHEMA, _MEMBER_KEY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_ids = (
            pages.commit(batch_id, current_pages(batch_df))
            .select("playlist_id")
            .distinct()
        )
        rebuilt = credited_artists(
            usable_pages(pages.read(before=batch_id + 1, only=affected_ids))
        ).drop("position")
        existing = members.read(before=batch_id, only=affected_ids).selectExpr(
            *_MEMBER_KEY, "(credits, track_name) AS former"
        )
        joined = rebuilt.join(existing, _MEMBER_KEY, "full")
        with ScratchTable(
            joined.where("NOT former <=> (credits, track_name)")
        ) as changes:
            upserts = changes.frame.where("credits > 0")
            deletes = changes.frame.where("credits IS NULL")
            members.commit(batch_id, upserts.drop("former"), deletes=deletes)

    return StreamJob.per_batch(
        responses.where(f"endpoint = '{PLAYLIST_TRACKS}'"),
        folder,
        write_batch,
        members.read,
    )
