"""Reconstruct playlists from paginated API responses.

A playlist is read page by page from offset 0 until the total declared by its first page is reached,
or a page is missing or empty. Pages before such a gap are kept, and pages after it are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when

from tracklake.sources.responses import PLAYLIST_TRACKS, current_responses

PAGE_SIZE = 100

# Page fetch states in ascending order of precedence. Every state except the last stops pagination.
_PAGE_STATES = ("missing_page", "failed_page", "empty_page", "filled")
_MISSING, _FAILED, _EMPTY, _FILLED = range(len(_PAGE_STATES))


@dataclass(frozen=True)
class Crawl:
    """The playlists to read (all ingested playlists by default) and the page size they were fetched with."""

    playlist_ids: Sequence[str] = ()
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if not 1 <= self.page_size <= PAGE_SIZE:
            raise ValueError(f"A page holds 1 to {PAGE_SIZE} items.")

    def pages(self, responses: DataFrame) -> DataFrame:
        """Return the usable pages of the selected playlists, without parsing other playlists' response bodies."""
        selected = (
            responses.where(col("request_key").isin(*self.playlist_ids))
            if self.playlist_ids
            else responses
        )
        return usable_pages(current_pages(selected), self.page_size)


def current_pages(responses: DataFrame) -> DataFrame:
    """Return ``playlist_id``, ``page_offset`` and ``payload`` for every page with a successful response."""
    return current_responses(responses, PLAYLIST_TRACKS).withColumnRenamed(
        "request_key", "playlist_id"
    )


def with_attempted_pages(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Add a null-payload row per request so ``summarise_pagination`` can distinguish failed from missing pages."""
    attempts = responses.where(f"endpoint = '{PLAYLIST_TRACKS}'").selectExpr(
        "request_key AS playlist_id", "page_offset"
    )
    return _drop_null_page_keys(pages).unionByName(attempts, allowMissingColumns=True)


def summarise_pagination(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return ``declared_total``, ``pages_read``, ``stop_reason`` and ``stop_offset`` for each playlist.

    A row of ``pages`` with a null payload represents a failed request. Each page also emits placeholders for the
    first page and the next page, so the first gap is a simple min aggregate and no task sorts a whole playlist.
    """
    state = f"CASE WHEN payload IS NULL THEN {_FAILED} WHEN size(payload.items) > 0 THEN {_FILLED} ELSE {_EMPTY} END"
    expected = pages.selectExpr(
        "playlist_id",
        "IF(page_offset = 0, payload.total, NULL) AS total",
        f"""stack(3, bigint(page_offset), {state}, bigint(page_offset) + {page_size}, {_MISSING}, 0L, {_MISSING})
            AS (start, state)""",
    ).where(f"start >= 0 AND start % {page_size} = 0")
    page_states = expected.groupBy("playlist_id", "start").agg(
        F.max("state").alias("state"), F.max("total").alias("total")
    )
    first_gaps = page_states.groupBy("playlist_id").agg(
        expr("max(total) AS declared_total"),
        expr(f"min(start) FILTER (WHERE state < {_FILLED}) AS gap"),
        expr(f"min_by(state, start) FILTER (WHERE state < {_FILLED}) AS gap_state"),
    )
    declared_end = "greatest(bigint(declared_total), 1)"
    stopped_early = expr(f"gap < {declared_end}")
    return first_gaps.select(
        "playlist_id",
        "declared_total",
        expr(f"ceil(least(gap, {declared_end}) / {page_size}) AS pages_read"),
        when(stopped_early, get(lit(list(_PAGE_STATES)), "gap_state"))
        .otherwise("complete")
        .alias("stop_reason"),
        when(stopped_early, expr("int(gap)")).alias("stop_offset"),
    )


def usable_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the pages reached by pagination. Joining on the page key avoids reshuffling the payloads."""
    keyed_pages = _drop_null_page_keys(pages)
    reachable_keys = (
        summarise_pagination(keyed_pages, page_size)
        .where("pages_read > 0")
        .selectExpr("playlist_id", "explode(sequence(0, pages_read - 1)) AS page_no")
        .selectExpr("playlist_id", f"int(page_no * {page_size}) AS page_offset")
    )
    return keyed_pages.join(reachable_keys, ["playlist_id", "page_offset"], "left_semi")


def playlist_items(pages: DataFrame) -> DataFrame:
    """Return one row per item in the given pages, including null items and items with a null track."""
    return _items(pages).selectExpr(
        "playlist_id",
        "page_offset",
        "page_offset + item_place AS item_position",
        "track.name AS track_name",
        "coalesce(array_size(track.artists), 0) AS credit_count",
        "get(track.artists, 0).id AS first_artist_id",
    )


def playlist_credits(pages: DataFrame) -> DataFrame:
    """Return one row per credit with an artist id; ``position`` orders the credits within a playlist."""
    credits = _items(pages).selectExpr(
        "*", "posexplode(track.artists.id) AS (credit_place, artist_id)"
    )
    return credits.where("artist_id <> ''").selectExpr(
        "playlist_id",
        "artist_id",
        "struct(page_offset, item_place, credit_place) AS position",
        "track.name AS track_name",
    )


def credited_artists(pages: DataFrame) -> DataFrame:
    """Count ``credits`` per playlist and artist, keeping the first credit's ``position`` and ``track_name``."""
    return (
        playlist_credits(pages)
        .groupBy("playlist_id", "artist_id")
        .agg(
            expr("count(*) AS credits"),
            expr("min(struct(position, track_name)) AS earliest"),
        )
        .select("playlist_id", "artist_id", "credits", "earliest.*")
    )


def _drop_null_page_keys(pages: DataFrame) -> DataFrame:
    """Drop null offsets up front so all plan branches share one parse; a join would filter only its own branch."""
    return pages.where("page_offset IS NOT NULL")


def _items(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "playlist_id",
        "page_offset",
        "posexplode(payload.items.track) AS (item_place, track)",
    )
