"""Worklists of pending API requests for the crawler."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, expr, lit

from tracklake.layers import bronze, playlists
from tracklake.operators.cleaning import drop_missing_ids
from tracklake.operators.joins import lookup_join
from tracklake.operators.ordering import id_batches
from tracklake.sources.responses import ARTIST, PLAYLIST_TRACKS, SEARCH, TOP_TRACKS
from tracklake.sources.scratch import materialize

# Maximum number of track IDs per audio-features request.
AUDIO_BATCH_SIZE = 100


def audio_batches(
    tracks: DataFrame, audio: DataFrame, batch_size: int = AUDIO_BATCH_SIZE
) -> DataFrame:
    """Split the IDs of tracks without audio features into request batches, in ascending order."""
    track_ids = tracks.selectExpr("track_id", "false AS analysed").union(
        audio.selectExpr("track_id", "true")
    )
    coverage = (
        drop_missing_ids(track_ids, "track_id")
        .groupBy("track_id")
        .agg(bool_or("analysed").alias("analysed"))
    )
    return id_batches(coverage.where("NOT analysed"), "track_id", batch_size)


def unanswered_requests(
    responses: DataFrame, market: str = bronze.DEFAULT_MARKET
) -> DataFrame:
    """Return requests the bronze extraction needs that have no successful response, with their ``attempts`` count.

    Mirrors the extraction's joins using only key columns, and parses each endpoint's bodies once.
    """
    derived_requests = materialize(_requests_from_pages(responses))
    profiles = materialize(
        bronze.current_profiles(responses).select(
            "artist_id", "payload.id", "payload.name"
        )
    )
    credited_ids = derived_requests.where(f"endpoint = '{ARTIST}'").selectExpr(
        "request_key AS artist_id"
    )
    names = credited_ids.join(profiles, "artist_id").select("name").dropna().distinct()
    searches = materialize(
        names.join(
            bronze.search_results(responses).withColumn("ok", lit(True)), "name", "left"
        )
    )
    hit_ids = searches.selectExpr("hit_id AS artist_id").dropna()
    resolved_ids = (
        lookup_join(hit_ids, profiles, "artist_id")
        .selectExpr("id AS artist_id")
        .dropna()
    )

    missing_requests = [
        derived_requests.where(f"endpoint = '{PLAYLIST_TRACKS}'"),
        _build_requests(
            ARTIST,
            _unanswered_artist_ids(credited_ids.union(hit_ids), profiles),
            "artist_id",
        ),
        _build_requests(SEARCH, searches.where("ok IS NULL"), "name"),
        _build_requests(
            TOP_TRACKS,
            _unanswered_artist_ids(resolved_ids, bronze.track_lists(responses, market)),
            "artist_id",
            market,
        ),
    ]
    return _with_attempt_counts(reduce(DataFrame.union, missing_requests), responses)


def _requests_from_pages(responses: DataFrame) -> DataFrame:
    """Build requests for missing or failed pages that stop pagination, and for each artist on the usable pages."""
    pages = playlists.current_pages(responses)
    pagination = playlists.summarise_pagination(
        playlists.with_attempted_pages(pages, responses)
    )
    gaps = pagination.where("stop_reason IN ('missing_page', 'failed_page')")
    credits = playlists.playlist_credits(playlists.usable_pages(pages))
    page_requests = _build_requests(
        PLAYLIST_TRACKS, gaps, "playlist_id", page_offset="stop_offset"
    )
    return page_requests.union(_build_requests(ARTIST, credits, "artist_id").distinct())


def _build_requests(
    endpoint: str,
    df: DataFrame,
    key_column: str,
    market: str | None = None,
    page_offset: str = "NULL",
) -> DataFrame:
    return df.select(
        lit(endpoint).alias("endpoint"),
        col(key_column).alias("request_key"),
        expr(f"int({page_offset}) AS page_offset"),
        lit(market).cast("string").alias("market"),
    )


def _unanswered_artist_ids(artist_ids: DataFrame, fetched: DataFrame) -> DataFrame:
    return lookup_join(artist_ids, fetched, "artist_id", "left_anti").distinct()


def _with_attempt_counts(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add an ``attempts`` count to each request, using a struct join key for null-safe equality."""
    calls = responses.selectExpr(
        f"""struct(endpoint, request_key, IF(endpoint = '{PLAYLIST_TRACKS}', page_offset, NULL) AS page_offset,
                   IF(endpoint = '{TOP_TRACKS}', market, NULL) AS market) AS request""",
        "response_id",
    )
    attempts = calls.groupBy("request").agg(
        count_distinct("response_id").alias("attempts")
    )
    joined = requests.selectExpr("struct(*) AS request").join(
        attempts, "request", "left"
    )
    return joined.selectExpr("request.*", "coalesce(attempts, 0) AS attempts")
