"""Bronze layer: extract playlist artists, resolve their names to profiles and look up their top tracks.

Each step is a join against the landed responses. A failed or missing lookup drops only the rows that
depend on it. Bronze tables store every value as a string, exactly as the API returned it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr, inline, lit

from tracklake.functions.display import number_to_text
from tracklake.functions.text import join_genres
from tracklake.layers.playlists import Crawl, credited_artists
from tracklake.operators.cleaning import stringify_columns
from tracklake.operators.joins import lookup_join
from tracklake.operators.ordering import RangePartitions
from tracklake.sources.responses import (
    ARTIST,
    AUDIO_FEATURES,
    PLAYLIST_TRACKS,
    RECENCY_COLUMNS,
    SEARCH,
    TOP_TRACKS,
    current_responses,
)

PLAYLIST_ARTISTS_TABLE = "df_lista"
ARTIST_DETAILS_TABLE = "df_artist_details"
TOP_TRACKS_TABLE = "df_top_tracks"
TABLES = (PLAYLIST_ARTISTS_TABLE, ARTIST_DETAILS_TABLE, TOP_TRACKS_TABLE)

DEFAULT_MARKET = "BR"


def profile_fields() -> list[Column]:
    """Return the flattened columns of an artist response's ``payload``."""
    return [
        expr("payload.name AS name"),
        join_genres("payload.genres").alias("genres"),
        expr("payload.popularity AS popularity"),
        expr("payload.followers.total AS followers"),
        expr("payload.external_urls.spotify AS url"),
    ]


def track_fields() -> list[Column]:
    """Return the flattened string columns of a ``track`` struct from a top-tracks response."""
    return [
        expr("track.id AS track_id"),
        expr("track.name AS track_name"),
        number_to_text(col("track.popularity")).alias("popularity"),
        expr("track.album.name AS album_name"),
        expr("track.album.release_date AS release_date"),
        expr("track.preview_url AS preview_url"),
        number_to_text(col("track.duration_ms")).alias("duration_ms"),
        expr("track.external_urls.spotify AS external_url"),
    ]


def first_hit_id() -> Column:
    """Return the id of the first hit in a search response's ``payload``, with no fallback to later hits."""
    return expr("get(payload.artists.items, 0).id")


def endpoint_filters(market: str, crawl_config: Crawl = Crawl()) -> dict[str, Column]:
    """Map each endpoint to a predicate that selects the responses used to build the bronze tables."""
    match_all = lit(True)
    playlist_filter = (
        col("request_key").isin(*crawl_config.playlist_ids)
        if crawl_config.playlist_ids
        else match_all
    )
    return {
        PLAYLIST_TRACKS: playlist_filter,
        ARTIST: match_all,
        SEARCH: match_all,
        TOP_TRACKS: col("market") == market,
    }


def current_profiles(responses: DataFrame) -> DataFrame:
    """Return the latest ``payload`` per requested ``artist_id``. The id in the payload may differ."""
    return current_responses(responses, ARTIST).withColumnRenamed(
        "request_key", "artist_id"
    )


def artist_profiles(responses: DataFrame) -> DataFrame:
    """Return the latest flattened, typed profile of each artist requested by id."""
    return current_profiles(responses).select(
        "artist_id", expr("payload.id AS profile_id"), *profile_fields()
    )


def search_results(responses: DataFrame) -> DataFrame:
    """Return the latest ``hit_id`` per searched ``name``, which is null if the search had no hits."""
    return current_responses(responses, SEARCH).select(
        expr("request_key AS name"), first_hit_id().alias("hit_id")
    )


def search_artist_ids(responses: DataFrame) -> DataFrame:
    """Map each searched ``artist_name`` to its ``artist_id``, dropping unresolved names."""
    return (
        search_results(responses)
        .where("hit_id IS NOT NULL")
        .toDF("artist_name", "artist_id")
    )


def track_lists(responses: DataFrame, market: str) -> DataFrame:
    """Return the latest ``tracks`` array and its ``RECENCY_COLUMNS`` per ``artist_id`` in one market."""
    latest = current_responses(responses.where(col("market") == market), TOP_TRACKS)
    return latest.selectExpr(
        "request_key AS artist_id", *RECENCY_COLUMNS, "payload.tracks"
    )


def playlist_members(responses: DataFrame, crawl_config: Crawl = Crawl()) -> DataFrame:
    """Return the artists credited on usable pages of the configured playlists, each with its first credit."""
    return credited_artists(crawl_config.pages(responses))


def playlist_artists(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build ``df_lista``: each playlist's artists that have a profile, with their first track."""
    return select_playlist_artist_columns(lookup_join(members, profiles, "artist_id"))


def select_playlist_artist_columns(members: DataFrame) -> DataFrame:
    """Select the ``df_lista`` columns from playlist members joined to their profile ``payload``."""
    genres = join_genres("payload.genres", ",").alias("genres")
    flattened = members.select(
        "playlist_id",
        genres,
        "payload.id",
        "payload.name",
        "payload.popularity",
        "track_name",
    )
    return stringify_columns(flattened)


def artist_details(
    artists: DataFrame, resolved_ids: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build ``df_artist_details`` by resolving each distinct name in ``artists`` to a profile.

    A search may match another artist with the same name. Names that resolve to one artist produce duplicate rows.
    """
    names = artists.selectExpr("name AS artist_name").distinct()
    return select_artist_detail_columns(
        lookup_join(
            resolved_ids.join(names, "artist_name", "left_semi"), profiles, "artist_id"
        )
    )


def select_artist_detail_columns(profiles: DataFrame) -> DataFrame:
    """Select the ``df_artist_details`` columns from each profile ``payload``."""
    return stringify_columns(profiles.select("payload.id", *profile_fields()))


def top_tracks(artists: DataFrame, artist_tracks: DataFrame) -> DataFrame:
    """Build ``df_top_tracks`` by joining ``artists`` to their tracks. Duplicate artist ids produce duplicate tracks."""
    return explode_top_tracks(
        lookup_join(artists.selectExpr("id AS artist_id"), artist_tracks, "artist_id")
    )


def explode_top_tracks(artist_tracks: DataFrame) -> DataFrame:
    """Explode each artist's ``tracks`` array into ``df_top_tracks`` rows, dropping null elements."""
    tracks = artist_tracks.selectExpr("artist_id", "explode(tracks) AS track").where(
        "track IS NOT NULL"
    )
    return tracks.select("artist_id", *track_fields())


def rank_by_popularity(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank each playlist's artists by descending popularity, breaking ties by order of appearance."""
    artists = lookup_join(members, profiles, "artist_id").select(
        "playlist_id", "artist_id", "payload.name", "payload.popularity", "position"
    )
    partitions = RangePartitions.of(
        artists, ["playlist_id"], [desc_nulls_last("popularity"), "position"]
    )
    return partitions.with_row_number("place").frame.selectExpr(
        "playlist_id", "artist_id", "name", "popularity", "int(place) AS artist_rank"
    )


def audio_features(responses: DataFrame) -> DataFrame:
    """Extract ``track_id`` and 13 audio features from each batch's latest response, dropping all-null rows."""
    features = current_responses(responses, AUDIO_FEATURES).select(
        inline("payload.audio_features")
    )
    return features.withColumnRenamed("id", "track_id").dropna(how="all")
