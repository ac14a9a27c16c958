"""The silver layer: three typed, null-free dimensions with an optional cleaning step.

A dimension has one row per bronze row and needs no shuffle. Duplicates and surrounding spaces are kept unless
the cleaning step runs first, which also drops incomplete rows instead of filling them with defaults.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, lit

from tracklake.functions.display import format_duration, format_followers
from tracklake.functions.parsing import parse_date, parse_int
from tracklake.functions.text import split_genres
from tracklake.layers import bronze
from tracklake.operators.cleaning import clean_rows

# Default for each silver column when the bronze value is null or cannot be parsed.
DEFAULTS = {
    "id_artista": "unknown_id",
    "id_faixa": "unknown_id",
    "nome_artista": "unknown_name",
    "nome_musica": "unknown_track",
    "nome_faixa": "unknown_track",
    "nome_album": "unknown_album",
    "genero": "unknown_genre",
    "url_spotify": "unknown_url",
    "popularidade": 0,
    "qt_seguidores": "0",
    "data_lancamento": date(1900, 1, 1),
    "duracao_minutos": "0:00",
}
MISSING_PREVIEW = "unknown_preview_url"


def clean_playlist_artists(playlist_artists: DataFrame) -> DataFrame:
    """Drop exact duplicates and incomplete rows from bronze playlist artists, and trim their text columns."""
    return clean_rows(playlist_artists, trim=["genres", "id", "name", "track_name"])


def clean_artists(artists: DataFrame) -> DataFrame:
    """Drop exact duplicates and incomplete rows from bronze artist details; trim all but followers and url."""
    return clean_rows(artists, trim=["id", "name", "genres", "popularity"])


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Drop exact duplicates from bronze top tracks, trim them, fill missing previews and drop incomplete rows."""
    return clean_rows(
        tracks, trim=tracks.columns, fill={"preview_url": MISSING_PREVIEW}
    )


def dim_playlist(playlist_artists: DataFrame) -> DataFrame:
    """Build one row per playlist and artist, with the artist's popularity and first track (``nome_musica``)."""
    columns = _fill_defaults(
        id_artista="id",
        nome_artista="name",
        nome_musica="track_name",
        genero="genres",
        popularidade=parse_int("popularity"),
    )
    return playlist_artists.select("playlist_id", *columns)


def dim_artist(artists: DataFrame) -> DataFrame:
    """Build the artist dimension, with follower counts formatted for display."""
    columns = _fill_defaults(
        id_artista="id",
        nome_artista="name",
        genero="genres",
        popularidade=parse_int("popularity"),
        qt_seguidores=format_followers("followers"),
        url_spotify="url",
    )
    return artists.select(columns)


def dim_track(tracks: DataFrame) -> DataFrame:
    """Build one row per artist and track, with a parsed release date and a duration in minutes and seconds."""
    columns = _fill_defaults(
        id_artista="artist_id",
        id_faixa="track_id",
        nome_faixa="track_name",
        popularidade=parse_int("popularity"),
        nome_album="album_name",
        data_lancamento=parse_date("release_date"),
        duracao_minutos=format_duration("duration_ms"),
        url_spotify="external_url",
    )
    return tracks.select(columns)


def explode_genres(dimension: DataFrame) -> DataFrame:
    """Explode ``genero`` to one row per genre, keeping empty and duplicate values."""
    return dimension.withColumn("genero", explode(split_genres("genero")))


def _fill_defaults(**sources: Column | str) -> list[Column]:
    return [
        coalesce(source, lit(DEFAULTS[name])).alias(name)
        for name, source in sources.items()
    ]


@dataclass(frozen=True)
class Dimension:
    """A silver table, its bronze source table, and its cleaning and conversion steps."""

    table: str
    source: str
    clean: Callable[[DataFrame], DataFrame]
    convert: Callable[[DataFrame], DataFrame]

    def build(self, source_df: DataFrame, clean: bool = False) -> DataFrame:
        """Build the dimension from its bronze rows, optionally cleaning them first."""
        return self.convert(self.clean(source_df) if clean else source_df)


PLAYLISTS = Dimension(
    "dim_playlist", bronze.PLAYLIST_ARTISTS_TABLE, clean_playlist_artists, dim_playlist
)
ARTISTS = Dimension(
    "dim_artista", bronze.ARTIST_DETAILS_TABLE, clean_artists, dim_artist
)
TRACKS = Dimension("dim_faixa", bronze.TOP_TRACKS_TABLE, clean_tracks, dim_track)
DIMENSIONS = (PLAYLISTS, ARTISTS, TRACKS)
