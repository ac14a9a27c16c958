"""Compact bitset encoding of each track's genres.

A track inherits the genres of all its artists. Exploding to one row per track and genre would produce hundreds
of rows for each track of a heavily tagged artist. With a bitset, tracks that share the same genres are
pre-aggregated, and only the aggregates are exploded by genre.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, inline, monotonically_increasing_id

from tracklake.analytics import entities
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize


@dataclass(frozen=True)
class GenreSets:
    """Genre bitsets. ``tracks`` maps each ``track_id`` with a genre to its ``genre_set`` (up to 64 genres per word)."""

    tracks: DataFrame
    _vocabulary: DataFrame

    @classmethod
    def of(cls, tracks: DataFrame, artists: DataFrame) -> GenreSets:
        """Build genre sets from bronze tracks and artists, materializing the vocabulary to keep bit positions stable."""
        artist_genres = entities.artist_genres(artists)
        # IDs are consecutive within a partition, so rebalancing into fewer partitions packs them into fewer words.
        genres = artist_genres.select("genre").distinct().hint("rebalance")
        indexed_genres = genres.withColumn("number", monotonically_increasing_id())
        vocabulary = materialize(
            indexed_genres.selectExpr(
                "genre", "number DIV 64 AS word", "1L << int(number % 64) AS bit"
            )
        )
        artist_bitmasks = (
            lookup_join(artist_genres, vocabulary, "genre")
            .groupBy("artist_id", "word")
            .agg(bit_or("bit").alias("bits"))
        )
        track_bitsets = (
            lookup_join(entities.valid_track_rows(tracks), artist_bitmasks, "artist_id")
            .groupBy("track_id", "word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy("track_id")
            .agg(expr("sort_array(collect_list(struct(word, bits))) AS genre_set"))
        )
        return cls(track_bitsets, vocabulary)

    def per_genre(
        self,
        df: DataFrame,
        lookup: DataFrame | None = None,
        join_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Explode ``df`` into one row per ``genre`` in its ``genre_set``.

        If ``lookup`` is given, inner join the result to it on ``genre`` and ``join_keys``.
        """
        genres = (
            self._vocabulary
            if lookup is None
            else materialize(lookup.join(self._vocabulary, "genre"))
        )
        bitmasks = df.select("*", inline("genre_set")).drop("genre_set")
        return (
            lookup_join(bitmasks, genres, ["word", *join_keys])
            .where("bits & bit <> 0")
            .drop("word", "bits", "bit")
        )
