"""Batch jobs that read a directory of input tables, write to a scratch catalog and return their output.

Use them to try a job on real input without modifying published tables. The CLI runs the same jobs against a
named catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from tracklake.layers import bronze, silver
from tracklake.layers.playlists import Crawl, playlist_items
from tracklake.plans import audio, compaction, export, history, refresh, worklists
from tracklake.sources import responses as api
from tracklake.sources.catalog import BRONZE, GOLD, QUARANTINE, SILVER, Catalog
from tracklake.sources.csv_exports import read_exports
from tracklake.sources.scratch import materialize, new_folder
from tracklake.sources.tables import REPORT_DATE, read_table, read_tables, table_path

# Maps each bronze table to the input table that holds a previous load of it.
_BRONZE_INPUTS = {
    bronze.PLAYLIST_ARTISTS_TABLE: "raw_playlist_artists",
    bronze.ARTIST_DETAILS_TABLE: "raw_artists",
    bronze.TOP_TRACKS_TABLE: "raw_tracks",
}

_EXPORT_DATES = (date(2025, 6, 15), REPORT_DATE, REPORT_DATE)


def full_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rebuild all three layers from landed responses and return the row count of each table and view."""
    return refresh.refresh_all(
        read_table(spark, data_dir, "api_responses"),
        Catalog.scratch(spark),
        as_of=as_of,
    )


def bronze_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the three bronze tables and return counts of total rows, distinct rows and rows with nulls."""
    return refresh.refresh_bronze(
        read_table(spark, data_dir, "api_responses"), Catalog.scratch(spark)
    )


def bronze_playlist_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each playlist's credited artists with their profile and first track."""
    responses = read_table(spark, data_dir, "api_responses")
    df = bronze.playlist_artists(
        bronze.playlist_members(responses), bronze.current_profiles(responses)
    )
    return Catalog.scratch(spark).replace_table(
        BRONZE, bronze.PLAYLIST_ARTISTS_TABLE, df
    )


def bronze_artist_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile that each distinct playlist artist name resolves to."""
    df = _artist_details(read_table(spark, data_dir, "api_responses"))
    return Catalog.scratch(spark).replace_table(BRONZE, bronze.ARTIST_DETAILS_TABLE, df)


def bronze_top_tracks(
    spark: SparkSession, data_dir: str, market: str = bronze.DEFAULT_MARKET
) -> DataFrame:
    """Write the top tracks of every resolved artist in one market."""
    responses = read_table(spark, data_dir, "api_responses")
    df = bronze.top_tracks(
        _artist_details(responses), bronze.track_lists(responses, market)
    )
    return Catalog.scratch(spark).replace_table(BRONZE, bronze.TOP_TRACKS_TABLE, df)


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed calls, malformed bodies and empty searches, and return them with their rejection reason."""
    rejected = api.rejected_responses(read_table(spark, data_dir, "api_responses"))
    return (
        Catalog.scratch(spark)
        .replace_table(QUARANTINE, refresh.REJECTED_TABLE, rejected)
        .drop("body", "landed_at")
    )


def audio_features_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 13 audio features per returned track and quarantine failed batches."""
    return refresh.refresh_audio_features(
        read_table(spark, data_dir, "api_responses"), Catalog.scratch(spark)
    )


def audio_layer_refresh(
    spark: SparkSession, data_dir: str, market: str = bronze.DEFAULT_MARKET
) -> DataFrame:
    """Upsert fetched audio features and return each top track with its features or the reason they are missing."""
    responses, existing_audio = read_tables(
        spark, data_dir, "api_responses", "track_audio"
    )
    table = audio.audio_table(spark, new_folder(spark, "audio"))
    audio.load_audio(table, existing_audio)
    Catalog.scratch(spark).replace_table(
        QUARANTINE, refresh.REJECTED_AUDIO_TABLE, audio.merge_audio(table, responses)
    )
    tracks = bronze.top_tracks(
        _artist_details(responses), bronze.track_lists(responses, market)
    )
    return audio.track_audio_coverage(tracks, table.read(), responses)


def response_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split responses into live and archive tables and return each response's destination and state."""
    catalog = Catalog.scratch(spark)
    states = compaction.compact_responses(
        read_table(spark, data_dir, "api_responses"), catalog
    )
    live = catalog.read(BRONZE, compaction.LIVE_TABLE)
    archive = compaction.response_archive(catalog).read()
    stored = _union_tables({"live": live, "archive": archive}, "stored_in").join(
        states, "response_id"
    )
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return stored.select(
        "response_id",
        "endpoint",
        "request_key",
        "state",
        "stored_in",
        "current_response_id",
        body_bytes,
    )


def silver_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three dimensions from the bronze tables and return the default value count of each column."""
    return refresh.refresh_silver(_build_bronze_catalog(spark, data_dir, bronze.TABLES))


def silver_dim_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the playlist artist dimension with type casts and defaults applied."""
    return _build_silver_catalog(spark, data_dir, [silver.PLAYLISTS]).read(
        SILVER, silver.PLAYLISTS.table
    )


def silver_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension with type casts and defaults applied."""
    return _build_silver_catalog(spark, data_dir, [silver.ARTISTS]).read(
        SILVER, silver.ARTISTS.table
    )


def silver_dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the track dimension with type casts and defaults applied."""
    return _build_silver_catalog(spark, data_dir, [silver.TRACKS]).read(
        SILVER, silver.TRACKS.table
    )


def gold_layer_publish(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish the four views over the dimension tables and report their sizes and columns."""
    return refresh.publish_gold(
        _build_silver_catalog(spark, data_dir, silver.DIMENSIONS), as_of
    )


def playlist_csv_export(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = _EXPORT_DATES
) -> DataFrame:
    """Export playlist artists for each run date and read all exports back; a repeated date is overwritten."""
    responses = read_table(spark, data_dir, "api_responses")
    export_dir = new_folder(spark, "exports")
    for run_date in run_dates:
        export.export_playlists(responses, export_dir, run_date)
    return read_exports(spark, export_dir)


def artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each artist's name, genres and popularity with its validity period (SCD Type 2)."""
    return history.refresh_history(
        read_table(spark, data_dir, "api_responses"), Catalog.scratch(spark)
    )


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests needed to complete a partially failed extraction."""
    return worklists.unanswered_requests(read_table(spark, data_dir, "api_responses"))


def audio_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the tracks with missing audio features into requests of at most 100 IDs."""
    return worklists.audio_batches(
        *read_tables(spark, data_dir, "raw_tracks", "track_audio")
    )


def _artist_details(responses: DataFrame) -> DataFrame:
    profiles = materialize(bronze.current_profiles(responses))
    playlist_artists = bronze.playlist_artists(
        bronze.playlist_members(responses), profiles
    )
    return bronze.artist_details(
        playlist_artists, bronze.search_artist_ids(responses), profiles
    )


def _build_bronze_catalog(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Catalog:
    catalog = Catalog.scratch(spark)
    for table in tables:
        source = _BRONZE_INPUTS[table]
        catalog.attach(
            BRONZE,
            table,
            table_path(data_dir, source),
            read_table(spark, data_dir, source).schema,
        )
    return catalog


def _build_silver_catalog(
    spark: SparkSession, data_dir: str, dimensions: Sequence[silver.Dimension]
) -> Catalog:
    catalog = Catalog.scratch(spark)
    build = partial(_build_dimension, spark, data_dir)
    refresh.write_tables(
        catalog,
        [
            refresh.TableWrite(SILVER, dim.table, partial(build, dim))
            for dim in dimensions
        ],
    )
    return catalog


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: silver.Dimension
) -> DataFrame:
    return dimension.build(
        read_table(spark, data_dir, _BRONZE_INPUTS[dimension.source])
    )


def _union_tables(tables: dict[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables by name, allowing missing columns, with the table name in a leading ``source_column``."""
    tagged = (
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
