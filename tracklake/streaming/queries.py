"""Entry points that run each streaming job from a fresh checkpoint over the responses in an input directory.

Each processes all available data and returns its output table. The CLI runs the jobs with a persistent checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracklake.sources.scratch import new_folder
from tracklake.sources.tables import stream_responses, table_path
from tracklake.streaming import artists, health, ingest, playlists
from tracklake.streaming.jobs import StreamJob


def stream_top_tracks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of tracks from successful top-tracks responses, ingesting each response once."""
    return _run_stream_job(ingest.top_tracks_log, spark, data_dir)


def stream_new_artist_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup queue of distinct credited artist ids."""
    return _run_stream_job(ingest.new_artist_queue, spark, data_dir)


def stream_artist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each artist."""
    return _run_stream_job(artists.latest_profiles, spark, data_dir)


def stream_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist count, mean popularity and followers per genre, based on the latest profiles."""
    return _run_stream_job(artists.genre_popularity, spark, data_dir)


def stream_search_profile_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each name search to the profile fetches that follow it within ten minutes."""
    return _run_stream_job(artists.search_profile_matches, spark, data_dir)


def stream_playlist_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's credited artists, based on its current pages."""
    return _run_stream_job(playlists.playlist_assembly, spark, data_dir)


def stream_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure, throttling and late-arrival metrics per endpoint and hour."""
    return _run_stream_job(health.endpoint_health, spark, data_dir)


def stream_throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and duration of each endpoint's rate-limiting episodes."""
    return _run_stream_job(health.throttle_episodes, spark, data_dir)


def _run_stream_job(
    job: Callable[[DataFrame, str], StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    responses = stream_responses(spark, table_path(data_dir, "api_responses"))
    return job(responses, new_folder(spark, "stream")).run()
