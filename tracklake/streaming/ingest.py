"""Append-only streams: the top-tracks log, the artist lookup queue and the export archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tracklake.layers.bronze import track_fields
from tracklake.operators.joins import lookup_join
from tracklake.operators.picking import last_per_key
from tracklake.sources.keyed_table import FetchLog
from tracklake.sources.responses import (
    PLAYLIST_TRACKS,
    TOP_TRACKS,
    failure_reason,
    ok_responses,
    parse_responses,
)
from tracklake.streaming.jobs import StreamJob, deduplicate_within_batches

_TRACK_LOG_SCHEMA = (
    "response_id bigint, track_position int, market string, fetched_at timestamp, artist_id string, track_id string, "
    "track_name string, popularity string, album_name string, release_date string, preview_url string, "
    "duration_ms string, external_url string, reason string, status int, body string"
)
_REJECTION_COLUMNS = ("status", "body", "reason")


def top_tracks_log(responses: DataFrame, folder: str) -> StreamJob:
    """Append the tracks of each successful top-tracks response exactly once, and quarantine failed responses.

    Tracks and quarantined responses share one log, so each body is parsed once and a single commit covers both.
    Use ``quarantined_top_tracks`` to read the quarantined responses.
    """
    log = _track_log(responses.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_responses(log.unseen(batch_id, batch_df), TOP_TRACKS).withColumn(
            "reason", failure_reason()
        )
        entries = (
            parsed.withColumn("body", when(isnotnull("reason"), col("body")))
            .selectExpr(
                "*",
                "request_key AS artist_id",
                "posexplode_outer(payload.tracks) AS (track_position, track)",
            )
            .where("track IS NOT NULL OR reason IS NOT NULL")
            .select(
                "response_id",
                "track_position",
                "market",
                "fetched_at",
                "artist_id",
                *track_fields(),
                *_REJECTION_COLUMNS,
            )
        )
        log.commit(batch_id, entries)

    def read_table() -> DataFrame:
        return log.read().where("reason IS NULL").drop(*_REJECTION_COLUMNS)

    return StreamJob.per_batch(
        responses.where(f"endpoint = '{TOP_TRACKS}'"), folder, write_batch, read_table
    )


def quarantined_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses that ``top_tracks_log`` quarantined in ``folder``, with their status, body and reason."""
    rejected = _track_log(spark, folder).read().where("reason IS NOT NULL")
    return rejected.select(
        "response_id", "artist_id", "market", "fetched_at", *_REJECTION_COLUMNS
    )


def _track_log(spark: SparkSession, folder: str) -> FetchLog:
    return FetchLog(spark, f"{folder}/table", _TRACK_LOG_SCHEMA, ["response_id"])


def new_artist_queue(responses: DataFrame, folder: str) -> StreamJob:
    """Append each artist id once, with a playlist page that credits it. The state store holds one entry per artist."""
    artist_ids_expr = "flatten(array_compact(payload.items.track.artists)).id"
    credits = ok_responses(responses, PLAYLIST_TRACKS).selectExpr(
        f"explode({artist_ids_expr}) AS artist_id",
        "request_key AS playlist_id",
        "response_id",
    )
    new_artists = deduplicate_within_batches(
        credits.where("artist_id <> ''"), "artist_id"
    ).dropDuplicates(["artist_id"])
    return StreamJob.appending(new_artists, folder)


def snapshot_archive(exports: DataFrame, folder: str) -> StreamJob:
    """Append the rows of each export file, from ``csv_exports.stream_exports``, to one typed history table.

    Re-exporting a date produces new files. Each row records its export attempt, and reads return only the latest
    non-empty attempt for each snapshot date.
    """
    append_job = StreamJob.appending(exports, folder)

    def read_table() -> DataFrame:
        snapshots = append_job.read()
        latest_attempts = last_per_key(
            snapshots, ["snapshot_date"], ["exported_at", "attempt"], ["attempt"]
        )
        history = lookup_join(
            snapshots, latest_attempts, ["snapshot_date", "attempt"], "left_semi"
        )
        return history.select(
            "playlist_id", "snapshot_date", "genres", "id", "name", "popularity"
        )

    return StreamJob(append_job.writer, read_table)
