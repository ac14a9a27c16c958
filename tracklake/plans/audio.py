"""Maintain one row of audio features per track from fetched batches, and report why features are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr

from tracklake.operators.cleaning import drop_missing_ids
from tracklake.operators.picking import last_per_key
from tracklake.sources import responses as api
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.tables import AUDIO_FIELDS

_MEASURES = [declaration.split()[0] for declaration in AUDIO_FIELDS.split(",")]


def audio_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the audio features table. Historical rows have no fetch time, so any fetched row replaces them."""
    schema = f"track_id string, {AUDIO_FIELDS}, {api.RECENCY_FIELDS}"
    return KeyedTable(spark, path, schema, ["track_id"], api.RECENCY_COLUMNS)


def load_audio(table: KeyedTable, seed_df: DataFrame) -> None:
    """Seed the table from a historical load, keeping each track's last row when sorted by its feature values."""
    table.replace(
        table.next_version(),
        last_per_key(drop_missing_ids(seed_df, "track_id"), ["track_id"], _MEASURES),
    )


def merge_audio(table: KeyedTable, responses: DataFrame) -> DataFrame:
    """Upsert each track's last entry from its latest current batch and return the rejected batches."""
    batches = responses.where(col("endpoint") == api.AUDIO_FEATURES)
    current = api.current_responses(batches, api.AUDIO_FEATURES)
    entries = current.selectExpr(
        *api.RECENCY_COLUMNS, "posexplode(payload.audio_features) AS (place, entry)"
    )
    tracks = drop_missing_ids(
        entries.select("*", "entry.*").withColumnRenamed("id", "track_id"), "track_id"
    )
    latest = last_per_key(
        tracks,
        ["track_id"],
        [*api.RECENCY_COLUMNS, "place"],
        [*_MEASURES, *api.RECENCY_COLUMNS],
    )
    table.commit(table.next_version(), latest)
    return api.rejected_responses(batches)


def track_audio_coverage(
    tracks: DataFrame, audio: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each distinct ``track_id`` with its ``audio_status`` and audio features.

    A track with features is ``fetched`` or ``stored``. A track without them is ``unavailable`` if a successful
    request included it, ``failed`` if all requests for it failed, and ``not_requested`` otherwise.
    """
    attempts = api.parse_responses(responses, api.AUDIO_FEATURES).selectExpr(
        "explode(split(request_key, ',')) AS track_id", "payload IS NOT NULL AS ok"
    )
    requests = (
        drop_missing_ids(attempts, "track_id")
        .groupBy("track_id")
        .agg(bool_or("ok").alias("answered"))
    )
    features = audio.withColumn(
        "origin", expr("IF(response_id IS NULL, 'stored', 'fetched')")
    )
    track_ids = drop_missing_ids(tracks, "track_id").select("track_id").distinct()
    missing_status = "CASE answered WHEN true THEN 'unavailable' WHEN false THEN 'failed' ELSE 'not_requested' END"
    joined = track_ids.join(features, "track_id", "left").join(
        requests, "track_id", "left"
    )
    return joined.select(
        "track_id",
        expr(f"coalesce(origin, {missing_status}) AS audio_status"),
        *_MEASURES,
    )
