"""Streaming jobs for artist profiles: profile upserts, genre aggregates and search-to-profile matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, timestamp_seconds, unix_seconds

from tracklake.layers.bronze import current_profiles, first_hit_id, profile_fields
from tracklake.sources.keyed_table import FetchLog, KeyedTable
from tracklake.sources.responses import ARTIST, RECENCY_COLUMNS, SEARCH, ok_responses
from tracklake.streaming.jobs import StreamJob

_ARTIST_VERSION_SCHEMA = "artist_id string, response_id bigint, fetched_at timestamp"


def latest_profiles(responses: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest profile for each artist. A late-arriving older fetch never overwrites a newer one."""
    schema = f"{_ARTIST_VERSION_SCHEMA}, name string, genres string, popularity bigint, followers bigint, url string"
    table = KeyedTable(
        responses.sparkSession,
        f"{folder}/table",
        schema,
        ["artist_id"],
        RECENCY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            batch_id,
            current_profiles(batch_df).select(
                "artist_id", *RECENCY_COLUMNS, *profile_fields()
            ),
        )

    return StreamJob.per_batch(
        responses.where(f"endpoint = '{ARTIST}'"), folder, process_batch, table.read
    )


def genre_popularity(responses: DataFrame, folder: str) -> StreamJob:
    """Maintain the artist count, mean popularity and total followers per genre as profiles arrive and change.

    Each batch subtracts its artists' previous profiles from the totals and adds their latest ones, which
    avoids a full recomputation over all artists.
    """
    spark = responses.sparkSession
    profile_schema = f"{_ARTIST_VERSION_SCHEMA}, genres array<string>, popularity bigint, followers bigint"
    profiles_table = KeyedTable(
        spark, f"{folder}/profiles", profile_schema, ["artist_id"], RECENCY_COLUMNS
    )
    totals_schema = "genre string, artists bigint, points bigint, followers bigint"
    totals_table = KeyedTable(
        spark, f"{folder}/table", totals_schema, ["genre"], buckets=1
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = current_profiles(batch_df).selectExpr(
            "artist_id",
            *RECENCY_COLUMNS,
            "array_except(transform(payload.genres, genre -> trim(genre)), array('', NULL)) AS genres",
            "coalesce(payload.popularity, 0) AS popularity",
            "coalesce(payload.followers.total, 0) AS followers",
        )
        incoming_df = profiles_table.commit(batch_id, incoming_df)
        previous_df = profiles_table.read(
            before=batch_id, only=incoming_df.select("artist_id")
        )
        grouped = (
            totals_table.read(before=batch_id)
            .union(_genre_deltas(incoming_df, previous_df))
            .groupBy("genre")
        )
        updated_df = grouped.agg(
            *(
                F.sum(column).alias(column)
                for column in ("artists", "points", "followers")
            )
        )
        totals_table.replace(batch_id, updated_df.where("artists > 0"))

    def read_genre_stats() -> DataFrame:
        return totals_table.read().selectExpr(
            "genre", "artists", "ceil(points / artists) AS mean_popularity", "followers"
        )

    return StreamJob.per_batch(
        responses.where(f"endpoint = '{ARTIST}'"),
        folder,
        process_batch,
        read_genre_stats,
    )


def _genre_deltas(incoming_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Compute signed genre deltas that add each new or newer profile and retract the version it replaces."""
    new_df, old_df = (
        df.selectExpr("artist_id", "struct(*) AS profile")
        for df in (incoming_df, previous_df)
    )
    joined_df = new_df.toDF("artist_id", "new").join(
        old_df.toDF("artist_id", "old"), "artist_id", "left"
    )
    return (
        joined_df.where(
            "old IS NULL OR (new.fetched_at, new.response_id) > (old.fetched_at, old.response_id)"
        )
        .selectExpr("stack(2, 1L, new, -1L, old) AS (sign, profile)")
        .selectExpr(
            "explode(profile.genres)",
            "sign",
            "sign * profile.popularity",
            "sign * profile.followers",
        )
    )


def search_profile_matches(
    responses: DataFrame, folder: str, minutes: int = 10
) -> StreamJob:
    """Match each search to fetches of its first hit's profile within the following ``minutes``.

    Searches and fetches are logged by day, and each batch reads only the days overlapping its join window.
    No Spark streaming state is needed, and either side can arrive arbitrarily late.
    """
    spark = responses.sparkSession
    response_log = FetchLog(
        spark,
        f"{folder}/seen",
        f"{_ARTIST_VERSION_SCHEMA}, name string, endpoint string",
        ["response_id"],
    )
    match_schema = "search_id bigint, profile_id bigint, searched_name string, artist_id string, profile_name string"
    match_log = FetchLog(
        spark,
        f"{folder}/table",
        f"{match_schema}, fetched_at timestamp",
        ["search_id", "profile_id"],
    )
    window_offsets = [*range(-60 * minutes, 60 * minutes, 86400), 60 * minutes]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        common_columns = ("endpoint", *RECENCY_COLUMNS)
        fetches = ok_responses(batch_df, ARTIST).selectExpr(
            *common_columns, "request_key AS artist_id", "payload.name"
        )
        searches = ok_responses(batch_df, SEARCH).select(
            *common_columns, first_hit_id(), "request_key"
        )
        new_df = response_log.commit(
            batch_id,
            response_log.unseen(
                batch_id, fetches.union(searches).where("artist_id IS NOT NULL")
            ),
        )
        lookup_times = array(
            *(
                timestamp_seconds(unix_seconds("fetched_at") + seconds)
                for seconds in window_offsets
            )
        )
        history_df = response_log.on_days_of(
            new_df.select(explode(lookup_times).alias("fetched_at")), before=batch_id
        )
        match_log.commit(
            batch_id,
            _join_searches_to_fetches(new_df, new_df.union(history_df), minutes).union(
                _join_searches_to_fetches(history_df, new_df, minutes)
            ),
        )

    filtered_df = responses.where(col("endpoint").isin(SEARCH, ARTIST))
    return StreamJob.per_batch(
        filtered_df, folder, process_batch, lambda: match_log.read().drop("fetched_at")
    )


def _join_searches_to_fetches(
    left_df: DataFrame, right_df: DataFrame, minutes: int
) -> DataFrame:
    """Range-join searches in ``left_df`` to subsequent profile fetches in ``right_df``.

    The join key includes a time bucket of width ``minutes``. This reduces skew from frequently fetched artists
    and limits each search to the fetches in two buckets.
    """
    time_bucket = f"floor(unix_seconds(fetched_at) / {60 * minutes})"
    searches = left_df.where(f"endpoint = '{SEARCH}'").selectExpr(
        "response_id AS search_id",
        "name AS searched_name",
        "artist_id",
        "fetched_at AS searched_at",
        f"explode(array({time_bucket}, {time_bucket} + 1)) AS slot",
    )
    profiles = right_df.where(f"endpoint = '{ARTIST}'").selectExpr(
        "response_id AS profile_id",
        "name AS profile_name",
        "artist_id",
        "fetched_at",
        f"{time_bucket} AS slot",
    )
    matches = searches.join(profiles, ["artist_id", "slot"]).where(
        f"fetched_at >= searched_at AND fetched_at <= searched_at + INTERVAL {minutes} MINUTES"
    )
    return matches.select(
        "search_id",
        "profile_id",
        "searched_name",
        "artist_id",
        "profile_name",
        "fetched_at",
    )
