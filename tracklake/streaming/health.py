"""Streaming jobs that monitor extraction health: hourly failure counts and throttling episodes.

Neither job uses Spark streaming state. A response log deduplicates redelivered rows, and each batch updates
only the aggregates for the hours or time slots it touches, so arbitrarily late rows are still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lag, unix_micros

from tracklake.sources.keyed_table import FetchLog, KeyedTable
from tracklake.sources.responses import with_rejection_reason
from tracklake.streaming.jobs import StreamJob

TOO_MANY_REQUESTS = 429

_CALL_SCHEMA = "response_id bigint, endpoint string, fetched_at timestamp"
_COUNT_CONDITIONS = {
    "calls": "true",
    "failed_calls": "reason IN ('no_response', 'http_error')",
    "throttled_calls": f"status = {TOO_MANY_REQUESTS}",
    "malformed_calls": "reason = 'malformed_body'",
    "late_calls": "unix_micros(landed_at) - unix_micros(fetched_at) > 3600000000",
}


def endpoint_health(responses: DataFrame, folder: str) -> StreamJob:
    """Count total, failed, throttled, malformed and late-arriving calls per endpoint and UTC hour."""
    spark = responses.sparkSession
    keys = ["hour_start", "endpoint"]
    outcome_fields = "landed_at timestamp, status int, reason string"
    response_log = FetchLog(
        spark, f"{folder}/seen", f"{_CALL_SCHEMA}, {outcome_fields}", ["response_id"]
    )
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_CONDITIONS)
    hourly_table = KeyedTable(
        spark,
        f"{folder}/table",
        f"endpoint string, hour_start timestamp, {count_fields}",
        keys,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        calls = with_rejection_reason(batch_df).drop(
            "request_key", "page_offset", "market", "body"
        )
        new_df = response_log.commit(batch_id, response_log.unseen(batch_id, calls))
        hour_start = expr(
            "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600) AS hour_start"
        )
        deltas = new_df.groupBy("endpoint", hour_start).agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        grouped = (
            hourly_table.read(before=batch_id, only=deltas.select(keys))
            .unionByName(deltas)
            .groupBy(keys)
        )
        hourly_table.commit(
            batch_id,
            grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)),
        )

    return StreamJob.per_batch(responses, folder, process_batch, hourly_table.read)


def throttle_episodes(
    responses: DataFrame, folder: str, gap_minutes: int = 5
) -> StreamJob:
    """Sessionize each endpoint's rate-limited calls into episodes with gaps of at most ``gap_minutes``.

    Calls are pre-aggregated into time slots of that length, since calls in one slot always share an episode.
    Slots are merged into episodes at read time, so a late call can bridge two episodes. A session window
    would instead send all of an endpoint's calls through a single task.
    """
    spark = responses.sparkSession
    keys = ["slot", "endpoint"]
    response_log = FetchLog(spark, f"{folder}/seen", _CALL_SCHEMA, ["response_id"])
    schema = "slot bigint, endpoint string, started_at timestamp, ended_at timestamp, calls bigint"
    slots_table = KeyedTable(spark, f"{folder}/slots", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot_expr = f"floor(unix_seconds(fetched_at) / {60 * gap_minutes}) AS slot"
        new_df = response_log.commit(batch_id, response_log.unseen(batch_id, batch_df))
        deltas = new_df.selectExpr(
            slot_expr,
            "endpoint",
            "fetched_at AS started_at",
            "fetched_at AS ended_at",
            "1L AS calls",
        )
        slots_table.commit(
            batch_id,
            _merged(
                slots_table.read(before=batch_id, only=deltas.select(keys)).union(
                    deltas
                ),
                keys,
            ),
        )

    throttled_df = responses.where(f"status = {TOO_MANY_REQUESTS}").select(
        "response_id", "endpoint", "fetched_at"
    )
    return StreamJob.per_batch(
        throttled_df,
        folder,
        process_batch,
        lambda: _sessionize_slots(slots_table.read(), gap_minutes),
    )


def _merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    return summaries.groupBy(keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("calls").alias("calls"),
    )


def _sessionize_slots(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge slots into episodes. With one row per endpoint and slot, window size is bounded by time, not traffic."""
    window = Window.partitionBy("endpoint").orderBy("started_at")
    gap_micros = unix_micros("started_at") - unix_micros(lag("ended_at").over(window))
    flagged_df = slots.withColumn("starts", gap_micros > gap_minutes * 60_000_000)
    sessionized_df = flagged_df.withColumn("episode", count_if("starts").over(window))
    return _merged(sessionized_df, ["endpoint", "episode"]).drop("episode")
