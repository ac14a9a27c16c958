"""Approximate aggregations that shuffle one fixed-size, mergeable sketch per task instead of the raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    xxhash64,
)

from tracklake.analytics import entities
from tracklake.functions.dates import trailing_window_ends
from tracklake.functions.text import genre_tags
from tracklake.layers.playlists import current_pages, playlist_credits
from tracklake.operators.cleaning import drop_missing_ids
from tracklake.operators.joins import lookup_join

DAILY_ARTISTS_TABLE = "daily_artist_sketches"

# 2^14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL quantile sketch of this size has a rank error of about 0.2%.
_KLL_K = 2000
# A frequent-items sketch of this size has a count error below 0.04% of the total item count.
_MAX_ITEMS_TRACKED = 10_000
# Global sketches are merged in two stages, so that no single task receives a sketch from every other task.
_MERGE_GROUPS = 256


def estimate_genre_reach(playlist_artists: DataFrame) -> DataFrame:
    """Estimate the number of distinct playlists and artists per genre."""
    exploded = drop_missing_ids(playlist_artists, "id").withColumn(
        "genre", explode(genre_tags("genres"))
    )
    return exploded.groupBy("genre").agg(
        hll_sketch_estimate(_build_hll_sketch("playlist_id")).alias("playlists"),
        hll_sketch_estimate(_build_hll_sketch("id")).alias("artists"),
    )


def build_daily_artist_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of artist IDs per ``snapshot_date``."""
    return (
        drop_missing_ids(snapshots, "id")
        .groupBy("snapshot_date")
        .agg(_build_hll_sketch("id").alias("sketch"))
    )


def estimate_rolling_distinct_artists(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct artist counts using only the daily sketches."""
    rolling_counts = (
        sketches.select(
            explode(trailing_window_ends("snapshot_date", 7)).alias("snapshot_date"),
            "sketch",
        )
        .groupBy("snapshot_date")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("artists_7d"))
    )
    # An unpartitioned window is safe here because there is only one small row per day.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("snapshot_date"))
    return sketches.join(rolling_counts, "snapshot_date").select(
        "snapshot_date",
        hll_sketch_estimate("sketch").alias("artists_day"),
        "artists_7d",
        hll_sketch_estimate(cumulative_sketch).alias("artists_to_date"),
    )


def estimate_follower_percentiles(
    artists: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate follower count percentiles per genre, returning observed values without interpolation."""
    follower_counts = entities.aggregate_artists(artists).where("followers IS NOT NULL")
    genre_sketches = (
        lookup_join(entities.artist_genres(artists), follower_counts, "artist_id")
        .groupBy("genre")
        .agg(
            count("*").alias("artists"),
            kll_sketch_agg_bigint("followers", _KLL_K).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), quantiles)).alias(
        "percentile", "followers"
    )
    return genre_sketches.select("genre", "artists", by_percentile).select(
        "genre", "percentile", "artists", "followers"
    )


def estimate_most_credited_artists(
    responses: DataFrame, min_share: float = 0.0025
) -> DataFrame:
    """Return artists whose estimated share of the credits on all current playlist pages is at least ``min_share``."""
    merged_sketch = (
        playlist_credits(current_pages(responses))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(artist_id, {_MAX_ITEMS_TRACKED}) AS sketch"),
            count("*").alias("credits"),
        )
        # Without a grouping key, a task with no rows would emit an empty sketch, which Spark cannot serialise.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
            F.sum("credits").alias("total"),
        )
    )
    top_artists = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))", "total"
    )
    return top_artists.toDF("artist_id", "credits", "total_credits").where(
        f"credits >= {min_share} * total_credits"
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K)
