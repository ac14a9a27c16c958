"""Predict an artist's genre from the audio features of its tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    isnull,
    struct,
    when,
)

from tracklake.analytics import entities
from tracklake.models.features import Scaler, is_held_out
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import ScratchTable, materialize

# Pseudo-count of artists used to smooth each genre's variances towards the overall variances.
_PRIOR_ARTISTS = 1
# Approximate number of genres scored per row. Each artist is replicated to one row per block of genres.
_GENRES_PER_BLOCK = 256


def suggest_genres(
    artists: DataFrame, tracks: DataFrame, audio: DataFrame
) -> DataFrame:
    """Return a ``suggested_genre`` for every artist with an analysed track.

    Uses Gaussian naive Bayes: each genre is modelled by its number of training artists and the means and
    variances of their features, and the most probable genre is chosen. Every training genre is a candidate.
    Tagged artists whose id ends in a digit form the ``test`` split and are excluded from training.
    """
    genres = entities.artist_genres(artists)
    artist_features = (
        lookup_join(
            entities.track_credits(tracks),
            entities.aggregate_audio_features(audio),
            "track_id",
        )
        .groupBy("artist_id")
        .agg(*(avg(feature).alias(feature) for feature in entities.AUDIO_FEATURES))
    )
    split = (
        when(isnull("count"), "untagged")
        .when(is_held_out("artist_id"), "test")
        .otherwise("train")
    )
    tag_counts = genres.groupBy("artist_id").count()
    artist_features = materialize(
        artist_features.join(tag_counts, "artist_id", "left").withColumn("split", split)
    )
    scaler = Scaler.fit(
        artist_features.where("split = 'train'"), entities.AUDIO_FEATURES
    )
    points = artist_features.select("artist_id", "split", scaler.array().alias("sound"))

    dims = range(len(entities.AUDIO_FEATURES))
    variance_template = f"(count(*) * var_pop(sound[{{}}]) + {_PRIOR_ARTISTS}) / (count(*) + {_PRIOR_ARTISTS})"
    genre_stats = ScratchTable(
        lookup_join(genres, points.where("split = 'train'"), "artist_id")
        .groupBy("genre")
        .agg(
            count("*").alias("artists"),
            array(*(avg(col("sound")[dim]) for dim in dims)).alias("means"),
            array(*(expr(variance_template.format(dim)) for dim in dims)).alias(
                "variances"
            ),
        )
        .withColumn(
            "rarity",
            expr(
                "aggregate(variances, -2 * ln(artists), (sum, variance) -> sum + ln(variance))"
            ),
        )
    )
    num_blocks = genre_stats.rows // _GENRES_PER_BLOCK + 1
    by_block = genre_stats.frame.groupBy(
        expr(f"pmod(hash(genre), {num_blocks}) AS block")
    )
    model = by_block.agg(
        collect_list(struct("genre", "rarity", "means", "variances")).alias("genres")
    )
    distance_sql = " + ".join(
        f"pow(sound[{dim}] - g.means[{dim}], 2) / g.variances[{dim}]" for dim in dims
    )
    best_in_block = expr(
        f"array_min(transform(genres, g -> struct(g.rarity + {distance_sql} AS cost, g.genre AS genre)))"
    )
    joined = lookup_join(
        points.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block"),
        model,
        "block",
        "left",
    )
    # Drop the model columns first, or the sort-based aggregation would sort a copy of the model for every artist.
    scored = joined.select("artist_id", "split", best_in_block.alias("best"))
    return scored.groupBy("artist_id", "split").agg(
        expr("min(best).genre AS suggested_genre")
    )
