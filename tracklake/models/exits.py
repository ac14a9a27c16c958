"""Predict the probability that an artist is dropped from a playlist by its next snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    row_number,
    when,
)

from tracklake.analytics import entities
from tracklake.models.features import linear_score
from tracklake.sources.scratch import materialize

_FEATURES = ["last_popularity", "novelty"]


def predict_exits(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Score artists in snapshots on or after ``cutoff`` with a logistic regression trained on earlier snapshots.

    Playlists tend to drop less popular and recently added artists. To avoid leakage, neither feature looks ahead,
    and a snapshot is used for training only if the next one, which provides its label, also precedes the cutoff.
    ``dropped`` holds the actual outcome where it is known.
    """
    history_window = Window.partitionBy("playlist_id", "artist_id").orderBy(
        "snapshot_date"
    )
    is_retained = (
        lead("snapshot_date").over(history_window).eqNullSafe(col("next_date"))
    )
    # An artist in a playlist's first snapshot may have been there for years, so it does not count as new.
    added_later = F.min("snapshot_no").over(history_window) > 1
    examples = materialize(
        entities.sequence_snapshot_members(snapshots).select(
            "playlist_id",
            "snapshot_date",
            "artist_id",
            "next_date",
            when(isnotnull("next_date"), ~is_retained).alias("label"),
            last("popularity", ignorenulls=True)
            .over(history_window)
            .alias("last_popularity"),
            (added_later.cast("int") / row_number().over(history_window)).alias(
                "novelty"
            ),
        )
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=25, tol=1e-4
    )
    log_odds = linear_score(
        estimator, examples.where(col("next_date") < cutoff), _FEATURES
    )
    probability = lit(0.5) if log_odds is None else 1 / (1 + exp(-log_odds))
    return examples.where(col("snapshot_date") >= cutoff).select(
        "playlist_id",
        "snapshot_date",
        "artist_id",
        expr("label AS dropped"),
        probability.alias("probability"),
    )
