"""Clustering, PCA and nearest-neighbour search over the standardised audio features of tracks."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracklake.analytics.entities import AUDIO_FEATURES, aggregate_audio_features
from tracklake.models.clustering import with_converged_clusters
from tracklake.models.features import Scaler
from tracklake.operators.neighbours import nearest_neighbours
from tracklake.sources.scratch import materialize

_AXES = range(len(AUDIO_FEATURES))


def mood_clusters(audio: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster tracks by audio features, returning each track's ``cluster`` and ``distance`` to its centroid."""
    tracks, scaler = _prepare_tracks_and_scaler(audio)
    return with_converged_clusters(tracks, scaler, num_clusters).select(
        "track_id", "cluster", "distance"
    )


def sound_map(audio: DataFrame) -> DataFrame:
    """Project each track onto the first two principal components as ``x`` and ``y``.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    tracks, scaler = _prepare_tracks_and_scaler(audio)
    upper_triangle = list(combinations_with_replacement(_AXES, 2))
    vectors = tracks.selectExpr(
        *(f"{term} AS v{dim}" for dim, term in enumerate(scaler.terms))
    )
    product_sums = vectors.selectExpr(
        *(f"coalesce(sum(v{row} * v{column}), 0)" for row, column in upper_triangle)
    ).first()
    scatter_matrix = np.zeros((len(_AXES), len(_AXES)))
    scatter_matrix[np.triu_indices_from(scatter_matrix)] = product_sums
    components = np.linalg.eigh(scatter_matrix, "U").eigenvectors.T[::-1][:2]
    x, y = (
        scaler.dot(component * np.sign(component[np.abs(component).argmax()]))
        for component in components
    )
    return tracks.select("track_id", x.alias("x"), y.alias("y"))


def similar_tracks(audio: DataFrame, k: int = 5) -> DataFrame:
    """Return each track's ``k`` approximate nearest neighbours by audio features."""
    tracks, scaler = _prepare_tracks_and_scaler(audio)
    points = tracks.select(expr("track_id AS id"), scaler.array().alias("vector"))
    return nearest_neighbours(points, scaler.rows, k).toDF(
        "track_id", "neighbour_rank", "neighbour_id", "distance"
    )


def _prepare_tracks_and_scaler(audio: DataFrame) -> tuple[DataFrame, Scaler]:
    tracks = materialize(aggregate_audio_features(audio).dropna())
    return tracks, Scaler.fit(tracks, AUDIO_FEATURES)
