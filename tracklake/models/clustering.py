"""K-means over standardised columns. Every pass over the rows is distributed; only the centroids are collected."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    lit,
)

from tracklake.models.features import Scaler

_RANDOM_SEED = 7
# Number of initial clusters that ``with_converged_clusters`` creates per requested cluster.
_SEEDS_PER_CLUSTER = 4


def with_kmeans_clusters(
    df: DataFrame, train_df: DataFrame, scaler: Scaler, num_clusters: int, steps: int
) -> DataFrame:
    """Fit Spark's k-means on ``train_df`` for up to ``steps`` iterations and add ``cluster`` to each row of ``df``."""
    if scaler.is_constant:
        # Spark's k-means needs at least two distinct points.
        return df.withColumn("cluster", lit(0))
    kmeans = KMeans(
        k=num_clusters, maxIter=steps, seed=_RANDOM_SEED, predictionCol="cluster"
    )
    model = kmeans.fit(train_df.select(scaler.features()))
    return model.transform(df.select("*", scaler.features())).drop("features")


def with_converged_clusters(
    df: DataFrame, scaler: Scaler, num_clusters: int, tolerance: float = 0.02
) -> DataFrame:
    """Add ``cluster`` and the ``distance`` to its centroid, iterating until all centroids move less than ``tolerance``.

    With random initialisation, k-means often puts two true groups in one cluster. Starting with many small
    clusters and merging the closest avoids this and also saves most of the iterations.
    """
    if scaler.is_constant:
        return df.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    feature_cols = [f"_axis{dim}" for dim in range(len(scaler.terms))]
    points = df.withColumns(
        {
            column: expr(term)
            for column, term in zip(feature_cols, scaler.terms, strict=True)
        }
    )
    initial_assignments = with_kmeans_clusters(
        points, df, scaler, num_clusters * _SEEDS_PER_CLUSTER, steps=2
    )
    centroids = _merge_closest_clusters(
        *_compute_centroids(initial_assignments, feature_cols), num_clusters
    )
    while True:
        assignments = _assign_nearest_cluster(points, centroids, feature_cols)
        new_centroids, _ = _compute_centroids(assignments, feature_cols)
        if (
            new_centroids.shape == centroids.shape
            and np.linalg.norm(new_centroids - centroids, axis=1).max() < tolerance
        ):
            return assignments.withColumn(
                "distance", _distance_to_centroid(new_centroids, feature_cols)
            ).drop(*feature_cols)
        centroids = new_centroids


def _compute_centroids(
    assignments: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and size of every non-empty cluster, ordered by cluster id."""
    cluster_stats = assignments.groupBy("cluster").agg(
        array(*map(avg, feature_cols)), count("*")
    )
    _, centroids, sizes = zip(*sorted(cluster_stats.collect()), strict=True)
    return np.array(centroids), np.array(sizes, float)


def _merge_closest_clusters(
    centroids: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Merge the pair that adds the least squared error (Ward's method) until at most ``num_clusters`` remain."""
    while len(centroids) > num_clusters:
        costs = np.square(centroids[:, None] - centroids).sum(axis=2) / (
            1 / sizes[:, None] + 1 / sizes
        )
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        centroids = np.vstack(
            [
                np.delete(centroids, pair, axis=0),
                np.average(centroids[pair], axis=0, weights=sizes[pair]),
            ]
        )
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return centroids


def _assign_nearest_cluster(
    points: DataFrame, centroids: np.ndarray, feature_cols: Sequence[str]
) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid. The row's norm is constant across centroids, so is omitted."""
    scores = {}
    for cluster_id, centroid in enumerate(centroids):
        dot_product_sql = " + ".join(
            f"{weight}d * {column}"
            for weight, column in zip(centroid, feature_cols, strict=True)
        )
        scores[f"_score{cluster_id}"] = expr(
            f"{centroid @ centroid / 2}d - ({dot_product_sql})"
        )
    min_position = array_position(array(*scores), array_min(array(*scores)))
    return (
        points.withColumns(scores)
        .withColumn("cluster", (min_position - 1).cast("int"))
        .drop(*scores)
    )


def _distance_to_centroid(centroids: np.ndarray, feature_cols: Sequence[str]) -> Column:
    """Return the Euclidean distance from a row to the centroid of its ``cluster``."""
    literals_by_dim = (
        ", ".join(f"{value}d" for value in values) for values in centroids.T
    )
    squared_diffs = (
        f"pow({column} - array({values})[cluster], 2)"
        for column, values in zip(feature_cols, literals_by_dim, strict=True)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")
