"""PageRank on the collaboration network."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tracklake.graph.network import Network
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import ScratchTable, materialize

# All steps in a cycle run in one Spark plan, so they reuse a single shuffle of the edges.
_STEPS_PER_CYCLE = 8


def compute_pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each artist's degree (``collaborators``) and PageRank ``score``, with relative error below ``tolerance``.

    The iteration solves for ``share``, each artist's rank contribution per edge. Each step is a contraction
    with factor ``damping``, so the maximum residual bounds the remaining error. Isolated artists are excluded
    from the iteration and only affect normalisation.
    """
    degrees = network.degrees()
    # Self-loops carry each artist's state into the next step, which avoids a second join.
    self_loops = degrees.selectExpr(
        "artist_id AS source", "artist_id AS target", "collaborators", "-echo AS weight"
    )
    edges = ScratchTable(
        self_loops.union(network.links.selectExpr("source", "target", "NULL", "1")),
        linked=count("collaborators"),
        ends=F.sum("collaborators"),
    )
    linked_count = edges.aggregates["linked"]
    initial_contribution = linked_count / (edges.aggregates["ends"] or 1)
    contributions = edges.frame.where("source = target").selectExpr(
        "source AS artist_id", f"{initial_contribution}d AS value"
    )
    state = _pagerank_step(network, edges.frame, contributions, damping)

    relative_error = math.inf
    while linked_count and relative_error > tolerance:
        for step_size in _chebyshev_step_sizes(damping):
            contributions = state.selectExpr(
                "artist_id", f"share + {step_size}d * (stepped - share) AS value"
            )
            state = _pagerank_step(network, edges.frame, contributions, damping)
        checkpoint = ScratchTable(
            state, move=expr("max(abs(stepped - share))"), least=F.min("stepped")
        )
        state = checkpoint.frame
        error_bound = checkpoint.aggregates["move"] * damping / (1 - damping)
        relative_error = (
            error_bound / (checkpoint.aggregates["least"] - error_bound)
            if error_bound < checkpoint.aggregates["least"]
            else math.inf
        )

    total_rank = linked_count + (1 - damping) * (
        network.artists.agg(count("*")).scalar() - linked_count
    )
    rank = expr(f"coalesce(stepped * collaborators, {1 - damping}d)")
    return network.artists.join(state, "artist_id", "left").select(
        "artist_id",
        expr("coalesce(collaborators, 0) AS collaborators"),
        (rank / total_rank).alias("score"),
    )


def _pagerank_step(
    network: Network, edges: DataFrame, contributions: DataFrame, damping: float
) -> DataFrame:
    """Run one step, returning each linked artist's input (``share``) and updated (``stepped``) contribution."""
    if network.circles:
        contributions = materialize(contributions)
    messages = lookup_join(
        edges, contributions.toDF("source", "value"), "source"
    ).selectExpr(
        "target AS artist_id",
        "collaborators",
        "IF(source = target, value, NULL) AS share",
        "weight * value AS value",
    )
    if network.circles:
        messages = messages.unionByName(
            network.circles.deliver(contributions, F.sum), allowMissingColumns=True
        )
    return messages.groupBy("artist_id").agg(
        expr("max(collaborators) AS collaborators"),
        expr("max(share) AS share"),
        expr(
            f"({1 - damping}d + {damping}d * sum(value)) / max(collaborators) AS stepped"
        ),
    )


def _chebyshev_step_sizes(damping: float) -> list[float]:
    """Return Chebyshev step sizes, which need about a third as many steps as power iteration on undirected graphs."""
    angles = (
        math.pi * (step + 0.5) / _STEPS_PER_CYCLE for step in range(_STEPS_PER_CYCLE)
    )
    return [1 / (1 + damping * math.cos(angle)) for angle in angles]
