"""Node grouping for undirected graphs by iterative contraction.

Each iteration is a join and an aggregation over the contracted graph, so the work shrinks over time.
Edges have columns ``source``, ``target`` and ``weight`` and are listed in both directions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import ScratchTable, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its connected component's ``label``, given a two-column edge list.

    In each iteration, every node moves twice to the minimum-hash member of its neighbourhood. Hashing randomizes
    the node order, so even a long chain of ascending ids shrinks by a large fraction each time (see
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    symmetric_edges = links.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (source, target)", "1 AS weight"
    )
    edges = ScratchTable(symmetric_edges.where("source <> target"))
    src_key, dst_key = (
        f"struct(xxhash64({column}) AS hash, {column} AS id)"
        for column in ("source", "target")
    )
    steps = []
    while True:
        moves = (
            edges.frame.groupBy("source")
            .agg(expr(f"min(least({src_key}, {dst_key})).id"))
            .toDF("node", "label")
        )
        steps.append(materialize(compose_moves([moves, moves])))
        previous = edges
        edges = ScratchTable(
            merge_nodes(edges.frame, steps[-1]).where("source <> target")
        )
        previous.discard()
        if not edges.rows:
            return compose_moves(steps)


def merge_nodes(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """Replace each ``node`` in the edges with its ``label`` and sum the weights of parallel edges."""
    relabelled = _relabel(_relabel(edges, "source", moves), "target", moves)
    return relabelled.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def compose_moves(steps: Sequence[DataFrame]) -> DataFrame:
    """Compose successive ``node`` to ``label`` mappings; a node missing from a step keeps its label."""
    composed = steps[-1]
    for moves in reversed(steps[:-1]):
        composed = _relabel(moves, "label", composed)
    return composed


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``group_id`` (the smallest node sharing its ``label``) and ``group_size``."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labels, groups, "label").select("node", "group_id", "group_size")


def _relabel(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, moves.select("node", "label").toDF(column, "_moved"), column, "left"
    )
    return joined.withColumn(column, coalesce("_moved", column)).select(df.columns)
