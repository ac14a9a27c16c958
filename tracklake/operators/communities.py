"""Modularity-based community detection for undirected graphs.

Implements the Louvain method (Blondel et al., 2008) with parallel moves: nodes move to their best neighbouring
community, communities are contracted into the nodes of a smaller graph, and this repeats until no move improves
modularity. A final refinement pass runs on the original nodes. Each iteration is a few joins and aggregations.
Broadcast joins are avoided because they would collect the nodes on the driver several times per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, when, xxhash64

from tracklake.operators.graphs import compose_moves, merge_nodes
from tracklake.operators.joins import shuffled_join
from tracklake.operators.picking import top_per_key
from tracklake.sources.scratch import ScratchTable, materialize

# Defer the remaining moves to later levels once their gain falls below this fraction of the level's gain so far.
_CONVERGENCE_THRESHOLD = 0.25
# Move only this fraction of the nodes per iteration, so that neighbours do not keep swapping communities.
_MOVE_FRACTION = 0.8
_EPSILON = 1e-12


class EdgeBundles(NamedTuple):
    """A compact representation of edges that are too numerous to materialize.

    Each link connects every member of its ``source`` bundle to every member of its ``target`` bundle.
    ``members`` has columns ``node``, ``bundle`` and ``times`` (the node's multiplicity in the bundle).
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class _Graph:
    edges: DataFrame
    bundles: EdgeBundles | None

    def pull(self, labels: DataFrame) -> DataFrame:
        """Return the total edge ``weight`` from each ``node`` to each candidate ``label``, including its own.

        Candidates are the labels of the node's explicit neighbours and the top two by weight in each of its bundles.
        Weights are exact, but limiting candidates avoids cross joining a large bundle's labels with its members.
        """
        labels = labels.select("node", "label")
        explicit = shuffled_join(self.edges, labels.toDF("target", "label"), "target")
        weights = labels.withColumn("weight", lit(0.0)).union(
            explicit.select("source", "label", "weight")
        )
        if self.bundles:
            members, links = self.bundles
            counts = (
                shuffled_join(members, labels, "node")
                .groupBy("bundle", "label")
                .agg(F.sum("times").alias("sent"))
            )
            messages = shuffled_join(
                links, counts.withColumnRenamed("bundle", "source"), "source"
            )
            incoming = messages.groupBy(expr("target AS bundle"), "label").agg(
                F.sum("sent").alias("heard")
            )
            top_two = top_per_key(
                incoming,
                ["bundle"],
                [desc("heard"), xxhash64("label").desc()],
                2,
                "place",
            )
            candidates = weights.drop("weight").union(
                shuffled_join(members, top_two, "bundle").select("node", "label")
            )
            implicit = shuffled_join(
                shuffled_join(candidates.distinct(), members, "node"),
                incoming,
                ["bundle", "label"],
            )
            weights = weights.union(
                implicit.selectExpr("node", "label", "double(times * heard)")
            )
        return weights.groupBy("node", "label").agg(F.sum("weight").alias("weight"))

    def singletons(self) -> ScratchTable:
        """Assign each ``node`` its own ``label``, with its ``degree`` and self-loop weight (``inner``)."""
        sources = self.edges.select("source")
        nodes = (
            (
                sources.union(self.bundles.members.select("node"))
                if self.bundles
                else sources
            )
            .distinct()
            .toDF("node")
        )
        degrees = self.pull(nodes.withColumn("label", lit(0))).selectExpr(
            "node", "weight AS degree"
        )
        self_loops = self.pull(nodes.withColumn("label", col("node"))).where(
            "node = label"
        )
        communities = self_loops.withColumnRenamed("weight", "inner").join(
            degrees.hint("merge"), "node"
        )
        return ScratchTable(communities, total=F.sum("degree"))

    def contracted(self, labels: DataFrame) -> _Graph:
        """Return the graph with each community contracted into a single node."""
        edges = materialize(merge_nodes(self.edges, labels.hint("merge")))
        if not self.bundles:
            return _Graph(edges, None)
        labelled = shuffled_join(
            self.bundles.members, labels.select("node", "label"), "node"
        )
        members = labelled.groupBy(expr("label AS node"), "bundle").agg(
            F.sum("times").alias("times")
        )
        return _Graph(edges, EdgeBundles(materialize(members), self.bundles.links))


def modularity_communities(
    edges: DataFrame, bundles: EdgeBundles | None = None
) -> DataFrame:
    """Return the community ``label`` of every ``node`` that has an edge.

    ``edges`` has columns ``source``, ``target`` and ``weight`` and lists each edge in both directions. It is
    read in every iteration.
    """
    original_graph = graph = _Graph(edges, bundles)
    initial = graph.singletons()
    nodes = initial.frame
    total_weight = float(initial.aggregates["total"] or 1)
    levels = []
    while (moved := _move_nodes(graph, nodes, total_weight)) is not None:
        levels.append(moved.select("node", "label"))
        merged = moved.groupBy("label").agg(
            F.sum("degree").alias("degree"), F.sum("inside").alias("inner")
        )
        graph = graph.contracted(moved)
        nodes = merged.withColumn("node", col("label"))
    if len(levels) < 2:
        return (levels[0] if levels else nodes).select("node", "label")
    labels = compose_moves([level.hint("merge") for level in levels])
    labelled = materialize(shuffled_join(initial.frame.drop("label"), labels, "node"))
    refined = _move_nodes(original_graph, labelled, total_weight)
    return (labelled if refined is None else refined).select("node", "label")


def _move_nodes(
    graph: _Graph, nodes: DataFrame, total_weight: float
) -> DataFrame | None:
    """Run the local moving phase and return the relabelled nodes, or None if no move improves modularity.

    Moves that improve modularity individually can reduce it when applied together. Such an iteration is rolled
    back and retried with half as many nodes, always including the one with the highest gain, so every accepted
    iteration increases modularity.
    """
    initial = best = _propose_moves(graph, nodes, total_weight)
    move_fraction = _MOVE_FRACTION
    for attempt in count():
        total_gain = best.aggregates["modularity"] - initial.aggregates["modularity"]
        if best.aggregates["offered"] <= _CONVERGENCE_THRESHOLD * total_gain:
            break
        is_sampled = xxhash64("node", lit(attempt)) / 2.0**64 + 0.5 <= move_fraction
        should_move = isnotnull("gain") & (
            is_sampled | (col("gain") == best.aggregates["greatest"])
        )
        moved = best.frame.withColumn(
            "label", when(should_move, col("wish")).otherwise(col("label"))
        )
        candidate = _propose_moves(graph, moved, total_weight)
        if (
            candidate.aggregates["modularity"]
            > best.aggregates["modularity"] + _EPSILON
        ):
            best, candidate = candidate, best
        else:
            move_fraction /= 2
        candidate.discard()
    return None if best is initial else best.frame


def _propose_moves(
    graph: _Graph, nodes: DataFrame, total_weight: float
) -> ScratchTable:
    """Return each node's best target label (``wish``) and modularity ``gain`` (null if there is no improvement)."""
    current = nodes.selectExpr("node", "label AS own", "degree", "inner")
    volumes = nodes.groupBy("label").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    candidates = shuffled_join(
        shuffled_join(graph.pull(nodes), volumes, "label"), current, "node"
    )
    score = f"weight - degree * volume / {total_weight}d"
    # Two singleton communities would swap labels, so allow the move in one direction only.
    swap_guard = "(size > 1 OR (-volume, xxhash64(label)) > (-degree, xxhash64(own)))"
    argmax = f"max(struct({score} AS appeal, xxhash64(label) AS tie, label)) FILTER (WHERE label <> own AND {{}})"
    scored = candidates.groupBy("node", "own", "degree", "inner").agg(
        expr(f"max({score}) FILTER (WHERE label = own) AS at_home"),
        expr("max(weight) FILTER (WHERE label = own) AS inside"),
        expr("bool_or(label = own AND size = 1) AS alone"),
        expr(argmax.format("true")).alias("any"),
        expr(argmax.format(swap_guard)).alias("allowed"),
    )
    gain = f"2 * (best.appeal - (at_home - inner + degree * degree / {total_weight}d)) / {total_weight}d"
    proposals = scored.withColumn("best", expr("IF(alone, allowed, any)")).selectExpr(
        "node",
        "own AS label",
        "degree",
        "inner",
        "inside",
        "at_home",
        "best.label AS wish",
        f"IF({gain} > {10 * _EPSILON}, {gain}, NULL) AS gain",
    )
    return ScratchTable(
        proposals,
        modularity=expr(f"coalesce(sum(at_home), 0) / {total_weight}d"),
        offered=expr("coalesce(sum(gain), 0)"),
        greatest=F.max("gain"),
    )
