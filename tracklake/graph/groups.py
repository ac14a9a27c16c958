"""Group artists by connected component, community or ambiguous name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tracklake.analytics.entities import track_credits
from tracklake.functions.text import name_key
from tracklake.graph.network import Network
from tracklake.layers import bronze
from tracklake.operators import graphs
from tracklake.operators.communities import EdgeBundles, modularity_communities
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize


def find_components(tracks: DataFrame) -> DataFrame:
    """Label each artist with the minimum id and size of its connected component in the shared-track graph."""
    credits = materialize(track_credits(tracks))
    labels = graphs.connected_components(_build_star_edges(credits, "track_id"))
    components = _with_isolated_nodes(credits.select("artist_id").distinct(), labels)
    return components.toDF("artist_id", "component_id", "component_size")


def detect_communities(network: Network) -> DataFrame:
    """Detect communities by modularity and label each artist with its community's minimum id and size."""
    edges = network.links.withColumn("weight", lit(1.0))
    bundles = None
    if network.circles:
        members = network.circles.members.toDF("node", "bundle")
        bundles = EdgeBundles(
            members.withColumn("times", lit(1.0)), network.circles.links
        )
        # The edge bundles imply one self-loop per member, so cancel it with an edge of weight -1.
        edges = edges.union(
            network.circles.artists.selectExpr("artist_id", "artist_id", "-1d")
        )
    labels = modularity_communities(edges, bundles)
    return _with_isolated_nodes(network.artists, labels).toDF(
        "artist_id", "community_id", "community_size"
    )


def group_confusable_artists(responses: DataFrame) -> DataFrame:
    """Return groups of two or more artists linked by matching normalised names or by name search hits."""
    profiles = bronze.current_profiles(responses)
    artists = materialize(
        profiles.select(
            "artist_id", "payload.name", name_key("payload.name").alias("name_key")
        )
    )
    same_name_edges = _build_star_edges(artists.where("name_key <> ''"), "name_key")
    hits = lookup_join(artists, bronze.search_results(responses), "name")
    known_hits = lookup_join(
        hits, artists.selectExpr("artist_id AS hit_id"), "hit_id", "left_semi"
    )
    labels = graphs.connected_components(
        same_name_edges.union(known_hits.select("artist_id", "hit_id"))
    )
    return graphs.assign_group_ids(labels).withColumnRenamed("node", "artist_id")


def _build_star_edges(members: DataFrame, key: str) -> DataFrame:
    """Link each artist to the minimum artist id for its key, which yields the same components as linking all pairs."""
    groups = members.groupBy(key).agg(
        F.min("artist_id").alias("centre"), F.max("artist_id").alias("last")
    )
    return lookup_join(members, groups.where("centre < last"), key).select(
        "artist_id", "centre"
    )


def _with_isolated_nodes(artists: DataFrame, labels: DataFrame) -> DataFrame:
    node_groups = artists.toDF("node").join(
        graphs.assign_group_ids(labels), "node", "left"
    )
    return node_groups.selectExpr(
        "node", "coalesce(group_id, node)", "coalesce(group_size, 1)"
    )
