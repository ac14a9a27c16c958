"""Graph queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.graph import groups, influence
from tracklake.sources.tables import read_table, read_tables


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of artists linked by shared tracks."""
    return groups.find_components(read_table(spark, data_dir, "raw_tracks"))


def confusable_artist_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of artist ids that are ambiguous in name lookups."""
    return groups.group_confusable_artists(read_table(spark, data_dir, "api_responses"))
