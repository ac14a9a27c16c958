"""SCD Type 2 history of artist profiles, preserving the changes that are lost when tables are overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tracklake.layers import bronze
from tracklake.operators.ordering import RangePartitions
from tracklake.operators.picking import last_per_key
from tracklake.sources.catalog import SILVER, Catalog
from tracklake.sources.responses import ARTIST, ok_responses

HISTORY_TABLE = "artist_history"


def artist_versions(responses: DataFrame) -> DataFrame:
    """Return one row per version of an artist's name, genres and popularity, valid until the next change."""
    tracked_cols = ["name", "genres", "popularity"]
    profiles = ok_responses(responses, ARTIST).select(
        expr("request_key AS artist_id"),
        "fetched_at",
        "response_id",
        *bronze.profile_fields(),
    )
    observations = last_per_key(
        profiles, ["artist_id", "fetched_at"], ["response_id"], tracked_cols
    )
    versions = (
        RangePartitions.of(observations, ["artist_id"], ["fetched_at"])
        .with_previous("before", struct(*tracked_cols))
        .where(~struct(*tracked_cols).eqNullSafe(col("before")))
        .with_row_number("version")
        .with_next("valid_to", "fetched_at")
    )
    return versions.frame.selectExpr(
        "artist_id",
        "int(version)",
        *tracked_cols,
        "fetched_at AS valid_from",
        "valid_to",
    )


def refresh_history(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Rebuild the history table from all responses and return it."""
    return catalog.replace_table(SILVER, HISTORY_TABLE, artist_versions(responses))
