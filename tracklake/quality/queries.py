"""Entry points that run the data quality audits on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.layers import silver
from tracklake.quality import extraction, fields
from tracklake.sources.catalog import Catalog
from tracklake.sources.tables import read_table, read_tables


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed body and count responses by endpoint, status and outcome (usable or a rejection reason)."""
    return extraction.response_outcomes(read_table(spark, data_dir, "api_responses"))


def response_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed per endpoint, with their frequency and first and last fetch times."""
    return fields.audit_fields(read_table(spark, data_dir, "api_responses"))


def playlist_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each playlist's pagination progress and stop reason."""
    return extraction.playlist_completeness(
        read_table(spark, data_dir, "api_responses")
    )


def name_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each artist's name resolves to the same artist, a different artist or no match."""
    return extraction.name_resolution(read_table(spark, data_dir, "api_responses"))
