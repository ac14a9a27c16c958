"""Response log compaction: retain the responses needed for refreshes and refetches, and archive the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracklake.operators.joins import lookup_join
from tracklake.operators.picking import last_per_key
from tracklake.sources.catalog import BRONZE, Catalog
from tracklake.sources.keyed_table import FetchLog
from tracklake.sources.responses import (
    RECENCY_COLUMNS,
    request_identity,
    with_rejection_reason,
)
from tracklake.sources.scratch import ScratchTable, materialize
from tracklake.sources.tables import SCHEMAS

LIVE_TABLE = "live_responses"

_IS_LIVE = "state IN ('current', 'unanswered')"


def response_archive(catalog: Catalog) -> FetchLog:
    """Return the archive of responses that compaction has removed from the live table."""
    return FetchLog(
        catalog.spark,
        f"{catalog.location}/archive",
        SCHEMAS["api_responses"],
        ["response_id"],
    )


def compact_responses(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Merge responses into the live table, archive obsolete ones and return the state of each.

    Returns ``response_id``, ``state`` and the request's ``current_response_id``. The live table retains ``current``
    responses and all attempts for ``unanswered`` requests; ``superseded`` and ``failed`` responses are archived.
    The archive write happens first and is idempotent, so a failed run can safely be retried.
    """
    if catalog.has_table(BRONZE, LIVE_TABLE):
        responses = responses.unionByName(catalog.read(BRONZE, LIVE_TABLE))
    states = _classify_responses(responses)
    archive = response_archive(catalog)

    def filter_by_state(condition: str) -> DataFrame:
        return responses.join(states.where(condition), "response_id", "left_semi")

    version = archive.next_version()
    archive.commit(version, archive.unseen(version, filter_by_state(f"NOT {_IS_LIVE}")))
    catalog.replace_table(
        BRONZE, LIVE_TABLE, filter_by_state(_IS_LIVE).dropDuplicates(["response_id"])
    )
    return states


def _classify_responses(responses: DataFrame) -> DataFrame:
    is_ok = expr("reason IS NULL OR reason = 'no_search_hit'")
    outcomes = with_rejection_reason(responses).select(
        *RECENCY_COLUMNS, request_identity().alias("request"), is_ok.alias("ok")
    )
    with ScratchTable(outcomes.distinct()) as calls:
        current = last_per_key(
            calls.frame.where("ok"), ["request"], RECENCY_COLUMNS, ["response_id"]
        )
        joined = lookup_join(
            calls.frame,
            current.toDF("request", "current_response_id"),
            "request",
            "left",
        )
        state_expr = """CASE WHEN current_response_id IS NULL THEN 'unanswered'
                        WHEN current_response_id = response_id THEN 'current'
                        WHEN ok THEN 'superseded'
                        ELSE 'failed' END AS state"""
        return materialize(
            joined.selectExpr("response_id", state_expr, "current_response_id")
        )
