"""Incremental updates of the bronze tables from one load of responses, producing the same rows as a full refresh.

The latest decoded response for each request is persisted, so each body is parsed only once, and a late-arriving
page, a new name or a changed search hit can reuse earlier responses. Two intermediate tables link
playlists to top tracks; a load recomputes only their affected rows. All state tables are
bucketed by key, so pages and track lists are shuffled only on ingestion.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from tracklake.layers import bronze
from tracklake.layers.playlists import credited_artists, current_pages, usable_pages
from tracklake.operators.joins import shuffled_join
from tracklake.operators.picking import last_per_key
from tracklake.plans.refresh import TableWrite, write_tables
from tracklake.session import submit
from tracklake.sources import responses as api
from tracklake.sources.catalog import BRONZE, QUARANTINE, Catalog
from tracklake.sources.keyed_table import ClusteredTable, KeyedTable
from tracklake.sources.scratch import ScratchTable

REJECTED_IN_LOAD_TABLE = "rejected_in_load"

_PAGE, _PROFILE = (
    f"payload struct<{api.PAYLOAD_SCHEMAS[endpoint]}>"
    for endpoint in (api.PLAYLIST_TRACKS, api.ARTIST)
)
_PROFILE_SUMMARY_SCHEMA = (
    "payload struct<id string, name string, popularity bigint, genres array<string>>"
)
_MEMBER_KEY = ["playlist_id", "artist_id"]
_CLUSTERED_SUFFIX = "_clustered"


def apply_incremental_load(
    load: DataFrame, catalog: Catalog, market: str = bronze.DEFAULT_MARKET
) -> DataFrame:
    """Update the three bronze tables from newly landed responses and return the rejected responses.

    Loads are idempotent and may arrive out of order. Partial state from a failed run is not visible to later
    runs, although the bronze tables may be one load behind until the next run.
    """
    state = _VersionedState(catalog, market)
    with api.decoded_once(load, bronze.endpoint_filters(market)) as decoded:
        state.advance(decoded)
        write_tables(
            catalog,
            [
                TableWrite(
                    QUARANTINE,
                    REJECTED_IN_LOAD_TABLE,
                    lambda: api.rejected_responses(decoded),
                )
            ],
        )
    members = state.members.read().where("payload IS NOT NULL")
    resolved = state.found.read().where("payload IS NOT NULL")
    write_tables(
        catalog,
        [
            TableWrite(
                BRONZE,
                bronze.PLAYLIST_ARTISTS_TABLE,
                lambda: bronze.select_playlist_artist_columns(members),
            ),
            TableWrite(
                BRONZE,
                bronze.ARTIST_DETAILS_TABLE,
                lambda: bronze.select_artist_detail_columns(resolved),
            ),
            TableWrite(
                BRONZE,
                bronze.TOP_TRACKS_TABLE,
                lambda: bronze.explode_top_tracks(state.lists_of(resolved)),
            ),
        ],
        # Skip tables that were already written from this exact state.
        run_id=state.found.latest_write(),
    )
    return catalog.read(QUARANTINE, REJECTED_IN_LOAD_TABLE)


class _VersionedState:
    """State tables that advance to a shared version, committed once the last table, ``found``, is written."""

    def __init__(self, catalog: Catalog, market: str) -> None:
        def make_table(name: str, schema: str, *keys: str) -> ClusteredTable:
            folder = f"{catalog.location}/increments/{market}/{name}{_CLUSTERED_SUFFIX}"
            return ClusteredTable(catalog.spark, folder, schema, keys)

        def make_response_table(name: str, schema: str, *keys: str) -> ClusteredTable:
            return replace(
                make_table(name, f"{schema}, {api.RECENCY_FIELDS}", *keys),
                precedence=api.RECENCY_COLUMNS,
            )

        self.pages = make_response_table(
            "pages",
            f"playlist_id string, page_offset int, {_PAGE}",
            "playlist_id",
            "page_offset",
        )
        self.profiles = make_response_table(
            "profiles", f"artist_id string, {_PROFILE}", "artist_id"
        )
        self.searches = make_response_table(
            "searches", "name string, artist_id string", "name"
        )
        self.lists = make_response_table(
            "lists", f"id string, {api.PAYLOAD_SCHEMAS[api.TOP_TRACKS]}", "id"
        )
        # Keep credits and search hits that have no profile yet, so a late-arriving profile can be joined to them.
        credit_schema = "playlist_id string, artist_id string, track_name string"
        self.members = replace(
            make_table(
                "members", f"{credit_schema}, {_PROFILE_SUMMARY_SCHEMA}", *_MEMBER_KEY
            ),
            cluster_by=["playlist_id"],
        )
        self.found = make_table(
            "found", f"name string, artist_id string, {_PROFILE}", "name"
        )
        self._market, self._version = market, self.found.next_version()

    def advance(self, load: DataFrame) -> None:
        """Upsert the load's latest responses and propagate the changes to the downstream state tables."""
        searches = (
            api.current_responses(load, api.SEARCH)
            .withColumn("artist_id", bronze.first_hit_id())
            .drop("payload")
        )
        updates = [
            (self.pages, current_pages(load).where("page_offset IS NOT NULL")),
            (self.profiles, bronze.current_profiles(load)),
            (self.searches, searches.withColumnRenamed("request_key", "name")),
            (
                self.lists,
                bronze.track_lists(load, self._market).withColumnRenamed(
                    "artist_id", "id"
                ),
            ),
        ]
        with ThreadPoolExecutor(len(updates)) as pool:
            futures = [
                submit(pool, load.sparkSession, self._store, *update)
                for update in updates
            ]
        pages, profiles, searches, track_lists = (future.result() for future in futures)
        if all(
            upserted.isEmpty() for upserted in (pages, profiles, searches, track_lists)
        ):
            return
        self._update_members(pages.select("playlist_id").distinct(), profiles)
        self._update_found(searches.select("name"), profiles.select("artist_id"))

    def lists_of(self, resolved: DataFrame) -> DataFrame:
        """Return ``artist_id`` and the stored ``tracks``, once per matching row of ``resolved``."""
        name_counts = resolved.groupBy("payload.id").agg(count("*").alias("names"))
        track_lists = self._now(self.lists).join(name_counts.hint("shuffle_hash"), "id")
        return track_lists.selectExpr(
            "id AS artist_id", "tracks", "explode(sequence(1, names)) AS copy"
        ).drop("copy")

    def _store(self, table: ClusteredTable, responses: DataFrame) -> DataFrame:
        """Upsert and return the decoded responses that are newer than the stored ones."""
        if self._version == 0 and (
            legacy_next_version := _legacy_keyed_table(self.found).next_version()
        ):
            legacy_responses = _legacy_keyed_table(table).read(
                before=legacy_next_version
            )
            responses = last_per_key(
                responses.unionByName(legacy_responses), table.keys, api.RECENCY_COLUMNS
            )
        return table.commit(self._version, table.newer(self._version, responses))

    def _update_members(self, playlists: DataFrame, profiles: DataFrame) -> None:
        """Rebuild the membership of the given playlists and refresh the given profiles in all other playlists."""
        members = self.members.read(before=self._version).select(
            *_MEMBER_KEY, "track_name"
        )
        affected_members, other_members = (
            members.join(playlists.hint("merge"), "playlist_id", how)
            for how in ("semi", "anti")
        )
        page_keys = shuffled_join(
            self._now(self.pages).select(*self.pages.keys),
            playlists,
            "playlist_id",
            "left_semi",
        )
        current_credits = credited_artists(
            usable_pages(self._now(self.pages, page_keys))
        ).select(*_MEMBER_KEY, "track_name")
        with ScratchTable(current_credits) as credits:
            rebuilt = shuffled_join(
                credits.frame,
                _to_profile_summaries(self._now(self.profiles)),
                "artist_id",
                "left",
            )
            refreshed = shuffled_join(
                other_members, _to_profile_summaries(profiles), "artist_id"
            )
            deletes = affected_members.join(
                credits.frame.hint("merge"), _MEMBER_KEY, "left_anti"
            )
            self.members.commit(self._version, rebuilt.unionByName(refreshed), deletes)

    def _update_found(
        self, searched_names: DataFrame, updated_artists: DataFrame
    ) -> None:
        """Resolve names that are new, appear in ``searched_names`` or map to one of ``updated_artists``.

        Names that no longer belong to any playlist artist are deleted.
        """
        hits = self.found.read(before=self._version).select("name", "artist_id")
        stale_names = searched_names.union(
            shuffled_join(hits, updated_artists, "artist_id", "left_semi").select(
                "name"
            )
        )
        active_names = (
            self._now(self.members).select("payload.name").dropna().distinct()
        )
        pending_names = _exclude_names(active_names, _exclude_names(hits, stale_names))
        resolved = self._now(self.searches, pending_names).select("name", "artist_id")
        upserts = shuffled_join(
            resolved,
            self._now(self.profiles).select("artist_id", "payload"),
            "artist_id",
            "left",
        )
        self.found.commit(self._version, upserts, _exclude_names(hits, active_names))

    def _now(
        self, table: ClusteredTable, key_filter: DataFrame | None = None
    ) -> DataFrame:
        return table.read(before=self._version + 1, only=key_filter)


def _to_profile_summaries(profiles: DataFrame) -> DataFrame:
    """Project profile payloads to the fields used by the playlist artists table."""
    summary = struct(
        "payload.id", "payload.name", "payload.popularity", "payload.genres"
    )
    return profiles.select("artist_id", summary.alias("payload"))


def _exclude_names(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.join(names.select("name").hint("merge"), "name", "left_anti")


def _legacy_keyed_table(table: ClusteredTable) -> KeyedTable:
    """Return the table's legacy, unclustered counterpart, whose responses are migrated by the next load."""
    return KeyedTable(
        table.spark,
        table.folder.removesuffix(_CLUSTERED_SUFFIX),
        table.schema,
        table.keys,
        table.precedence,
    )
