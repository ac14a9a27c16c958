"""Full refreshes of one or all layers, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame

from tracklake.layers import bronze, gold, silver
from tracklake.layers.playlists import Crawl
from tracklake.plans import load_reports
from tracklake.session import submit
from tracklake.sources.catalog import BRONZE, GOLD, QUARANTINE, SILVER, Catalog
from tracklake.sources.responses import AUDIO_FEATURES, decoded_once, rejected_responses
from tracklake.sources.scratch import materialize

REJECTED_TABLE = "rejected_responses"
REJECTED_AUDIO_TABLE = "rejected_audio_batches"
AUDIO_TABLE = "audio_features"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableWrite:
    """A deferred table overwrite. ``rows`` is called only after the upstream table, ``source``, is written."""

    layer: str
    table: str
    rows: Callable[[], DataFrame]
    source: str | None = None


def bronze_writes(
    responses: DataFrame,
    catalog: Catalog,
    market: str = bronze.DEFAULT_MARKET,
    crawl: Crawl = Crawl(),
) -> list[TableWrite]:
    """Return the quarantine write, then the three bronze writes in dependency order."""

    @cache
    def get_profiles() -> DataFrame:
        return materialize(bronze.current_profiles(responses))

    def build_playlist_artists() -> DataFrame:
        return bronze.playlist_artists(
            bronze.playlist_members(responses, crawl), get_profiles()
        )

    def build_artist_details() -> DataFrame:
        playlist_artists = catalog.read(BRONZE, bronze.PLAYLIST_ARTISTS_TABLE)
        return bronze.artist_details(
            playlist_artists, bronze.search_artist_ids(responses), get_profiles()
        )

    def build_top_tracks() -> DataFrame:
        artist_details = catalog.read(BRONZE, bronze.ARTIST_DETAILS_TABLE)
        return bronze.top_tracks(artist_details, bronze.track_lists(responses, market))

    return [
        TableWrite(QUARANTINE, REJECTED_TABLE, partial(rejected_responses, responses)),
        TableWrite(BRONZE, bronze.PLAYLIST_ARTISTS_TABLE, build_playlist_artists),
        TableWrite(
            BRONZE,
            bronze.ARTIST_DETAILS_TABLE,
            build_artist_details,
            bronze.PLAYLIST_ARTISTS_TABLE,
        ),
        TableWrite(
            BRONZE,
            bronze.TOP_TRACKS_TABLE,
            build_top_tracks,
            bronze.ARTIST_DETAILS_TABLE,
        ),
    ]


def silver_writes(catalog: Catalog, clean: bool = False) -> list[TableWrite]:
    """Return the writes for the three dimensions, each built from its bronze source table."""

    def build_dimension(dimension: silver.Dimension) -> DataFrame:
        return dimension.build(catalog.read(BRONZE, dimension.source), clean)

    return [
        TableWrite(SILVER, dim.table, partial(build_dimension, dim), dim.source)
        for dim in silver.DIMENSIONS
    ]


def write_tables(
    catalog: Catalog, writes: Sequence[TableWrite], run_id: str = ""
) -> None:
    """Overwrite tables concurrently, each once its source is ready; sources must be listed before their dependents.

    Tables already completed under ``run_id`` are skipped unless their source was rewritten.
    """
    futures: dict[str | None, Future[bool]] = {}

    def skip_or_overwrite(write: TableWrite) -> bool:
        source_unchanged = write.source not in futures or futures[write.source].result()
        skipped = (
            bool(run_id)
            and source_unchanged
            and catalog.resume_table(write.layer, write.table, run_id)
        )
        if not skipped:
            catalog.replace_table(write.layer, write.table, write.rows(), run_id)
        logger.info(
            "%s %s",
            "Kept" if skipped else "Replaced",
            catalog.qualified(write.layer, write.table),
        )
        return skipped

    with ThreadPoolExecutor(len(writes)) as pool:
        for write in writes:
            futures[write.table] = submit(pool, catalog.spark, skip_or_overwrite, write)
    for future in futures.values():
        future.result()


def publish_view(catalog: Catalog, view: gold.View) -> DataFrame:
    """Publish one gold view over the dimension tables and return it."""
    return catalog.publish_view(
        GOLD, view.name, view.query, dict.fromkeys(view.reads, SILVER)
    )


def refresh_bronze(
    responses: DataFrame,
    catalog: Catalog,
    market: str = bronze.DEFAULT_MARKET,
    crawl: Crawl = Crawl(),
) -> DataFrame:
    """Overwrite the bronze tables, quarantine rejected responses and return the load report."""
    with decoded_once(responses, bronze.endpoint_filters(market, crawl)) as decoded:
        write_tables(catalog, bronze_writes(decoded, catalog, market, crawl))
    return load_reports.bronze_report(catalog)


def refresh_audio_features(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Overwrite and return the audio features table; failed batches go to a separate quarantine table."""
    batches = responses.where(f"endpoint = '{AUDIO_FEATURES}'")
    catalog.replace_table(QUARANTINE, REJECTED_AUDIO_TABLE, rejected_responses(batches))
    return catalog.replace_table(SILVER, AUDIO_TABLE, bronze.audio_features(batches))


def refresh_silver(catalog: Catalog, clean: bool = False) -> DataFrame:
    """Rebuild the dimensions from the bronze tables and report the default value count of each column."""
    write_tables(catalog, silver_writes(catalog, clean))
    return load_reports.silver_report(catalog)


def publish_gold(catalog: Catalog, as_of: date | None = None) -> DataFrame:
    """Publish the four views over the silver tables and report their sizes and columns."""
    for view in gold.views(as_of):
        publish_view(catalog, view)
    return load_reports.gold_report(catalog)


def refresh_all(
    responses: DataFrame,
    catalog: Catalog,
    market: str = bronze.DEFAULT_MARKET,
    as_of: date | None = None,
    clean: bool = False,
    run_id: str = "",
    crawl: Crawl = Crawl(),
) -> DataFrame:
    """Rebuild all three layers and return the row count of each table and view.

    To resume an interrupted run, call again with the same ``run_id``; completed tables are skipped.
    """
    write_tables(
        catalog,
        [
            *bronze_writes(responses, catalog, market, crawl),
            *silver_writes(catalog, clean),
        ],
        run_id,
    )
    for view in gold.views(as_of):
        publish_view(catalog, view)
    return load_reports.row_counts(catalog)
