"""Command-line interface with one subcommand per job. ``python -m tracklake --help`` lists them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.analytics import queries as analytics_queries
from tracklake.graph import queries as graph_queries
from tracklake.layers import queries as layer_queries
from tracklake.layers.bronze import DEFAULT_MARKET, TOP_TRACKS_TABLE
from tracklake.layers.playlists import PAGE_SIZE, Crawl
from tracklake.models import queries as model_queries
from tracklake.plans import (
    audio,
    compaction,
    export,
    history,
    increments,
    merges,
    refresh,
)
from tracklake.plans import queries as plan_queries
from tracklake.quality import queries as quality_queries
from tracklake.quality.tables import conform_tracks
from tracklake.session import build_session
from tracklake.sources.catalog import BRONZE, GOLD, QUARANTINE, SILVER, Catalog
from tracklake.sources.csv_exports import stream_exports
from tracklake.sources.landing import ingest_landed_files
from tracklake.sources.tables import read_files, stream_responses
from tracklake.streaming import artists, health, ingest, playlists
from tracklake.streaming import queries as stream_queries

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plan_queries,
        layer_queries,
        quality_queries,
        analytics_queries,
        graph_queries,
        model_queries,
        stream_queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_STREAMING_JOBS = {
    "top-tracks": ingest.top_tracks_log,
    "artist-queue": ingest.new_artist_queue,
    "profiles": artists.latest_profiles,
    "genre-popularity": artists.genre_popularity,
    "search-matches": artists.search_profile_matches,
    "playlists": playlists.playlist_assembly,
    "endpoint-health": health.endpoint_health,
    "throttling": health.throttle_episodes,
}

# Per merge target: the functions that open the table, run the initial load and merge updates.
_MERGE_JOBS = {
    "artists": (merges.artist_table, merges.load_artists, merges.merge_artists),
    "top-tracks": (
        merges.top_tracks_table,
        merges.load_top_tracks,
        merges.merge_top_tracks,
    ),
}

_OPTIONS = {
    "--responses": {
        "required": True,
        "help": "Parquet file or folder of landed responses",
    },
    "--catalog": {"required": True, "help": "prefix of the layers' databases"},
    "--location": {"required": True, "help": "folder of the catalog's files"},
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "orc"],
        "help": "file format of the catalog",
    },
    "--market": {
        "default": DEFAULT_MARKET,
        "help": "market of the top tracks (default: %(default)s)",
    },
    "--playlist": {
        "action": "append",
        "default": [],
        "help": "playlist to read; may be repeated (default: all)",
    },
    "--page-size": {
        "type": int,
        "default": PAGE_SIZE,
        "help": "items per fetched page (default: %(default)s)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "date that recency counts from (default: the day of reading)",
    },
    "--clean": {
        "action": "store_true",
        "help": "clean bronze before building the dimensions",
    },
    "--run-id": {
        "default": "",
        "help": "name of this run; give it again to finish a run that stopped",
    },
    "--landed": {"required": True, "help": "folder of JSON Lines files"},
    "--quarantine": {"required": True, "help": "folder for unreadable lines"},
    "--exports": {"required": True, "help": "folder of the dated CSV exports"},
    "--date": {
        "type": date.fromisoformat,
        "help": "date of the export (default: today in UTC)",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one file; for small exports only",
    },
    "--folder": {"required": True, "help": "folder that the job keeps its tables in"},
    "--start-from": {"help": "table that fills the merged table if that is new"},
    "--every": {
        "help": 'keep running and look for files at this interval, such as "1 minute"'
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "new folder to write the result to as Parquet (default: show its first rows)"
    },
    "--layer": {
        "default": GOLD,
        "choices": [BRONZE, SILVER, GOLD, QUARANTINE],
        "help": "(default: %(default)s)",
    },
    "object": {"help": "name of a table or view"},
    "table": {"choices": _MERGE_JOBS},
    "job": {"choices": _STREAMING_JOBS},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a name from the list command",
    },
}
_TARGET_OPTIONS = "--catalog --location --format"
_CRAWL_OPTIONS = "--playlist --page-size"


def _read_responses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_files(spark, options.responses, "api_responses")


def _build_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    return Catalog(spark, options.catalog, options.location, options.format)


def _build_crawl_config(options: argparse.Namespace) -> Crawl:
    return Crawl(options.playlist, options.page_size)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load landed JSON Lines files into the responses table."""
    ingest_landed_files(
        spark, options.landed, options.responses, options.quarantine
    ).groupBy("endpoint").count().show()


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the bronze, silver and gold layers."""
    responses = _read_responses(spark, options)
    catalog = _build_catalog(spark, options)
    settings = (
        options.market,
        options.as_of,
        options.clean,
        options.run_id,
        _build_crawl_config(options),
    )
    refresh.refresh_all(responses, catalog, *settings).show(truncate=False)


def _bronze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the bronze tables."""
    responses = _read_responses(spark, options)
    catalog = _build_catalog(spark, options)
    refresh.refresh_bronze(
        responses, catalog, options.market, _build_crawl_config(options)
    ).show(truncate=False)


def _increment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the bronze tables from a batch of newly landed responses."""
    rejected = increments.apply_incremental_load(
        _read_responses(spark, options), _build_catalog(spark, options), options.market
    )
    rejected.groupBy("endpoint", "reason").count().show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add responses to the live table and archive those that are no longer needed."""
    compaction.compact_responses(
        _read_responses(spark, options), _build_catalog(spark, options)
    ).groupBy("state").count().show()


def _silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the silver dimension tables from the stored bronze tables."""
    refresh.refresh_silver(_build_catalog(spark, options), options.clean).show(
        truncate=False
    )


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the gold views over the stored silver tables."""
    refresh.publish_gold(_build_catalog(spark, options), options.as_of).show(
        truncate=False
    )


def _audio(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the audio features table."""
    refresh.refresh_audio_features(
        _read_responses(spark, options), _build_catalog(spark, options)
    )


def _merge_audio(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge fetched audio features into a table with one row per track."""
    table = audio.audio_table(spark, options.folder)
    if options.start_from and table.next_version() == 0:
        audio.load_audio(table, spark.table(options.start_from))
    audio.merge_audio(table, _read_responses(spark, options)).groupBy(
        "reason"
    ).count().show()


def _read(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read a stored table or view by name."""
    _write_or_show(
        Catalog.at(spark, options.location, options.format).read(
            options.layer, options.object
        ),
        options,
    )


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the artist profile history."""
    history.refresh_history(
        _read_responses(spark, options), _build_catalog(spark, options)
    )


def _conform(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split the stored bronze tracks into a typed table and a quarantine table."""
    catalog = _build_catalog(spark, options)
    conform_tracks(catalog.read(BRONZE, TOP_TRACKS_TABLE), catalog).groupBy(
        "bad_columns"
    ).count().show(truncate=False)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export playlist artists as a dated CSV snapshot."""
    run_date = options.date or datetime.now(UTC).date()
    export.export_playlists(
        _read_responses(spark, options),
        options.exports,
        run_date,
        options.single_file,
        _build_crawl_config(options),
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge responses into the artists or top tracks table."""
    open_table, initial_load, merge = _MERGE_JOBS[options.table]
    table = open_table(spark, options.folder)
    if options.start_from and table.next_version() == 0:
        initial_load(table, spark.table(options.start_from))
    merge(table, _read_responses(spark, options)).groupBy("action").count().show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as responses land."""
    _STREAMING_JOBS[options.job](
        stream_responses(spark, options.responses), options.folder
    ).run(options.every)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new CSV exports to a single history table."""
    ingest.snapshot_archive(stream_exports(spark, options.exports), options.folder).run(
        options.every
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


_COMMANDS = {
    "ingest": (_ingest, "--landed --responses --quarantine"),
    "refresh": (
        _refresh,
        f"--responses {_TARGET_OPTIONS} {_CRAWL_OPTIONS} --market --as-of --clean --run-id",
    ),
    "bronze": (_bronze, f"--responses {_TARGET_OPTIONS} {_CRAWL_OPTIONS} --market"),
    "increment": (_increment, f"--responses {_TARGET_OPTIONS} --market"),
    "compact": (_compact, f"--responses {_TARGET_OPTIONS}"),
    "silver": (_silver, f"{_TARGET_OPTIONS} --clean"),
    "gold": (_gold, f"{_TARGET_OPTIONS} --as-of"),
    "audio": (_audio, f"--responses {_TARGET_OPTIONS}"),
    "merge-audio": (_merge_audio, "--responses --folder --start-from"),
    "read": (_read, "object --layer --location --format --output"),
    "history": (_history, f"--responses {_TARGET_OPTIONS}"),
    "conform": (_conform, _TARGET_OPTIONS),
    "export": (_export, f"--responses {_CRAWL_OPTIONS} --exports --date --single-file"),
    "merge": (_merge, "table --responses --folder --start-from"),
    "stream": (_stream, "job --responses --folder --every"),
    "archive": (_archive, "--exports --folder --every"),
    "query": (_query, "name --data --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracklake", description="Build and analyse the music-catalog lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tracklake").setLevel(logging.INFO)
    # Use an in-memory catalog to keep scratch databases out of the shared metastore.
    overrides = (
        {"spark.sql.catalogImplementation": "in-memory"}
        if options.command in ("query", "read")
        else {}
    )
    options.run(
        SparkSession.getActiveSession()
        or build_session(f"tracklake {options.command}", overrides),
        options,
    )
