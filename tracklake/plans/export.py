"""Daily CSV export of playlist artists."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracklake.layers import bronze
from tracklake.layers.playlists import Crawl
from tracklake.sources.csv_exports import write_export


def export_playlists(
    responses: DataFrame,
    path: str,
    run_date: date,
    single_file: bool = False,
    crawl: Crawl = Crawl(),
) -> None:
    """Export a snapshot of the artists in the crawled playlists as of the end of ``run_date`` (UTC).

    Later responses are excluded, so re-exporting a past date gives the same result.
    """
    snapshot = responses.where(
        col("fetched_at") <= datetime.combine(run_date, time.max, UTC)
    )
    artists = bronze.playlist_artists(
        bronze.playlist_members(snapshot, crawl), bronze.current_profiles(snapshot)
    )
    write_export(artists, path, run_date, single_file)
