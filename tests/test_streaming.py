"""Tests that streaming jobs match the batch result regardless of batching, arrival order and restarts."""

import os
import random
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    assert_tables_equal,
    at,
    multiset,
    run_duckdb,
    frame,
    playlist_page_response,
    artist_response,
    rows,
    search,
    top_tracks_response,
)
from tracklake.layers.duckdb_sql import LAYER_CTES
from tracklake.sources.csv_exports import stream_exports, write_export
from tracklake.sources.tables import SCHEMAS, stream_responses, table_path
from tracklake.streaming import artists, duckdb_sql, health, ingest, playlists
from tracklake.streaming.jobs import deduplicate_within_batches

MINUTES_PER_DAY = 24 * 60

JOBS = {
    ingest.top_tracks_log: duckdb_sql.STREAM_TOP_TRACKS_INGEST_SQL,
    artists.latest_profiles: duckdb_sql.STREAM_ARTIST_UPSERT_SQL,
    artists.genre_popularity: duckdb_sql.STREAM_GENRE_POPULARITY_SQL,
    artists.search_profile_matches: duckdb_sql.STREAM_SEARCH_PROFILE_MATCH_SQL,
    playlists.playlist_assembly: duckdb_sql.STREAM_PLAYLIST_ASSEMBLY_SQL,
    health.endpoint_health: duckdb_sql.STREAM_ENDPOINT_HEALTH_SQL,
    health.throttle_episodes: duckdb_sql.STREAM_THROTTLE_EPISODES_SQL,
}


class StreamHarness:
    """Writes one input file at a time and restarts the job after each one."""

    def __init__(self, spark, folder, job):
        self.landed = folder / "landed"
        self.output = folder / "output"
        self.landed.mkdir()
        self.spark, self.job = spark, job

    def run(self):
        responses = stream_responses(self.spark, str(self.landed))
        return self.job(responses, str(self.output)).run()

    def land_table(self, table):
        pq.write_table(
            table, self.landed / f"{len(list(self.landed.iterdir()))}.parquet"
        )
        return self.run()

    def land(self, *responses):
        return self.land_table(arrow_table(SCHEMAS["api_responses"], list(responses)))

    def replay_last_batch(self):
        """Simulate a crash between writing a batch and committing it to the checkpoint, then restart the job."""
        commits_dir = self.output / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink()
        return self.run()

    def land_shuffled(self, data_dir):
        """Land all responses in three overlapping files, in random order, with one replay."""
        table = pq.read_table(table_path(data_dir, "api_responses"))
        indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
        self.land_table(table.take(indices[::3]))
        self.land_table(table.take(indices[1::3] + indices[:300]))
        self.replay_last_batch()
        return self.land_table(table.take(indices[2::3] + indices[:300]))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_without_state_store(
    spark, medium_dir, tmp_path, job
):
    result = StreamHarness(spark, tmp_path, job).land_shuffled(medium_dir)
    assert_tables_equal(result.toArrow(), run_duckdb(medium_dir, JOBS[job]))
    assert not (tmp_path / "output" / "checkpoint" / "state").exists()


def test_each_artist_is_queued_once_with_source_page(spark, awkward_dir, tmp_path):
    queue = rows(
        StreamHarness(spark, tmp_path, ingest.new_artist_queue).land_shuffled(
            awkward_dir
        )
    )
    credits_sql = f"""{LAYER_CTES}
        SELECT unnest(item.track.artists).id, request_key, response_id
        FROM (SELECT *, unnest(doc.items) AS item FROM ok_pages)"""
    credits = {
        tuple(row.values()) for row in run_duckdb(awkward_dir, credits_sql).to_pylist()
    }
    assert set(queue) <= credits
    assert sorted(row[0] for row in queue.elements()) == sorted(
        {credit[0] for credit in credits} - {None, ""}
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    keys = spark.range(90_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    deduplicated = rows(deduplicate_within_batches(keys, "key"))
    assert deduplicated.keys() == rows(keys).keys()
    assert deduplicated[(0,)] < 20


def test_failed_top_tracks_are_quarantined_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ingest.top_tracks_log)
    failed = top_tracks_response("a", {"t": 1}, status=500)
    successful = top_tracks_response("a", {"t": 2})
    harness.land(failed, successful, artist_response("a", "A", status=500))
    assert rows(harness.land(failed, successful), "popularity") == multiset(("2",))
    quarantine = ingest.quarantined_top_tracks(spark, str(harness.output))
    assert rows(quarantine, "status", "body", "reason") == multiset(
        (500, failed["body"], "http_error")
    )


def test_playlist_assembly_handles_out_of_order_and_replaced_pages(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, playlists.playlist_assembly)
    assert (
        rows(harness.land(playlist_page_response("p", 100, 200, {"Late": ["a", "b"]})))
        == multiset()
    )
    assert rows(
        harness.land(playlist_page_response("p", 0, 200, {"First": ["a"]}))
    ) == multiset(("p", "a", 2, "First"), ("p", "b", 1, "Late"))
    assert rows(
        harness.land(playlist_page_response("p", 0, 1, {"New": ["c"]}, minute=1))
    ) == multiset(("p", "c", 1, "New"))


def test_profile_update_removes_artist_from_previous_genres(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, artists.genre_popularity)
    harness.land(
        artist_response("a", "A", 10, ["pop", "rock"], 5, minute=1),
        artist_response("b", "B", None, [" pop", "pop", ""], None),
    )
    latest = harness.land(artist_response("a", "A", 21, ["pop"], 7, minute=2))
    assert (
        rows(latest)
        == rows(harness.land(artist_response("a", "A", 99, ["jazz"], 1, minute=0)))
        == multiset(("pop", 2, 11, 7))
    )


def test_late_response_merges_two_throttle_episodes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, health.throttle_episodes)
    assert (
        harness.land(
            *(search("x", status=429, minute=minute) for minute in (0, 10, 15.001))
        ).count()
        == 3
    )
    assert rows(harness.land(search("x", status=429, minute=5))) == multiset(
        ("search", at(0), at(10), 3), ("search", at(15.001), at(15.001), 1)
    )


def test_search_matches_profiles_up_to_ten_minutes_later(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, artists.search_profile_matches)
    harness.land(
        *(
            artist_response("a", str(minute), minute=minute)
            for minute in (6.999, 7, 17, 17.001)
        )
    )
    assert rows(harness.land(search("A", "a", minute=7)), "profile_name") == multiset(
        ("7",), ("17",)
    )


def test_search_matches_profile_across_day_boundary(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, artists.search_profile_matches)
    harness.land(
        search("A", "a", minute=MINUTES_PER_DAY - 1),
        artist_response("b", "B", minute=3 * MINUTES_PER_DAY + 1),
    )
    matches = harness.land(
        artist_response("a", "A", minute=MINUTES_PER_DAY + 1),
        search("B", "b", minute=3 * MINUTES_PER_DAY - 1),
    )
    assert rows(matches, "searched_name", "profile_name") == multiset(
        ("A", "A"), ("B", "B")
    )


def test_row_arriving_a_month_late_is_counted_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, health.endpoint_health)
    on_time = search("x", "a")
    late = search("x", "a", minute=1)
    harness.land(on_time, search("x", "a", minute=31 * MINUTES_PER_DAY))
    assert rows(harness.land(on_time, late, late), "hour_start", "calls") == multiset(
        (at(0), 2), (at(31 * MINUTES_PER_DAY), 1)
    )


def test_archive_overwrites_reexported_date(spark, tmp_path):
    exports_dir = str(tmp_path / "exports")
    day = date(2025, 6, 30)
    for name in ("First", "Second"):
        exported = [("p", day, "pop", "a", name, 5)] * 2
        write_export(frame(spark, "playlist_snapshots", exported), exports_dir, day)
        archive = ingest.snapshot_archive(
            stream_exports(spark, exports_dir), str(tmp_path / "archive")
        ).run()
        assert rows(archive) == multiset(*exported)


def test_archive_loads_each_export_once_regardless_of_file_age(spark, tmp_path):
    exports_dir = str(tmp_path / "exports")
    expected = []
    for day, name in [(date(2025, 6, 30), 'a,"b"\r\n'), (date(2025, 6, 1), "")]:
        exported = [("p", day, None, " id ", name, 5)] * 2
        expected += exported
        write_export(frame(spark, "playlist_snapshots", exported), exports_dir, day)
        for file in Path(exports_dir).glob(f"*{day}/*.csv"):
            os.utime(file, (0, time.mktime(day.timetuple())))
        archive = ingest.snapshot_archive(
            stream_exports(spark, exports_dir), str(tmp_path / "archive")
        ).run()
        assert rows(archive) == multiset(*expected)


def run_with_arriving_files(job, write_files):
    """Start a job on an empty source, write files while it runs, and return its output once they are processed."""
    query = job.writer.start()
    try:
        query.processAllAvailable()
        write_files()
        query.processAllAvailable()
    finally:
        query.stop()
    return job.read()


def test_archive_can_start_before_first_export(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    exports_dir = str(tmp_path / "exports")
    row = ("p", date(2025, 6, 1), "pop", "a", "Ana", 5)
    job = ingest.snapshot_archive(
        stream_exports(spark, exports_dir), str(tmp_path / "archive")
    )
    archive = run_with_arriving_files(
        job,
        lambda: write_export(
            frame(spark, "playlist_snapshots", [row]), exports_dir, row[1]
        ),
    )
    assert rows(archive) == multiset(row)


def test_stream_can_start_on_empty_partitioned_table(spark, tmp_path):
    (tmp_path / "responses").mkdir()
    table_dir = str(tmp_path / "responses")
    responses = frame(spark, "api_responses", [artist_response("a", "Ana")])
    job = artists.latest_profiles(
        stream_responses(spark, table_dir), str(tmp_path / "profiles")
    )
    assert rows(
        run_with_arriving_files(
            job, lambda: responses.write.parquet(table_dir, "append", "endpoint")
        ),
        "name",
    ) == multiset(("Ana",))
