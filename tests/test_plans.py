"""Test reruns, failure recovery, merges and quarantining in the write jobs."""

from datetime import date

import pytest

from tests.helpers import (
    at,
    multiset,
    make_response,
    with_read_counter,
    executed_operators,
    frame,
    playlist_page_response,
    artist_response,
    responses,
    rows,
    search,
    top_tracks_response,
)
from tracklake.layers import bronze
from tracklake.layers.playlists import Crawl
from tracklake.plans import (
    audio,
    compaction,
    export,
    history,
    increments,
    refresh,
    worklists,
)
from tracklake.sources.catalog import Catalog
from tracklake.sources.csv_exports import read_exports

AS_OF = date(2025, 6, 30)


@pytest.fixture
def landed(spark):
    return responses(
        spark,
        playlist_page_response("p", 0, 150, {"One": ["a1", "a2"], "Two": ["a3", "a4"]}),
        playlist_page_response("p", 100, 150, {}, status=429),
        artist_response("a1", "Ana"),
        artist_response("a2", "Bia", minute=24 * 60),
        artist_response("a3", "Caio", status=404),
        artist_response("a3", "Caio", status=500),
        artist_response("a4", "Duda", minute=24 * 60 - 1e-6),
        search("Ana", "a1"),
        search("Duda", "a4"),
        top_tracks_response("a1", {"t1": 80, "t2": 85}),
        top_tracks_response("a4", {"t3": 10}, market="US"),
    )


def test_bronze_refresh_reads_responses_once(catalog, landed):
    counted_df, read_counter = with_read_counter(landed)
    report_df = refresh.refresh_bronze(counted_df, catalog)
    assert rows(report_df, "table_name", "row_count") == multiset(
        *zip(bronze.TABLES, (3, 2, 2))
    )
    assert read_counter.value == landed.count()


def test_bronze_refresh_matches_full_refresh_on_null_duplicate_and_malformed_responses(
    spark, catalog, landed
):
    # The truncated body is synthetic test data.
    edge_cases_df = responses(
        spark,
        make_response("artist", "a1", '{"id": "a1"', minute=1),
        make_response("audio_features", "t1", None),
        make_response(None, "a1", {}, status=None),
        playlist_page_response("q", 0, None, {None: ["a5", None, ""]}),
        playlist_page_response("q", None, 1, {"Nowhere": ["a1"]}),
        artist_response("a5", None),
        artist_response(None, "Ana"),
        search("Bia", "a1"),
        search("Duda", minute=1),
        top_tracks_response("a1", {"t4": 1}, market=None, minute=1),
    )
    responses_df = landed.union(edge_cases_df).union(edge_cases_df)
    expected_catalog = Catalog.scratch(spark)
    refresh.write_tables(
        expected_catalog, refresh.bronze_writes(responses_df, expected_catalog)
    )
    report_df = refresh.refresh_bronze(responses_df, catalog)
    assert rows(report_df, "row_count", "distinct_rows") == multiset(
        (4, 4), (2, 1), (4, 2)
    )
    for table_ref in [
        ("quarantine", refresh.REJECTED_TABLE),
        *(("bronze", table) for table in bronze.TABLES),
    ]:
        assert (
            catalog.read(*table_ref).dtypes == expected_catalog.read(*table_ref).dtypes
        )
        assert rows(catalog.read(*table_ref)) == rows(expected_catalog.read(*table_ref))


def test_crawl_config_sets_playlist_filter_and_page_size(
    spark, catalog, landed, tmp_path
):
    small_pages_df = responses(
        spark,
        *(
            playlist_page_response("q", offset, 3, {"Song": [f"a{offset + 2}"]})
            for offset in range(3)
        ),
    )
    responses_df = landed.union(small_pages_df)
    crawl_config = Crawl(["q"], page_size=1)
    refresh.refresh_bronze(responses_df, catalog, crawl=crawl_config)
    assert rows(catalog.read("bronze", "df_lista"), "playlist_id", "id") == multiset(
        ("q", "a2"), ("q", "a4")
    )
    assert rows(catalog.read("bronze", "df_artist_details"), "id") == multiset(("a4",))
    export.export_playlists(responses_df, str(tmp_path), AS_OF, crawl=crawl_config)
    assert rows(read_exports(spark, str(tmp_path)), "id") == multiset(("a2",), ("a4",))


def test_each_incremental_load_matches_full_refresh(spark, catalog):
    artist_records = [
        artist_response("a", "Ana"),
        artist_response("b", "Bia"),
        search("Ana", "a"),
        search("Bia", "b"),
        search("Bea", "c"),
    ]
    top_tracks_records = [
        top_tracks_response(artist_id, {f"{artist_id}-song": 1}) for artist_id in "abc"
    ]
    backfill_batch = [
        playlist_page_response("p", 0, 200, {"One": ["a", "c"]}),
        artist_response("a", "Failed", status=500),
    ]
    stale_record = artist_response("a", "Older", minute=-1)
    batches = [
        [
            playlist_page_response("p", 100, 200, {"Late": ["b"]}),
            playlist_page_response("q", 0, 1, {"Other": ["a"]}),
            *artist_records,
            *top_tracks_records,
        ],
        backfill_batch,
        [
            artist_response("b", "Bea", minute=1),
            artist_response("c", "Caio"),
            search("Ana", "c", minute=1),
            stale_record,
        ],
        [
            playlist_page_response("p", 0, 1, {"Short": ["c"]}, minute=2),
            top_tracks_response("c", {"new": 2}, minute=2),
            *backfill_batch,
        ],
    ]
    ingested_records = []
    for batch in batches:
        rejected_df = increments.apply_incremental_load(
            responses(spark, *batch), catalog
        )
        assert rejected_df.count() == sum(
            response["status"] != 200 for response in batch
        )
        ingested_records += batch
        expected_catalog = Catalog.scratch(spark)
        refresh.refresh_bronze(responses(spark, *ingested_records), expected_catalog)
        assert all(
            rows(catalog.read("bronze", table))
            == rows(expected_catalog.read("bronze", table))
            for table in bronze.TABLES
        )
    assert rows(
        catalog.read("bronze", "df_top_tracks"), "artist_id", "track_id"
    ) == multiset(("c", "new"))


def make_artist_responses(artist_id, name, minute=0):
    playlist_page = playlist_page_response(
        f"list of {artist_id}", 0, 1, {"Song": [artist_id]}, minute=minute
    )
    artist_records = [
        artist_response(artist_id, name, minute=minute),
        search(name, artist_id, minute=minute),
    ]
    return [
        playlist_page,
        *artist_records,
        top_tracks_response(artist_id, {f"{artist_id}{minute}": 1}, minute=minute),
    ]


def test_incremental_load_avoids_shuffling_stored_lists_and_rewriting_on_replay(
    spark, catalog, as_if_large
):
    first_df, second_df = (
        responses(spark, *make_artist_responses("a", "Ana", minute))
        for minute in (0, 1)
    )
    for batch_df in (first_df, second_df, first_df):
        increments.apply_incremental_load(batch_df, catalog)
    assert rows(catalog.read("bronze", "df_top_tracks"), "track_id") == multiset(
        ("a1",)
    )
    assert [
        len(catalog.superseded_folders("bronze", table)) for table in bronze.TABLES
    ] == [1, 1, 1]
    lists_df = increments._VersionedState(catalog, "BR").lists.read()
    assert "Exchange" not in [
        operator.nodeName() for operator in executed_operators(lists_df)
    ]


def test_incremental_load_reads_batch_once_for_tables_and_rejected_rows(spark, catalog):
    records = [
        *make_artist_responses("a", "Ana"),
        artist_response("b", "Bia", status=500),
    ]
    batch_df, read_counter = with_read_counter(responses(spark, *records))
    assert rows(
        increments.apply_incremental_load(batch_df, catalog), "request_key", "reason"
    ) == multiset(("b", "http_error"))
    assert rows(catalog.read("bronze", "df_top_tracks"), "track_id") == multiset(
        ("a0",)
    )
    assert read_counter.value == len(records)


def test_empty_batch_is_noop_and_empty_search_supersedes_previous_hit(spark, catalog):
    increments.apply_incremental_load(
        responses(spark, *make_artist_responses("a", "Ana")), catalog
    )
    assert (
        rows(increments.apply_incremental_load(responses(spark), catalog)) == multiset()
    )
    assert rows(catalog.read("bronze", "df_artist_details"), "id") == multiset(("a",))
    empty_search = search("Ana", minute=1)
    assert rows(
        increments.apply_incremental_load(
            responses(spark, empty_search, empty_search), catalog
        ),
        "reason",
    ) == multiset(("no_search_hit",))
    assert rows(catalog.read("bronze", "df_artist_details")) == multiset()


def test_replaying_batch_completes_interrupted_run(spark, catalog):
    batch_df = responses(spark, *make_artist_responses("a", "Ana"))
    increments._VersionedState(catalog, "BR").advance(batch_df)
    increments.apply_incremental_load(batch_df, catalog)
    assert rows(catalog.read("bronze", "df_top_tracks"), "track_id") == multiset(
        ("a0",)
    )


def test_incremental_load_migrates_legacy_unclustered_state(spark, catalog):
    previous_state = increments._VersionedState(Catalog.scratch(spark), "BR")
    previous_state.advance(responses(spark, *make_artist_responses("a", "Ana")))
    for name in ("pages", "profiles", "searches", "lists", "found"):
        legacy_table = increments._legacy_keyed_table(
            getattr(increments._VersionedState(catalog, "BR"), name)
        )
        legacy_table.commit(0, getattr(previous_state, name).read())
    increments.apply_incremental_load(
        responses(spark, *make_artist_responses("b", "Bia")), catalog
    )
    assert rows(catalog.read("bronze", "df_top_tracks"), "track_id") == multiset(
        ("a0",), ("b0",)
    )


def test_compaction_keeps_live_responses_and_is_idempotent(spark, catalog, landed):
    stale_records = [
        artist_response("a1", "Old", minute=-1),
        artist_response("a1", "Failed", status=500),
    ]
    compaction.compact_responses(
        landed.union(responses(spark, *stale_records, *stale_records)), catalog
    )
    for _ in range(2):
        live_df = catalog.read("bronze", compaction.LIVE_TABLE)
        assert rows(live_df) == rows(landed)
        assert rows(compaction.response_archive(catalog).read()) == rows(
            responses(spark, *stale_records)
        )
        compaction.compact_responses(live_df, catalog)


def test_merge_audio_upserts_latest_fetched_features(spark, tmp_path):
    def make_audio_response(request_key, minute, *tempos):
        features = [{"id": " t1", "tempo": tempo} for tempo in tempos]
        return make_response(
            "audio_features", request_key, {"audio_features": [*features, None]}, minute
        )

    table = audio.audio_table(spark, str(tmp_path))
    stored_records = [
        {"track_id": "t1", "tempo": 1.0},
        {"track_id": "t2", "tempo": 2.0},
        {"track_id": "t2 ", "tempo": 3.0},
    ]
    audio.load_audio(table, frame(spark, "track_audio", stored_records))
    fetched_df = responses(
        spark,
        make_audio_response("t1, t3", 5, 90, 80),
        make_response("audio_features", "t3,t4", None, status=403),
    )
    assert [
        audio.merge_audio(table, batch_df).count()
        for batch_df in (fetched_df, fetched_df)
    ] == [1, 1]
    audio.merge_audio(table, responses(spark, make_audio_response("t1", 0, 70)))
    tracks_df = frame(spark, "track_id string", [(f"t{i}",) for i in range(1, 6)])
    assert rows(
        audio.track_audio_coverage(tracks_df, table.read(), fetched_df),
        "audio_status",
        "tempo",
    ) == multiset(
        ("fetched", 80.0),
        ("stored", 3.0),
        ("unavailable", None),
        ("failed", None),
        ("not_requested", None),
    )


def test_export_excludes_responses_fetched_after_snapshot_date(spark, landed, tmp_path):
    export.export_playlists(landed, str(tmp_path), date(2025, 6, 1))
    assert rows(read_exports(spark, str(tmp_path)), "id", "popularity") == multiset(
        ("a1", 50), ("a4", 50)
    )


def test_worklist_reports_unanswered_requests_at_each_crawl_stage(landed):
    assert rows(worklists.unanswered_requests(landed)) == multiset(
        ("playlist_tracks", "p", 100, None, 1),
        ("artist", "a3", None, None, 2),
        ("search", "Bia", None, None, 0),
        ("top_tracks", "a4", None, "BR", 0),
    )


def test_reverting_to_previous_value_creates_new_version(spark, as_if_large):
    scores = [(0, None), (1, None), (2, 99), (2, 60), (3, 60), (4, None)]
    responses_df = responses(
        spark,
        *(
            artist_response("a", None, score, [], followers=m, minute=m)
            for m, score in scores
        ),
    )
    assert rows(
        history.artist_versions(responses_df),
        "version",
        "popularity",
        "valid_from",
        "valid_to",
    ) == multiset(
        (1, None, at(0), at(2)), (2, 60, at(2), at(4)), (3, None, at(4), None)
    )
