"""Tests for the medallion layers on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.helpers import (
    multiset,
    make_response,
    frame,
    playlist_page_response,
    artist_response,
    responses,
    rows,
    search,
    top_tracks_response,
)
from tracklake.layers import bronze, playlists, silver
from tracklake.quality import extraction

AS_OF = date(2001, 6, 1)
ARTISTS = [
    ("a1", "Ana", "pop, rock", "80", "1234567", "u"),
    ("a2", "Bia", "pop", "71", "12345", "u"),
    ("a3", "Caio", "", None, "999", "u"),
]
TRACKS = [
    (artist, track, "Song", popularity, "Album", release_date, None, duration, "u")
    for artist, track, popularity, release_date, duration in [
        ("a1", "t1", "80", "2001-03-03", "185000"),
        ("a1", "t2", "85", "2001-07-01", "3725000"),
        ("a1", "t3", "10", "2001-03-02", "59999"),
        ("a2", "t1", "80", "2001-03-03", "185000"),
        ("a2", "t4", "None", "2001", "None"),
        ("a9", "t5", "40", "2001-06-01", "60000"),
    ]
]
SONG = {"Song": ["a1"]}


@pytest.fixture
def dimensions(spark, any_ansi_mode):
    return silver.dim_track(frame(spark, "raw_tracks", TRACKS)), silver.dim_artist(
        frame(spark, "raw_artists", ARTISTS)
    )


def test_playlist_pagination_stops_at_first_gap(spark):
    responses_df = responses(
        spark,
        *(
            playlist_page_response("whole", offset, 201, SONG)
            for offset in (0, 100, 200, 300, 50, -100, None)
        ),
        playlist_page_response("failed", 0, 300, SONG),
        playlist_page_response("failed", 100, 300, SONG, status=500),
        playlist_page_response("failed", 200, 300, SONG),
        playlist_page_response("emptied", 0, 300, SONG),
        playlist_page_response("emptied", 100, 300, SONG),
        playlist_page_response("emptied", 100, 300, {}, minute=1),
        playlist_page_response("headless", 100, 300, SONG),
        playlist_page_response("no total", 0, None, SONG),
        playlist_page_response("no total", 100, 300, SONG),
        playlist_page_response("blank", 0, 0, {}),
        playlist_page_response("vast", 0, 2**31 - 1, SONG),
        playlist_page_response("vast", 2_147_483_600, 1, SONG),
        playlist_page_response("unplaced", None, 1, SONG),
    )
    assert rows(extraction.playlist_completeness(responses_df)) == multiset(
        ("whole", 201, 3, 3, "complete", None),
        ("failed", 300, 1, 1, "failed_page", 100),
        ("emptied", 300, 1, 1, "empty_page", 100),
        ("headless", None, 0, 0, "missing_page", 0),
        ("no total", None, 1, 1, "complete", None),
        ("blank", 0, 0, 0, "empty_page", 0),
        ("vast", 2**31 - 1, 1, 1, "missing_page", 100),
        ("unplaced", None, 0, 0, "missing_page", 0),
    )


@pytest.mark.parametrize("page_size", [1, 4, 100])
def test_page_size_does_not_change_the_first_track(spark, page_size):
    songs = [(f"Song {n}", [f"a{n // 3}", f"a{n % 4}"]) for n in range(10)]
    responses_df = responses(
        spark,
        *(
            playlist_page_response("p", n, 10, dict(songs[n : n + page_size]))
            for n in range(0, 10, page_size)
        ),
    )
    members_df = playlists.credited_artists(
        playlists.usable_pages(playlists.current_pages(responses_df), page_size)
    )
    assert rows(members_df, "artist_id", "track_name", "credits") == multiset(
        ("a0", "Song 0", 6),
        ("a1", "Song 1", 6),
        ("a2", "Song 2", 5),
        ("a3", "Song 3", 3),
    )


def test_items_without_tracks_preserve_their_position(spark):
    items = [
        None,
        {"track": None},
        {"track": {"name": "S", "artists": [None, {"id": ""}, {"id": "a"}]}},
    ]
    pages_df = playlists.current_pages(
        responses(
            spark,
            make_response("playlist_tracks", "p", {"items": items}, page_offset=0),
        )
    )
    assert rows(playlists.playlist_items(pages_df)) == multiset(
        ("p", 0, 0, None, 0, None),
        ("p", 0, 1, None, 0, None),
        ("p", 0, 2, "S", 3, None),
    )
    assert rows(playlists.playlist_credits(pages_df), "artist_id") == multiset(("a",))


def test_resolves_artist_names_to_profiles_and_joins_top_tracks(spark):
    responses_df = responses(
        spark,
        playlist_page_response(
            "p", 0, 2, {"One": ["a1", "a2"], "Two": ["a2", "a3", "a4", "never fetched"]}
        ),
        artist_response("a1", "Ana", None, ["pop", None, "rock"]),
        artist_response("a2", "Bia", 70),
        artist_response("a3", "Caio", 70),
        artist_response("a4", "Ana", 90),
        search("Ana", "a1"),
        search("Bia", "a1", "a2"),
        search("Caio", None, "a3"),
        top_tracks_response("a1", {"t1": None}),
        top_tracks_response("a1", {"t2": 5}, market="US"),
    )
    members_df = bronze.playlist_members(responses_df)
    profiles_df = bronze.current_profiles(responses_df)
    playlist_artists_df = bronze.playlist_artists(members_df, profiles_df)
    assert rows(playlist_artists_df) == multiset(
        ("p", "pop,rock", "a1", "Ana", None, "One"),
        ("p", "pop", "a2", "Bia", "70", "One"),
        ("p", "pop", "a3", "Caio", "70", "Two"),
        ("p", "pop", "a4", "Ana", "90", "Two"),
    )
    ranked_df = bronze.rank_by_popularity(members_df, profiles_df)
    assert rows(ranked_df, "artist_rank", "artist_id") == multiset(
        (1, "a4"), (2, "a2"), (3, "a3"), (4, "a1")
    )
    details_df = bronze.artist_details(
        playlist_artists_df, bronze.search_artist_ids(responses_df), profiles_df
    )
    assert rows(details_df) == {("a1", "Ana", "pop, rock", None, "10", None): 2}
    tracks_df = bronze.top_tracks(details_df, bronze.track_lists(responses_df, "BR"))
    assert rows(tracks_df) == {
        ("a1", "t1", None, "None", "Album", "2025-06-01", None, "None", None): 2
    }


def test_audio_entries_require_at_least_one_non_null_field(spark):
    entries = [
        None,
        {},
        {"type": "x"},
        {"id": "t1", "tempo": 120},
        {"id": "t1"},
        {"key": 3},
    ]
    responses_df = responses(
        spark, make_response("audio_features", "t1,t2", {"audio_features": entries})
    )
    assert rows(
        bronze.audio_features(responses_df), "track_id", "tempo", "key"
    ) == multiset(("t1", 120.0, None), ("t1", None, None), (None, None, 3))


def test_string_defaults_replace_nulls_but_not_empty_strings(spark):
    tracks_df = frame(spark, "raw_tracks", [(None,) * 9, ("",) * 9])
    assert rows(silver.dim_track(tracks_df)) == multiset(
        (
            "unknown_id",
            "unknown_id",
            "unknown_track",
            0,
            "unknown_album",
            date(1900, 1, 1),
            "0:00",
            "unknown_url",
        ),
        ("", "", "", 0, "", date(1900, 1, 1), "0:00", ""),
    )
    artists_df = frame(spark, "raw_artists", [(None,) * 6])
    assert rows(silver.dim_artist(artists_df)) == multiset(
        ("unknown_id", "unknown_name", "unknown_genre", 0, "0", "unknown_url")
    )


def test_cleaning_deduplicates_before_trimming(spark):
    padded_row = (" a1", " Ana ", *ARTISTS[0][2:])
    cleaned_df = silver.clean_artists(
        frame(spark, "raw_artists", [*ARTISTS, *ARTISTS, padded_row])
    )
    assert rows(cleaned_df) == multiset(ARTISTS[0], ARTISTS[0], ARTISTS[1])
    assert rows(
        silver.clean_tracks(frame(spark, "raw_tracks", TRACKS)), "preview_url"
    ) == {("unknown_preview_url",): 6}
