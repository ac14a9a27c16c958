"""Tests for analytics and data quality checks on small inputs with hand-computed expected results."""

import statistics
from datetime import date

import pytest

from tests.helpers import at, multiset, frame, artist_response, responses, rows, search
from tracklake.analytics import followers, genres, snapshots
from tracklake.graph import groups
from tracklake.quality import extraction

MINUTES_PER_DAY = 24 * 60


def june(day):
    return date(2025, 6, day)


def top_tracks(spark, *records):
    columns = ("artist_id", "track_id", "popularity", "track_name", "release_date")
    return frame(
        spark,
        "raw_tracks",
        [dict(zip(columns, record, strict=False)) for record in records],
    )


def make_raw_artists(spark, **genres_by_artist):
    return frame(
        spark,
        "raw_artists",
        [{"id": artist, "genres": text} for artist, text in genres_by_artist.items()],
    )


@pytest.fixture
def exports(spark):
    """Return snapshots where artist a is absent only on June 5, which has no valid rows. June 2 and 3 have no snapshot."""
    records = [
        (1, "a", "pop", 5),
        (4, " a", "pop", 9),
        (4, "b", None, None),
        (5, None, "pop", 1),
        (8, "a", "rock", 2),
    ]
    return frame(
        spark,
        "playlist_snapshots",
        [
            ("p", june(day), genre, artist, None, score)
            for day, artist, genre, score in records
        ],
    )


def test_membership_intervals_span_missing_days_but_end_at_empty_snapshots(exports):
    assert rows(snapshots.find_membership_intervals(exports)) == multiset(
        ("p", "a", june(1), june(4), 2, 9, False),
        ("p", "b", june(4), june(4), 1, None, False),
        ("p", "a", june(8), june(8), 1, 2, True),
    )
    assert rows(snapshots.find_membership_changes(exports)) == multiset(
        ("p", june(4), "b", june(1), "entered"),
        ("p", june(5), "a", june(4), "left"),
        ("p", june(5), "b", june(4), "left"),
        ("p", june(8), "a", june(5), "entered"),
    )


def test_weekly_shares_include_days_when_genre_is_absent(exports):
    assert rows(snapshots.compute_genre_shares(exports)) == multiset(
        (june(1), "pop", 1, 1.0, 1.0),
        (june(4), "pop", 1, 0.5, 2 / 3),
        (june(8), "rock", 1, 1.0, 1 / 3),
    )


def test_follower_growth_and_as_of_join(spark, exports):
    counts = [
        (MINUTES_PER_DAY, 0),
        (2 * MINUTES_PER_DAY, 99),
        (2 * MINUTES_PER_DAY + 1, 100),
        (4 * MINUTES_PER_DAY - 1, None),
        (6 * MINUTES_PER_DAY, 60),
    ]
    responses_df = responses(
        spark,
        *(
            artist_response("a", "Ana", followers=count, minute=minute)
            for minute, count in counts
        ),
    )
    assert rows(followers.compute_follower_growth(responses_df)) == multiset(
        ("a", june(3), june(2), 100, 100, None), ("a", june(7), june(3), 60, -40, -0.1)
    )
    assert rows(
        followers.join_followers_as_of(exports, responses_df).drop("playlist_id")
    ) == multiset(
        (june(1), "a", None, None),
        (june(4), "a", at(4 * MINUTES_PER_DAY - 1), None),
        (june(4), "b", None, None),
        (june(8), "a", at(6 * MINUTES_PER_DAY), 60),
    )


def test_rollup_subtotals_count_multi_genre_track_once(spark):
    tracks_df = top_tracks(
        spark,
        ("a", "t", "40", "", "2020"),
        ("b", "t", "60", "", "2019"),
        ("c", "u", "1", "", "2019"),
    )
    assert rows(
        genres.rollup_by_release_year(
            tracks_df, make_raw_artists(spark, a="pop", b="pop, rock", c="")
        )
    ) == multiset(
        *(("genre_year", genre, 2019, 1, 60.0) for genre in ("pop", "rock")),
        *(("genre", genre, None, 1, 60.0) for genre in ("pop", "rock")),
        ("year", None, 2019, 1, 60.0),
        ("total", None, None, 1, 60.0),
    )


def test_artist_with_many_genres_is_ranked_in_each(spark, as_if_large):
    genre_names = [f"genre {i}" for i in range(700)]
    tracks_df = top_tracks(
        spark,
        *(("various", f"t{score}", str(score)) for score in range(30)),
        ("solo", "own", "28"),
    )
    ranked_df = genres.top_tracks(
        tracks_df,
        make_raw_artists(spark, various=",".join(genre_names), solo=genre_names[0]),
        size=2,
    )
    assert rows(ranked_df, "genre", "track_id") == multiset(
        *((name, "t29") for name in genre_names),
        (genre_names[0], "own"),
        *((name, "t28") for name in genre_names[1:]),
    )


def test_lift_excludes_artists_without_genres(spark):
    artists_df = make_raw_artists(
        spark, a="rock, pop", b="pop,rock,pop", c="pop", d="jazz", e=None
    )
    assert rows(genres.compute_cooccurrence(artists_df)) == multiset(
        ("pop", "rock", 2, 3, 2, 4 / 3)
    )


def test_groups_artists_transitively_by_name_and_search_hit(spark):
    names = {"a": "Éra", "b": " éra", "c": "Caio", "d": "Duda", "e": "", "f": ""}
    searches = [
        search("Caio", "b"),
        search("Duda", "not an artist"),
        search("Éra", "a"),
        search(""),
    ]
    responses_df = responses(
        spark,
        *(artist_response(artist, name) for artist, name in names.items()),
        *searches,
    )
    assert rows(groups.group_confusable_artists(responses_df)) == multiset(
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3)
    )
    assert rows(
        extraction.name_resolution(responses_df), "artist_id", "outcome", "namesakes"
    ) == multiset(
        ("a", "same", 0),
        ("b", "not_searched", 0),
        ("c", "other", 0),
        ("d", "other", 0),
        ("e", "no_hit", 1),
        ("f", "no_hit", 1),
    )
