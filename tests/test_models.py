"""Tests for models against held-out data and NumPy reference implementations."""

import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.helpers import (
    multiset,
    run_duckdb,
    executed_operators,
    frame,
    playlist_page_response,
    responses,
    rows,
)
from tracklake.analytics.duckdb_sql import ENTITY_CTES
from tracklake.analytics.entities import AUDIO_FEATURES
from tracklake.models import embeddings, exits, genres, queries, recommendations, sound
from tracklake.sources.tables import read_table

CUTOFF = date(2025, 6, 21)


def query_pandas(data_dir, sql):
    return run_duckdb(data_dir, ENTITY_CTES + sql).to_pandas()


def sets_by_key(data_dir, sql):
    grouped = defaultdict(set)
    for key, value in query_pandas(data_dir, sql).itertuples(index=False):
        grouped[key].add(value)
    return grouped


@pytest.fixture(scope="module")
def vectors(awkward_dir):
    long_pdf = query_pandas(awkward_dir, "FROM track_measures WHERE track_id <> ''")
    wide_pdf = long_pdf.pivot(index="track_id", columns="measure", values="value")[
        list(AUDIO_FEATURES)
    ].dropna()
    return (wide_pdf - wide_pdf.mean()) / wide_pdf.std(ddof=0)


def align_by_track(df, vectors):
    pdf = df.toPandas().set_index("track_id")
    assert sorted(pdf.index) == list(vectors.index)
    return pdf.loc[vectors.index]


def test_mood_clusters_are_compact_and_converged(spark, awkward_dir, vectors):
    result = align_by_track(queries.audio_mood_clusters(spark, awkward_dir), vectors)
    centroids = vectors.groupby(result.cluster).mean()
    assert list(centroids.index) == list(range(8))
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster) > 0.95
    assert (result.distance**2).sum() < 0.5 * (vectors.to_numpy() ** 2).sum()


def test_sound_map_matches_pca_projection(spark, awkward_dir, vectors):
    components = np.linalg.svd(vectors.to_numpy(), full_matrices=False).Vh[:2]
    components *= np.sign([[max(component, key=abs)] for component in components])
    result = align_by_track(queries.audio_sound_map(spark, awkward_dir), vectors)
    assert result.to_numpy() == pytest.approx(
        vectors.to_numpy() @ components.T, abs=1e-9
    )


def test_approximate_nearest_neighbours_have_high_recall(spark, awkward_dir, vectors):
    result = (
        queries.approx_audio_neighbours(spark, awkward_dir)
        .toPandas()
        .sort_values(["track_id", "neighbour_rank"])
    )
    assert list(result.neighbour_rank) == [1, 2, 3, 4, 5] * len(vectors)
    differences = (
        vectors.loc[result.track_id].to_numpy()
        - vectors.loc[result.neighbour_id].to_numpy()
    )
    assert result.distance.to_numpy() == pytest.approx(
        np.linalg.norm(differences, axis=1)
    )
    points = vectors.to_numpy()
    fifth_nearest_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points
    ]
    assert (
        np.mean(result.distance <= np.repeat(fifth_nearest_distances, 5) + 1e-9) > 0.95
    )


def test_tracks_with_identical_features_map_to_origin(spark):
    audio_df = frame(
        spark,
        "track_audio",
        [{"track_id": track, **dict.fromkeys(AUDIO_FEATURES, 0.1)} for track in "abc"],
    )
    assert rows(sound.sound_map(audio_df), "x", "y") == {(0.0, 0.0): 3}
    assert rows(sound.mood_clusters(audio_df), "cluster", "distance") == {(0, 0.0): 3}
    assert rows(sound.similar_tracks(audio_df), "distance") == {(0.0,): 6}


def test_genre_suggestions_outperform_majority_class_baseline(spark, medium_dir):
    genres_by_artist = sets_by_key(medium_dir, "FROM artist_genres")
    result = rows(queries.artist_genre_suggestion(spark, medium_dir))
    for artist, split, _ in result:
        assert split == (
            "untagged"
            if not genres_by_artist[artist]
            else "test" if artist[-1].isdigit() else "train"
        )
    train_counts = Counter(
        genre
        for artist, split, _ in result
        if split == "train"
        for genre in genres_by_artist[artist]
    )
    assert {genre for *_, genre in result} <= train_counts.keys()
    test_predictions = [
        (genres_by_artist[artist], genre)
        for artist, split, genre in result
        if split == "test"
    ]
    baseline = np.mean(
        [train_counts.most_common(1)[0][0] in labels for labels, _ in test_predictions]
    )
    assert (
        np.mean([genre in labels for labels, genre in test_predictions])
        > baseline + 0.3
    )


@pytest.mark.parametrize("genre", ["pop", None])
def test_genre_suggestions_from_one_or_no_training_artist(spark, genre):
    artists_df = frame(
        spark,
        "raw_artists",
        [{"id": "ax", "genres": genre}, {"id": "a1", "genres": "secret"}],
    )
    tracks_df = frame(
        spark,
        "raw_tracks",
        [{"artist_id": artist, "track_id": "t"} for artist in ("ax", "a1", "ay")],
    )
    result = genres.suggest_genres(
        artists_df, tracks_df, frame(spark, "track_audio", [{"track_id": "t"}])
    )
    assert rows(result, "suggested_genre") == {(genre,): 3}


def test_every_training_genre_can_be_predicted(spark):
    features = [
        {feature: float(i >> bit & 1) for bit, feature in enumerate(AUDIO_FEATURES)}
        for i in range(400)
    ]
    artists_df = frame(
        spark, "raw_artists", [{"id": f"{i}x", "genres": f"{i}x"} for i in range(400)]
    )
    tracks_df = frame(
        spark,
        "raw_tracks",
        [{"artist_id": f"{i}x", "track_id": str(i)} for i in range(400)],
    )
    audio_df = frame(
        spark, "track_audio", [{"track_id": str(i), **features[i]} for i in range(400)]
    )
    assert (
        genres.suggest_genres(artists_df, tracks_df, audio_df)
        .where("artist_id = suggested_genre")
        .count()
        == 400
    )


def test_genre_model_is_not_sorted_or_shuffled_with_artist_rows(spark):
    artists_df = frame(spark, "raw_artists", [{"id": "ax", "genres": "pop, rock"}])
    tracks_df = frame(
        spark,
        "raw_tracks",
        [{"artist_id": artist, "track_id": "t"} for artist in ("ax", "ay")],
    )
    operators = executed_operators(
        genres.suggest_genres(
            artists_df, tracks_df, frame(spark, "track_audio", [{"track_id": "t"}])
        )
    )
    schemas = [
        operator.schema().catalogString()
        for operator in operators
        if operator.nodeName() in ("Sort", "Exchange")
    ]
    assert schemas
    assert not [
        schema for schema in schemas if "artist_id" in schema and "variances" in schema
    ]


def test_exit_model_ranks_dropped_artists_higher_without_temporal_leakage(
    spark, medium_dir
):
    key_columns = ["playlist_id", "snapshot_date", "artist_id"]
    result = (
        queries.playlist_exit_model(spark, medium_dir)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    labels_pdf = query_pandas(
        medium_dir,
        f"""SELECT playlist_id, snapshot_date, artist_id, CASE WHEN next_date IS NOT NULL THEN NOT EXISTS (
                FROM places n
                WHERE (n.playlist_id, n.snapshot_date, n.artist_id) = (p.playlist_id, next_date, p.artist_id)
            ) END AS dropped
            FROM places p JOIN exports USING (playlist_id, snapshot_date) WHERE snapshot_date >= '{CUTOFF}'""",
    )
    assert (
        result.dropped.to_dict() == labels_pdf.set_index(key_columns).dropped.to_dict()
    )
    dropped_probs, retained_probs = (
        result.probability[result.dropped.isin([value])].to_numpy()
        for value in (True, False)
    )
    assert np.mean((np.sign(dropped_probs[:, None] - retained_probs) + 1) / 2) > 0.7

    truncated_df = read_table(spark, medium_dir, "playlist_snapshots").where(
        "snapshot_date <= '2025-06-23'"
    )
    truncated_result = (
        exits.predict_exits(truncated_df, CUTOFF).toPandas().set_index(key_columns)
    )
    assert truncated_result.probability.to_numpy() == pytest.approx(
        result.probability[truncated_result.index].to_numpy()
    )


@pytest.mark.parametrize(("first_day", "probability"), [(19, 0.0), (21, 0.5)])
def test_exit_probabilities_without_positive_examples(spark, first_day, probability):
    records = [
        ("p", date(2025, 6, day), None, "a", None, None) for day in range(first_day, 23)
    ]
    result = exits.predict_exits(frame(spark, "playlist_snapshots", records), CUTOFF)
    assert rows(result, "dropped", "probability") == multiset(
        (False, probability), (None, probability)
    )


def test_recommendations_outperform_popularity_baseline_on_held_out_artists(
    spark, awkward_dir
):
    train_artists = sets_by_key(
        awkward_dir, "SELECT playlist_id, artist_id FROM memberships"
    )
    held_out = {}
    for playlist, artists in train_artists.items():
        if len(artists) >= 5:
            held_out[playlist] = sorted(artists)[ord(playlist[-1]) % len(artists)]
            artists.remove(held_out[playlist])
    counts = Counter(artist for artists in train_artists.values() for artist in artists)
    by_popularity = sorted(counts, key=lambda artist: (-counts[artist], artist))
    recommended = defaultdict(dict)
    for playlist, rank, artist in rows(
        queries.playlist_artist_recommendations(spark, awkward_dir)
    ):
        recommended[playlist][artist] = rank
    for playlist, artists in train_artists.items():
        assert sorted(recommended[playlist].values()) == list(range(1, 11))
        assert recommended[playlist].keys() <= counts.keys() - artists
    baseline = sum(
        artist in [a for a in by_popularity if a not in train_artists[p]][:10]
        for p, artist in held_out.items()
    )
    assert (
        sum(artist in recommended[playlist] for playlist, artist in held_out.items())
        > 1.5 * baseline
    )


def test_recommendations_match_brute_force_neighbourhood_scores(spark, medium_dir):
    playlist_artists = sets_by_key(
        medium_dir, "SELECT playlist_id, artist_id FROM memberships"
    )
    memberships_df = frame(
        spark,
        "playlist_id string, artist_id string",
        [(p, a) for p in playlist_artists for a in playlist_artists[p]],
    )
    neighbourhoods = defaultdict(list)
    scores = defaultdict(Counter)
    for neighbourhood, playlist in rows(
        recommendations.build_neighbourhoods(memberships_df, 6),
        "neighbourhood",
        "playlist_id",
    ):
        neighbourhoods[neighbourhood].append(playlist)
    for playlists in neighbourhoods.values():
        counts = Counter(
            artist for playlist in playlists for artist in playlist_artists[playlist]
        )
        shares = {
            artist: n * recommendations.SCORE_UNIT // (len(playlists) + 1)
            for artist, n in counts.items()
        }
        for playlist in playlists:
            scores[playlist].update(shares)
    expected = multiset()
    for playlist, existing_artists in playlist_artists.items():
        ranked = sorted(
            (-score, artist)
            for artist, score in scores[playlist].items()
            if artist not in existing_artists
        )
        expected.update(
            (playlist, rank, artist) for rank, (_, artist) in enumerate(ranked[:10], 1)
        )
    assert rows(recommendations.recommend_artists(memberships_df)) == expected


def test_paginated_recommendations_do_not_broadcast_rankings(
    spark, stored_frames, monkeypatch
):
    rng = np.random.default_rng(3)
    memberships = {
        (f"p{playlist}", f"a{artist}")
        for playlist in range(40)
        for artist in rng.integers(0, 60, 6)
    }
    memberships_df = frame(
        spark, "playlist_id string, artist_id string", sorted(memberships)
    )
    expected = rows(recommendations.recommend_artists(memberships_df))
    monkeypatch.setattr(recommendations, "_PAGE", 2)
    assert rows(recommendations.recommend_artists(memberships_df)) == expected
    broadcasts = [
        line
        for _, plan in stored_frames
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    # The only allowed broadcasts hold one carry-over value per partition and one grid per skewed page.
    assert not [
        line
        for line in broadcasts
        if not re.search(r"(_part|address)#.*LeftOuter, BuildRight", line)
    ]


def test_recommendations_stop_when_candidates_are_exhausted(spark):
    memberships_df = frame(
        spark,
        "playlist_id string, artist_id string",
        [("", "a"), ("q", "b"), ("q", "c"), ("r", "c")],
    )
    result = recommendations.recommend_artists(
        recommendations.hold_out_one_artist(memberships_df).where("NOT hidden")
    )
    assert rows(result) == multiset(
        ("", 1, "c"), ("", 2, "b"), ("q", 1, "a"), ("r", 1, "b"), ("r", 2, "a")
    )


def test_embeddings_match_pairwise_average_without_materializing_pairs(
    spark, stored_frames
):
    rng = np.random.default_rng(5)
    long_playlist = [
        rng.integers(0, 30, rng.integers(0, 3)).tolist() for _ in range(600)
    ]
    playlists = {
        "long": long_playlist,
        "short": [[1], [1, 30], [2]],
        "alone": [[31], [31]],
        "duet": [[32, 33]],
    }
    pages = [
        playlist_page_response(
            name,
            offset,
            len(items),
            {
                f"t{n}": [f"{a:02d}" for a in ids]
                for n, ids in enumerate(items[offset : offset + 100])
            },
        )
        for name, items in playlists.items()
        for offset in range(0, len(items), 100)
    ]
    embedding_dfs = (
        embeddings.artist_embeddings(responses(spark, *pages), passes=passes)
        for passes in (0, 2)
    )
    expected, result = (
        np.stack(df.sort("artist_id").toPandas().embedding) for df in embedding_dfs
    )
    credits = [
        (name, position, a)
        for name, items in playlists.items()
        for position, ids in enumerate(items)
        for a in ids
    ]
    counts = Counter(artist for *_, artist in credits)
    weights = np.zeros((34, 34))
    for name, position, artist in credits:
        for other_name, other_position, other_artist in credits:
            if (
                name == other_name
                and artist != other_artist
                and 0 < abs(position - other_position) <= 3
            ):
                weights[artist, other_artist] += (
                    1 / abs(position - other_position) / counts[other_artist] ** 0.5
                )
    propagation_matrix = weights / np.maximum(
        weights.sum(axis=1, keepdims=True), 1e-9
    ) + 0.25 * np.eye(34)
    for _ in range(2):
        expected = propagation_matrix @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert result == pytest.approx(expected, abs=1e-12)
    assert not [schema for schema, _ in stored_frames if "neighbour" in schema.names]


def test_related_artists_share_genres_without_training_on_genre_labels(
    spark, medium_dir
):
    embeddings_pdf = (
        queries.artist_embeddings(spark, medium_dir).toPandas().set_index("artist_id")
    )
    credit_counts = query_pandas(
        medium_dir, "SELECT artist_id, count(*) FROM credits GROUP BY ALL"
    )
    assert embeddings_pdf.credits.to_dict() == dict(credit_counts.values)
    assert np.linalg.norm(np.stack(embeddings_pdf.embedding), axis=1) == pytest.approx(
        1
    )

    genres_by_artist = sets_by_key(
        medium_dir, "SELECT artist_id, unnest(genre_list) FROM profiles"
    )
    related = list(rows(queries.related_artists(spark, medium_dir)))
    assert len(related) == 5 * len(embeddings_pdf)
    for artist, _, neighbour, similarity in related:
        assert similarity == pytest.approx(
            np.dot(
                embeddings_pdf.embedding[artist], embeddings_pdf.embedding[neighbour]
            )
        )
    baseline = np.mean(
        [
            bool(genres_by_artist[a] & genres_by_artist[b])
            for a in embeddings_pdf.index
            for b in embeddings_pdf.index
            if a != b
        ]
    )
    assert (
        np.mean(
            [
                bool(genres_by_artist[artist] & genres_by_artist[neighbour])
                for artist, _, neighbour, _ in related
            ]
        )
        > 3 * baseline
    )
