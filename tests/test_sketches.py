"""Compare sketch estimates with exact values, on dirty data and on inputs that exceed sketch capacity."""

from collections import defaultdict

import pytest

from tests.helpers import run_duckdb, rows
from tracklake.analytics import queries, sketches
from tracklake.analytics.duckdb_sql import ENTITY_CTES


def query_exact_values(data_dir, sql):
    return {
        key: values
        for key, *values in (
            row.values() for row in run_duckdb(data_dir, ENTITY_CTES + sql).to_pylist()
        )
    }


def assert_close(estimates_df, exact_values):
    assert {key: values for key, *values in rows(estimates_df)} == {
        key: pytest.approx(values, rel=0.03, abs=1)
        for key, values in exact_values.items()
    }


def test_genre_reach(spark, awkward_dir):
    sql = """SELECT genre, count(DISTINCT playlist_id), count(DISTINCT artist_id)
             FROM (SELECT *, trim(unnest(string_split(genres, ',')), ' ') AS genre FROM playlist_rows)
             WHERE genre <> '' GROUP BY ALL"""
    assert_close(
        queries.approx_genre_reach(spark, awkward_dir),
        query_exact_values(awkward_dir, sql),
    )


def test_genre_reach_at_high_cardinality(spark):
    playlist_artists_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS playlist_id", "string(id)", "'pop' AS genres"
    )
    assert_close(
        sketches.estimate_genre_reach(playlist_artists_df), {"pop": [200_000, 600_000]}
    )


def test_rolling_distinct_artists(spark, awkward_dir):
    sql = """SELECT day, count(DISTINCT artist_id) FILTER (snapshot_date = day),
                    count(DISTINCT artist_id) FILTER (snapshot_date > day - 7), count(DISTINCT artist_id)
             FROM (SELECT DISTINCT snapshot_date AS day FROM places) JOIN places ON snapshot_date <= day GROUP BY day"""
    assert_close(
        queries.approx_rolling_distinct_artists(spark, awkward_dir),
        query_exact_values(awkward_dir, sql),
    )


def test_follower_percentiles_are_within_rank_error_bound(spark, awkward_dir):
    sql = """SELECT genre, list(followers ORDER BY followers)
             FROM (SELECT artist_id, max(followers) AS followers FROM artist_rows GROUP BY ALL)
             JOIN artist_genres USING (artist_id) WHERE followers IS NOT NULL GROUP BY ALL"""
    exact_values = query_exact_values(awkward_dir, sql)
    estimates = defaultdict(list)
    for genre, percentile, n, followers in sorted(
        rows(queries.approx_follower_percentiles(spark, awkward_dir))
    ):
        (values,) = exact_values[genre]
        assert n == len(values)
        assert (
            min(
                abs(r - n * percentile / 100)
                for r, v in enumerate(values, 1)
                if v == followers
            )
            <= 0.01 * n + 1
        )
        estimates[genre].append(followers)
    assert estimates.keys() == exact_values.keys()
    assert all(
        len(values) == 5 and values == sorted(values) for values in estimates.values()
    )


def test_follower_percentiles_preserve_bigint_precision_for_large_genre(spark):
    base = 2**60 + 1
    artists_df = spark.range(200_000).selectExpr(
        "string(id) AS id",
        "'pop' AS genres",
        "'1' AS popularity",
        f"string({base} + 2 * id) AS followers",
    )
    for _, percentile, n, followers in rows(
        sketches.estimate_follower_percentiles(artists_df)
    ):
        assert followers % 2 == 1
        assert (followers - base) / 2 == pytest.approx(
            n * percentile / 100, abs=0.01 * n
        )


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {row[0] for row in estimates} >= {
        artist_id for artist_id, count in exact_counts.items() if count >= 0.003 * total
    }
    for artist_id, estimated_credits, total_credits in estimates:
        assert total_credits == total
        assert exact_counts[artist_id] >= 0.002 * total
        assert abs(estimated_credits - exact_counts[artist_id]) <= 0.001 * total


def test_most_credited_artists(spark, awkward_dir, as_if_large):
    sql = """SELECT id, count(*)
             FROM (SELECT unnest(item.track.artists).id AS id
                   FROM (SELECT unnest(doc.items) AS item FROM current_pages))
             WHERE id <> '' GROUP BY ALL"""
    exact_counts = {
        artist_id: count
        for artist_id, (count,) in query_exact_values(awkward_dir, sql).items()
    }
    assert_heavy_hitters(
        rows(queries.approx_most_credited_artists(spark, awkward_dir)), exact_counts
    )


def test_most_credited_artists_at_high_cardinality(spark):
    num_pages, rare_artists_per_page = 3000, 97
    artist_ids_expr = f"""concat(array('star', IF(id % 3 = 0, 'known', NULL), IF(id % 6 = 0, 'minor', NULL)),
                     transform(sequence(1, {rare_artists_per_page}), n -> concat(id, '-', n)))"""
    item_expr = f"named_struct('track', named_struct('artists', transform({artist_ids_expr}, a -> named_struct('id', a))))"
    responses_df = spark.range(num_pages).selectExpr(
        "id AS response_id",
        "'playlist_tracks' AS endpoint",
        "string(id) AS request_key",
        "0 AS page_offset",
        "200 AS status",
        f"to_json(named_struct('items', array({item_expr}))) AS body",
        "timestamp_seconds(0) AS fetched_at",
    )
    exact_counts = {
        f"{page}-{n + 1}": 1
        for page in range(num_pages)
        for n in range(rare_artists_per_page)
    }
    exact_counts.update(star=3000, known=1000, minor=500)
    assert_heavy_hitters(
        rows(sketches.estimate_most_credited_artists(responses_df)), exact_counts
    )
