"""Batch DuckDB reference queries that tests use to verify the final output of the Spark streaming jobs."""

from tracklake.layers.duckdb_sql import LAYER_CTES

STREAM_TOP_TRACKS_INGEST_SQL = f"""{LAYER_CTES}
SELECT * EXCLUDE (is_current) REPLACE (track_position::INTEGER AS track_position) FROM listed_tracks
"""

STREAM_ARTIST_UPSERT_SQL = f"""{LAYER_CTES}
SELECT artist_id, response_id, fetched_at, name, genres, popularity, followers, url FROM profiles
"""

STREAM_GENRE_POPULARITY_SQL = f"""{LAYER_CTES}
SELECT genre, count(*) AS artists, ceil(avg(coalesce(popularity, 0)))::BIGINT AS mean_popularity,
       sum(coalesce(followers, 0))::BIGINT AS followers
FROM (SELECT DISTINCT artist_id, popularity, followers, trim(unnest(genre_list), ' ') AS genre FROM profiles)
WHERE genre <> '' GROUP BY ALL
"""

STREAM_SEARCH_PROFILE_MATCH_SQL = f"""{LAYER_CTES}
SELECT s.response_id AS search_id, p.response_id AS profile_id, s.request_key AS searched_name, p.artist_id,
       p.name AS profile_name
FROM ok_searches s JOIN ok_profiles p ON p.artist_id = s.hit_id
WHERE epoch_us(p.fetched_at) - epoch_us(s.fetched_at) BETWEEN 0 AND 600000000
"""

STREAM_PLAYLIST_ASSEMBLY_SQL = (
    f"{LAYER_CTES} SELECT playlist_id, artist_id, credits, track_name FROM members"
)

STREAM_ENDPOINT_HEALTH_SQL = f"""{LAYER_CTES}
SELECT endpoint, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start, count(*) AS calls,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed_calls, count(*) FILTER (status = 429) AS throttled_calls,
       count(*) FILTER (status = 200 AND NOT ok) AS malformed_calls,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_calls
FROM calls GROUP BY ALL
"""

STREAM_THROTTLE_EPISODES_SQL = f"""{LAYER_CTES},
throttled AS (
    SELECT *, (fetched_at <= lag(fetched_at) OVER (PARTITION BY endpoint ORDER BY fetched_at) + INTERVAL 5 MINUTES)
              IS NOT TRUE AS opens
    FROM calls WHERE status = 429
)
SELECT endpoint, started_at, max(fetched_at) AS ended_at, count(*) AS calls
FROM (SELECT *, max(fetched_at) FILTER (opens) OVER (PARTITION BY endpoint ORDER BY fetched_at) AS started_at
      FROM throttled)
GROUP BY ALL
"""
