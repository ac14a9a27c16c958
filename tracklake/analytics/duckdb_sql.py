"""DuckDB reference queries that compute exact results for testing the Spark analytics jobs.

The queries use naive approaches, such as enumerating all pairs, and are only suitable for small tables.
"""

from tracklake.analytics.entities import AUDIO_FEATURES
from tracklake.layers.duckdb_sql import LAYER_CTES, parse_int_sql

_VALID_POPULARITY = f"CASE WHEN {parse_int_sql('popularity')} BETWEEN 0 AND 100 THEN {parse_int_sql('popularity')} END"
_GENRE = "trim(unnest(string_split(genres, ',')), ' ') AS genre"

# Extends ``LAYER_CTES`` with the trimmed, deduplicated entities shared by the analytics queries.
ENTITY_CTES = f"""{LAYER_CTES},
artist_rows AS (
    SELECT trim(id, ' ') AS artist_id, genres, {_VALID_POPULARITY} AS score, {parse_int_sql("followers", "BIGINT")} AS followers
    FROM raw_artists WHERE trim(id, ' ') <> ''
),
artist_genres AS (SELECT DISTINCT * FROM (SELECT artist_id, {_GENRE} FROM artist_rows) WHERE genre <> ''),
track_rows AS (
    SELECT trim(artist_id, ' ') AS artist_id, trim(track_id, ' ') AS track_id, track_name, release_date,
           {_VALID_POPULARITY} AS score
    FROM raw_tracks WHERE trim(artist_id, ' ') <> '' AND trim(track_id, ' ') <> ''
),
track_credits AS (SELECT DISTINCT artist_id, track_id FROM track_rows),
track_scores AS (SELECT track_id, max(score) AS popularity FROM track_rows GROUP BY ALL),
track_genres AS (SELECT DISTINCT track_id, genre FROM track_credits JOIN artist_genres USING (artist_id)),
track_measures AS (
    SELECT trim(track_id, ' ') AS track_id, measure, max(value) AS value
    FROM track_audio UNPIVOT (value FOR measure IN ({", ".join(AUDIO_FEATURES)})) WHERE isfinite(value) GROUP BY ALL
),
playlist_rows AS (SELECT *, trim(id, ' ') AS artist_id FROM raw_playlist_artists WHERE trim(id, ' ') <> ''),
memberships AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS artists, count(*) OVER (PARTITION BY artist_id) AS playlists
    FROM (SELECT DISTINCT playlist_id, artist_id FROM playlist_rows)
),
snapshot_rows AS (SELECT *, trim(id, ' ') AS artist_id FROM playlist_snapshots WHERE trim(id, ' ') <> ''),
places AS (SELECT playlist_id, snapshot_date, artist_id, max(popularity) AS popularity FROM snapshot_rows GROUP BY ALL),
exports AS (
    SELECT *, lag(snapshot_date) OVER in_order AS previous_date, lead(snapshot_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT playlist_id, snapshot_date FROM playlist_snapshots)
    WINDOW in_order AS (PARTITION BY playlist_id ORDER BY snapshot_date)
)
"""

GENRE_TOP_TRACKS_SQL = f"""{ENTITY_CTES},
names AS (SELECT track_id, min(nullif(trim(track_name, ' '), '')) AS track_name FROM track_rows GROUP BY ALL)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, track_id))::INTEGER AS chart_rank,
       track_id, track_name, popularity
FROM track_genres JOIN track_scores USING (track_id) JOIN names USING (track_id)
WHERE popularity IS NOT NULL QUALIFY chart_rank <= 10
"""

GENRE_COOCCURRENCE_SQL = f"""{ENTITY_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS artists FROM artist_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artists_both, a.artists AS artists_a, b.artists AS artists_b,
       count(*) * (SELECT count(DISTINCT artist_id) FROM artist_genres) / (a.artists * b.artists) AS lift
FROM sized a JOIN sized b ON a.artist_id = b.artist_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.artists, b.artists
"""

GENRE_RELEASE_YEAR_TOTALS_SQL = f"""{ENTITY_CTES},
years AS (
    SELECT track_id, min(year) AS release_year
    FROM (SELECT *, try_cast(regexp_extract(release_date, '^ *([0-9]{{4}})', 1) AS INTEGER) AS year FROM track_rows)
    WHERE year >= 1900 GROUP BY ALL
),
entries AS (
    SELECT DISTINCT grain, CASE WHEN grain LIKE 'genre%' THEN genre END AS genre,
           CASE WHEN grain LIKE '%year' THEN release_year END AS release_year, track_id, popularity
    FROM track_genres JOIN years USING (track_id) JOIN track_scores USING (track_id),
         unnest(['genre_year', 'genre', 'year', 'total']) grains(grain)
)
SELECT grain, genre, release_year, count(*) AS tracks, avg(popularity) AS mean_popularity FROM entries GROUP BY ALL
"""

RECENT_RELEASES_BACKFILL_SQL = f"""{LAYER_CTES}
SELECT as_of, id_artista_principal_faixa AS id_artista, nome_artista_principal AS nome_artista,
       round(avg(popularidade_faixa)) AS media_popularidade_lancamentos_recentes,
       count(*) AS total_lancamentos_recentes_90_dias
FROM details JOIN (SELECT DATE '2025-06-01' + range::INTEGER AS as_of FROM range(30)) ON data_lancamento >= as_of - 90
GROUP BY ALL
"""

ARTIST_COLLABORATIONS_SQL = f"""{ENTITY_CTES}
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_tracks, avg(popularity) AS mean_popularity
FROM track_credits a JOIN track_credits b USING (track_id) JOIN track_scores USING (track_id)
WHERE a.artist_id < b.artist_id GROUP BY ALL
"""

RERELEASED_TRACKS_SQL = rf"""{ENTITY_CTES},
titles AS (
    SELECT DISTINCT artist_id, trim(regexp_replace(lower(track_name), '[ \t]+', ' ', 'g'), ' ') AS title, track_id
    FROM track_rows
)
SELECT artist_id, title, count(*) AS versions,
       first(track_id ORDER BY popularity DESC NULLS LAST, track_id) AS best_track_id,
       max(popularity) AS best_popularity
FROM titles JOIN track_scores USING (track_id) WHERE title <> '' GROUP BY ALL HAVING count(*) > 1
"""

MARKET_TOP_TRACK_OVERLAP_SQL = f"""{LAYER_CTES},
lists AS (
    SELECT request_key AS artist_id, market, coalesce([t.id FOR t IN doc.tracks IF t.id IS NOT NULL], []) AS ids
    FROM ok_lists WHERE is_current
)
SELECT artist_id, other.market, list_unique(home.ids)::INTEGER AS home_tracks,
       list_unique(other.ids)::INTEGER AS market_tracks,
       len(list_intersect(home.ids, other.ids))::INTEGER AS shared_tracks,
       shared_tracks / nullif(list_unique(home.ids || other.ids), 0) AS jaccard,
       (home.ids[1] = other.ids[1]) IS TRUE AS same_leader
FROM lists home JOIN lists other USING (artist_id) WHERE home.market = 'BR' AND other.market <> 'BR'
"""

ARTIST_PLAYLIST_REACH_SQL = f"""{ENTITY_CTES}
SELECT artist_id, playlists, playlists / (SELECT count(DISTINCT playlist_id) FROM memberships) AS playlist_share,
       rank() OVER (ORDER BY playlists DESC) AS reach_rank, max(followers) AS followers
FROM memberships LEFT JOIN artist_rows USING (artist_id) GROUP BY artist_id, playlists
"""

SIMILAR_PLAYLISTS_SQL = f"""{ENTITY_CTES}
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_artists,
       count(*) / (min(a.artists + b.artists) - count(*)) AS jaccard
FROM memberships a JOIN memberships b USING (artist_id)
WHERE a.playlist_id < b.playlist_id AND least(a.artists, b.artists) >= 5 GROUP BY ALL HAVING jaccard >= 0.5
"""

APPROX_SIMILAR_ARTISTS_SQL = f"""{ENTITY_CTES}
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_playlists,
       count(*) / (min(a.playlists + b.playlists) - count(*)) AS jaccard
FROM memberships a JOIN memberships b USING (playlist_id)
WHERE a.artist_id < b.artist_id AND least(a.playlists, b.playlists) >= 5 GROUP BY ALL HAVING jaccard >= 0.5
"""

ARTIST_PAIRING_RULES_SQL = f"""{ENTITY_CTES}
SELECT a.artist_id AS if_artist, b.artist_id AS then_artist, count(*) AS playlists_both,
       count(*) / min(a.playlists) AS confidence,
       count(*) * (SELECT count(DISTINCT playlist_id) FROM memberships) / min(a.playlists * b.playlists) AS lift
FROM memberships a JOIN memberships b USING (playlist_id)
WHERE a.artist_id <> b.artist_id GROUP BY 1, 2 HAVING playlists_both >= 5 AND confidence >= 0.5
"""

PLAYLIST_GENRE_MIX_SQL = f"""{ENTITY_CTES},
tags AS (SELECT DISTINCT * FROM (SELECT playlist_id, artist_id, {_GENRE} FROM playlist_rows) WHERE genre <> ''),
mixes AS (
    SELECT playlist_id, count(*) AS genres, first(genre ORDER BY weight DESC, genre) AS top_genre,
           sum(weight) * sum(weight) / sum(weight * weight) AS effective_genres
    FROM (SELECT playlist_id, genre, count(*) AS weight FROM tags GROUP BY ALL) GROUP BY ALL
)
SELECT playlist_id, artists,
       artists - (SELECT count(DISTINCT artist_id) FROM tags WHERE playlist_id = p.playlist_id) AS untagged_artists,
       coalesce(genres, 0) AS genre_count, top_genre, effective_genres
FROM (SELECT DISTINCT playlist_id, artists FROM memberships) p LEFT JOIN mixes USING (playlist_id)
"""

SNAPSHOT_CHANGES_SQL = f"""{ENTITY_CTES},
later AS (
    SELECT playlist_id, snapshot_date, artist_id, previous_date
    FROM exports JOIN places USING (playlist_id, snapshot_date) WHERE previous_date IS NOT NULL
),
earlier AS (
    SELECT e.playlist_id, e.snapshot_date, artist_id, previous_date
    FROM exports e JOIN places p ON p.playlist_id = e.playlist_id AND p.snapshot_date = e.previous_date
)
SELECT *, 'entered' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later)
"""

PLAYLIST_ARTIST_STAYS_SQL = f"""{ENTITY_CTES},
marked AS (
    SELECT *, (lag(snapshot_date) OVER (PARTITION BY playlist_id, artist_id ORDER BY snapshot_date) = previous_date)
              IS NOT TRUE AS arrives
    FROM places JOIN exports USING (playlist_id, snapshot_date)
),
runs AS (
    SELECT *, max(snapshot_date) FILTER (arrives) OVER (PARTITION BY playlist_id, artist_id ORDER BY snapshot_date)
              AS first_date
    FROM marked
)
SELECT playlist_id, artist_id, first_date, max(snapshot_date) AS last_date, count(*) AS snapshots,
       max(popularity) AS peak_popularity, bool_or(next_date IS NULL) AS ongoing
FROM runs GROUP BY ALL
"""

GENRE_SHARE_TREND_SQL = f"""{ENTITY_CTES},
genre_days AS (
    SELECT snapshot_date, genre, count(DISTINCT (playlist_id, artist_id)) AS n,
           sum(n) OVER (PARTITION BY genre ORDER BY snapshot_date RANGE INTERVAL 6 DAYS PRECEDING) AS week
    FROM (SELECT *, {_GENRE} FROM snapshot_rows) WHERE genre <> '' GROUP BY snapshot_date, genre
),
days AS (
    SELECT snapshot_date, count(*) AS n, sum(n) OVER (ORDER BY snapshot_date RANGE INTERVAL 6 DAYS PRECEDING) AS week
    FROM places GROUP BY snapshot_date
)
SELECT snapshot_date, genre, g.n AS places, g.n / d.n AS share, g.week / d.week AS share_7d
FROM genre_days g JOIN days d USING (snapshot_date)
"""

ARTIST_FOLLOWER_GROWTH_SQL = f"""{LAYER_CTES},
daily AS (
    SELECT artist_id, timezone('UTC', fetched_at)::DATE AS fetch_date,
           last(followers ORDER BY fetched_at, response_id) AS followers
    FROM ok_profiles WHERE followers IS NOT NULL GROUP BY ALL
)
SELECT d.artist_id, d.fetch_date, p.fetch_date AS previous_date, d.followers,
       d.followers - p.followers AS follower_change,
       follower_change / nullif(p.followers, 0) / (d.fetch_date - p.fetch_date) AS daily_growth
FROM daily d ASOF JOIN daily p ON d.artist_id = p.artist_id AND d.fetch_date > p.fetch_date
"""

SNAPSHOT_FOLLOWERS_AS_OF_SQL = f"""{ENTITY_CTES}
SELECT playlist_id, snapshot_date, s.artist_id, fetched_at AS profile_fetched_at, followers
FROM places s
LEFT JOIN ok_profiles p ON p.artist_id = s.artist_id AND timezone('UTC', fetched_at)::DATE <= snapshot_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY playlist_id, snapshot_date, s.artist_id ORDER BY fetched_at DESC, response_id DESC
)
"""

GENRE_AUDIO_PROFILE_SQL = f"""{ENTITY_CTES}
SELECT genre, measure, count(*) AS tracks, avg(value) AS mean_value, median(value) AS median_value
FROM track_genres JOIN track_measures USING (track_id) GROUP BY ALL
"""

AUDIO_POPULARITY_CORRELATION_SQL = f"""{ENTITY_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY value) + count(*) OVER (PARTITION BY measure, value) / 2 AS x,
           rank() OVER (PARTITION BY measure ORDER BY popularity)
               + count(*) OVER (PARTITION BY measure, popularity) / 2 AS y
    FROM track_measures JOIN track_scores USING (track_id) WHERE popularity IS NOT NULL
)
SELECT measure, count(track_id) AS tracks, nullif(corr(value, popularity), 'NaN') AS pearson,
       nullif(corr(x, y), 'NaN') AS spearman
FROM unnest({list(AUDIO_FEATURES)}) names(measure) LEFT JOIN ranked USING (measure) GROUP BY ALL
"""

PLAYLIST_AUDIO_PROFILE_SQL = f"""{ENTITY_CTES},
entries AS (
    SELECT playlist_id, p.artist_id, trim(p.track_name, ' ') AS title, min(track_id) AS track_id
    FROM playlist_rows p LEFT JOIN track_rows t
        ON t.artist_id = p.artist_id AND trim(t.track_name, ' ') = trim(p.track_name, ' ')
    WHERE trim(p.track_name, ' ') <> '' GROUP BY ALL
),
sounds AS (
    FROM track_measures PIVOT (max(value) FOR measure IN ('danceability', 'energy', 'valence', 'tempo'))
)
SELECT playlist_id, count(*) AS entries, count(entries.track_id) AS matched_entries, avg(danceability) AS danceability,
       avg(energy) AS energy, avg(valence) AS valence, avg(tempo) AS tempo
FROM entries LEFT JOIN sounds USING (track_id) GROUP BY ALL
"""
