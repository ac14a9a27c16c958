"""DuckDB reference queries that the tests use to validate the output of the batch jobs."""

from tracklake.analytics.duckdb_sql import ENTITY_CTES
from tracklake.analytics.entities import AUDIO_FEATURES
from tracklake.layers.duckdb_sql import LAYER_CTES, parse_int_sql, build_layer_ctes
from tracklake.quality.duckdb_sql import COMPLETENESS
from tracklake.sources.tables import AUDIO_FIELDS

_BRONZE = ("df_lista", "df_artist_details", "df_top_tracks")
_SILVER = ("dim_playlist", "dim_artista", "dim_faixa")
_GOLD = {
    "curated_faixa_detalhes": "details",
    "agg_artistas_lancamentos_recentes": "recent",
    "agg_popularidade_artista_por_genero": "by_genre",
    "agg_playlists_genero_popularidade": "by_playlist",
}
_FROM_RESPONSES = build_layer_ctes(*_BRONZE)

FULL_REFRESH_SQL = _FROM_RESPONSES + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS object_name, count(*) AS row_count FROM {_GOLD.get(name, name)}"
    for layer, names in (("bronze", _BRONZE), ("silver", _SILVER), ("gold", _GOLD))
    for name in names
)

REFRESH_RESTART_SQL = f"{_FROM_RESPONSES} FROM recent"

BRONZE_LAYER_REFRESH_SQL = LAYER_CTES + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS rows_with_null
    FROM {table}
    """ for table in _BRONZE)

BRONZE_PLAYLIST_ARTISTS_SQL = f"{LAYER_CTES} FROM df_lista"

BRONZE_ARTIST_DETAILS_SQL = f"{LAYER_CTES} FROM df_artist_details"

BRONZE_TOP_TRACKS_SQL = f"{LAYER_CTES} FROM df_top_tracks"

REJECTED_RESPONSES_SQL = f"""{LAYER_CTES}
SELECT * EXCLUDE (body, landed_at, ok) FROM outcomes WHERE reason IS NOT NULL
"""

AUDIO_FEATURES_EXTRACT_SQL = f"""{LAYER_CTES}
SELECT * RENAME (id AS track_id)
FROM (SELECT unnest(doc.audio_features, recursive := true) FROM ok_batches WHERE is_current)
WHERE id IS NOT NULL OR coalesce({", ".join(AUDIO_FEATURES)}, key, mode, duration_ms, time_signature) IS NOT NULL
"""

SILVER_LAYER_REFRESH_SQL = LAYER_CTES + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS row_count, count(*) FILTER (cell = CASE
        WHEN column_name LIKE 'id%' THEN 'unknown_id'
        WHEN column_name IN ('nome_musica', 'nome_faixa') THEN 'unknown_track'
        WHEN column_name = 'nome_artista' THEN 'unknown_name' WHEN column_name = 'nome_album' THEN 'unknown_album'
        WHEN column_name = 'genero' THEN 'unknown_genre' WHEN column_name = 'url_spotify' THEN 'unknown_url'
        WHEN column_name = 'data_lancamento' THEN '1900-01-01' WHEN column_name = 'duracao_minutos' THEN '0:00'
        ELSE '0' END) AS default_rows
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    WHERE column_name <> 'playlist_id' GROUP BY ALL
    """ for table in _SILVER)

SILVER_DIM_PLAYLIST_SQL = f"{LAYER_CTES} FROM dim_playlist"

SILVER_DIM_ARTIST_SQL = f"{LAYER_CTES} FROM dim_artista"

SILVER_DIM_TRACK_SQL = f"{LAYER_CTES} FROM dim_faixa"

GOLD_LAYER_PUBLISH_SQL = LAYER_CTES + " UNION ALL ".join(f"""
    SELECT '{view}' AS view_name, count(*) AS row_count,
           (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM {cte})) AS column_names
    FROM {cte}
    """ for view, cte in _GOLD.items())

GOLD_TRACK_DETAILS_SQL = f"{LAYER_CTES} FROM details"

GOLD_RECENT_RELEASES_SQL = f"{LAYER_CTES} FROM recent"

GOLD_GENRE_POPULARITY_SQL = f"{LAYER_CTES} FROM by_genre"

GOLD_PLAYLIST_GENRE_POPULARITY_SQL = f"{LAYER_CTES} FROM by_playlist"

PLAYLIST_CSV_EXPORT_SQL = " UNION ALL ".join(f"""
    SELECT DATE '{run_date}' AS snapshot_date, playlist_id, genres, id, name, popularity::BIGINT AS popularity
    FROM (WITH api_responses AS (FROM api_responses WHERE timezone('UTC', fetched_at)::DATE <= '{run_date}')
          FROM ({BRONZE_PLAYLIST_ARTISTS_SQL}))
    """ for run_date in ("2025-06-15", "2025-06-30"))

ARTIST_UPSERT_SQL = f"""{LAYER_CTES},
stored AS (
    FROM (SELECT trim(id, ' ') AS id, name, genres, {parse_int_sql("popularity", "BIGINT")} AS popularity,
                 {parse_int_sql("followers", "BIGINT")} AS followers, url FROM raw_artists)
    WHERE id <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY followers DESC NULLS LAST, popularity DESC NULLS LAST,
                                   name DESC NULLS LAST, genres DESC NULLS LAST, url DESC NULLS LAST)
),
fetched AS (SELECT artist_id AS id, name, genres, popularity, followers, url FROM profiles)
SELECT *, 'kept' AS action FROM stored ANTI JOIN fetched USING (id)
UNION ALL SELECT *, 'unchanged' FROM (FROM fetched INTERSECT FROM stored)
UNION ALL SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') FROM (FROM fetched EXCEPT FROM stored)
"""

TOP_TRACKS_MERGE_SQL = f"""{ENTITY_CTES},
stored AS (SELECT artist_id, track_id, max(score)::BIGINT AS popularity FROM track_rows GROUP BY ALL),
fetched AS (
    SELECT artist_id, track_id, max(try_cast(popularity AS BIGINT)) AS popularity
    FROM listed_tracks WHERE is_current AND market = 'BR' AND artist_id <> '' AND track_id <> '' GROUP BY ALL
),
refreshed AS (SELECT request_key AS artist_id, true AS answered FROM ok_lists WHERE is_current AND market = 'BR')
SELECT artist_id, track_id, stored.popularity AS old_popularity,
       if(answered, fetched.popularity, stored.popularity) AS new_popularity,
       CASE WHEN answered IS NULL THEN 'kept' WHEN stored.track_id IS NULL THEN 'inserted'
            WHEN fetched.track_id IS NULL THEN 'deleted'
            WHEN old_popularity IS DISTINCT FROM new_popularity THEN 'updated' ELSE 'unchanged' END AS action
FROM stored FULL JOIN fetched USING (artist_id, track_id) LEFT JOIN refreshed USING (artist_id)
"""

ARTIST_HISTORY_SQL = f"""{LAYER_CTES},
observations AS (
    FROM ok_profiles QUALIFY response_id = max(response_id) OVER (PARTITION BY artist_id, fetched_at)
),
starts AS (
    FROM observations
    QUALIFY (name, genres, popularity) IS DISTINCT FROM
            lag((name, genres, popularity)) OVER (PARTITION BY artist_id ORDER BY fetched_at)
)
SELECT artist_id, (row_number() OVER in_order)::INTEGER AS version, name, genres, popularity,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY artist_id ORDER BY fetched_at)
"""

REFETCH_WORKLIST_SQL = f"""{LAYER_CTES}, {COMPLETENESS},
needed(endpoint, request_key, page_offset, market) AS (
    SELECT 'playlist_tracks', playlist_id, stop_offset, NULL FROM completeness WHERE stop_offset IS NOT NULL
    UNION SELECT 'artist', artist_id, NULL, NULL FROM members
    UNION SELECT 'artist', hit_id, NULL, NULL FROM searches SEMI JOIN df_lista USING (name)
    UNION SELECT 'search', name, NULL, NULL FROM df_lista
    UNION SELECT 'top_tracks', id, NULL, 'BR' FROM df_artist_details
)
SELECT n.*, count(c.response_id) AS attempts
FROM needed n LEFT JOIN calls c ON c.endpoint = n.endpoint AND c.request_key = n.request_key
    AND (n.page_offset IS NULL OR c.page_offset = n.page_offset) AND (n.market IS NULL OR c.market = n.market)
WHERE n.request_key IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (c.ok) = 0
"""

AUDIO_REQUEST_BATCHES_SQL = """
WITH lacking AS (
    SELECT trim(track_id, ' ') AS id FROM raw_tracks EXCEPT SELECT trim(track_id, ' ') FROM track_audio
)
SELECT batch_no, count(*)::INTEGER AS id_count, string_agg(id, ',' ORDER BY id) AS ids
FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_no FROM lacking WHERE id <> '') GROUP BY ALL
"""

CHOSEN_PLAYLIST_REFRESH_SQL = f"""
WITH landed AS (FROM api_responses),
longest AS ({LAYER_CTES} SELECT playlist_id FROM items GROUP BY ALL ORDER BY count(*) DESC, playlist_id LIMIT 1)
FROM (
    WITH api_responses AS (FROM landed WHERE endpoint <> 'playlist_tracks' OR request_key IN (FROM longest))
    FROM ({_FROM_RESPONSES} FROM details)
)
"""

GOLD_CATALOG_READ_SQL = LAYER_CTES + " UNION ALL BY NAME ".join(
    f"SELECT '{view}' AS view_name, * FROM {cte}" for view, cte in _GOLD.items()
)

_AUDIO_COLUMNS = [declaration.split()[0] for declaration in AUDIO_FIELDS.split(",")]

AUDIO_LAYER_REFRESH_SQL = f"""{LAYER_CTES},
candidates AS (
    SELECT trim(entry.id, ' ') AS track_id, 'fetched' AS origin, fetched_at, response_id, place, entry.* EXCLUDE (id)
    FROM (SELECT *, unnest(doc.audio_features) AS entry, generate_subscripts(doc.audio_features, 1) AS place
          FROM ok_batches WHERE is_current)
    UNION ALL BY NAME
    SELECT * REPLACE (trim(track_id, ' ') AS track_id), 'stored' AS origin FROM track_audio
),
audio AS (
    SELECT DISTINCT ON (track_id) * FROM candidates
    ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in ("fetched_at", "response_id", "place", *_AUDIO_COLUMNS))}
),
requested AS (SELECT trim(unnest(string_split(request_key, ',')), ' ') AS id, ok FROM calls
              WHERE endpoint = 'audio_features')
SELECT track_id,
       coalesce(origin, CASE WHEN track_id IN (SELECT id FROM requested WHERE ok) THEN 'unavailable'
                             WHEN track_id IN (SELECT id FROM requested) THEN 'failed'
                             ELSE 'not_requested' END) AS audio_status,
       {", ".join(_AUDIO_COLUMNS)}
FROM (SELECT DISTINCT trim(track_id, ' ') AS track_id FROM df_top_tracks) LEFT JOIN audio USING (track_id)
WHERE track_id <> ''
"""

RESPONSE_LOG_COMPACTION_SQL = f"""{LAYER_CTES}
SELECT c.response_id, c.endpoint, c.request_key,
       CASE WHEN n.response_id IS NULL THEN 'unanswered' WHEN n.response_id = c.response_id THEN 'current'
            WHEN c.ok THEN 'superseded' ELSE 'failed' END AS state,
       if(state IN ('unanswered', 'current'), 'live', 'archive') AS stored_in,
       n.response_id AS current_response_id, strlen(c.body)::BIGINT AS body_bytes
FROM calls c LEFT JOIN (FROM ok_calls WHERE is_current) n
    ON n.endpoint = c.endpoint AND n.request_key = c.request_key
    AND (c.endpoint <> 'playlist_tracks' OR n.page_offset IS NOT DISTINCT FROM c.page_offset)
    AND (c.endpoint <> 'top_tracks' OR n.market IS NOT DISTINCT FROM c.market)
"""
