"""DuckDB SQL reference implementations of the audits, used in tests to verify the Spark jobs."""

from tracklake.layers.duckdb_sql import LAYER_CTES, parse_date_sql, parse_int_sql

# Extends ``LAYER_CTES`` with each playlist's pagination progress.
COMPLETENESS = """
progress AS (
    SELECT playlist_id, count(page_offset) AS pages_read, coalesce(sum(len(doc.items)), 0)::BIGINT AS items_read,
           (100 * count(page_offset))::INTEGER AS next_offset
    FROM (SELECT DISTINCT request_key AS playlist_id FROM calls WHERE endpoint = 'playlist_tracks')
    LEFT JOIN read_pages USING (playlist_id) GROUP BY ALL
),
page_calls AS (
    SELECT request_key AS playlist_id, page_offset AS next_offset, bool_or(ok) AS answered
    FROM calls WHERE endpoint = 'playlist_tracks' GROUP BY ALL
),
completeness AS (
    SELECT playlist_id, declared_total, pages_read, items_read,
           CASE WHEN pages_read > 0 AND next_offset >= coalesce(declared_total, 0) THEN 'complete'
                WHEN answered THEN 'empty_page' WHEN NOT answered THEN 'failed_page' ELSE 'missing_page'
           END AS stop_reason,
           if(stop_reason = 'complete', NULL, next_offset) AS stop_offset
    FROM progress
    LEFT JOIN (SELECT playlist_id, doc.total AS declared_total FROM current_pages WHERE page_offset = 0)
        USING (playlist_id)
    LEFT JOIN page_calls USING (playlist_id, next_offset)
)
"""

PARSE_RESPONSES_SQL = f"""{LAYER_CTES}
SELECT endpoint, status, coalesce(reason, 'usable') AS outcome, count(*) AS responses FROM outcomes GROUP BY ALL
"""

PLAYLIST_COMPLETENESS_SQL = f"{LAYER_CTES}, {COMPLETENESS} FROM completeness"

NAME_RESOLUTION_AUDIT_SQL = f"""{LAYER_CTES}
SELECT artist_id, p.name, hit_id,
       CASE WHEN s.name IS NULL THEN 'not_searched' WHEN hit_id IS NULL THEN 'no_hit'
            WHEN hit_id = artist_id THEN 'same' ELSE 'other' END AS outcome,
       count(*) OVER (PARTITION BY p.name) - 1 AS namesakes
FROM profiles p LEFT JOIN searches s ON s.name = p.name WHERE p.name IS NOT NULL
"""

BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
           count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_rows,
           count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_rows,
           count(*) FILTER (cell = 'None') AS none_rows, count(DISTINCT cell) AS distinct_values,
           max(length(cell))::INTEGER AS max_length
    FROM {table} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY ALL
    """ for table in ("raw_playlist_artists", "raw_artists", "raw_tracks"))

TRACK_ARTIST_KEY_AUDIT_SQL = f"""{LAYER_CTES}
SELECT id_artista, coalesce(t.n, 0) AS track_rows, coalesce(a.n, 0) AS artist_rows, coalesce(d.n, 0) AS detail_rows,
       CASE WHEN a.n IS NULL THEN 'orphan_tracks' WHEN t.n IS NULL THEN 'no_tracks' WHEN a.n > 1 THEN 'fan_out'
       END AS finding
FROM (SELECT id_artista, count(*) AS n FROM dim_faixa GROUP BY ALL) t
FULL JOIN (SELECT id_artista, count(*) AS n FROM dim_artista GROUP BY ALL) a USING (id_artista)
LEFT JOIN (SELECT id_artista_principal_faixa AS id_artista, count(*) AS n FROM details GROUP BY ALL) d
    USING (id_artista)
WHERE finding IS NOT NULL
"""

GENRE_FOLLOWERS_AS_WRITTEN_SQL = f"""{LAYER_CTES}
SELECT genero, sum(followers)::BIGINT AS total_true,
       ceil(sum(try_cast(qt_seguidores AS DECIMAL(18, 3))))::BIGINT AS total_as_written,
       count(*) FILTER (abs(followers) >= 1000) AS misread_values
FROM genre_listings GROUP BY ALL
"""

CONFORM_TRACKS_SQL = f"""
SELECT artist_id, track_id, track_name, score AS popularity, album_name, released AS release_date, preview_url,
       length AS duration_ms, external_url,
       concat_ws(',', CASE WHEN score IS NULL AND t.popularity <> 'None' THEN 'popularity' END,
                      CASE WHEN released IS NULL AND t.release_date <> 'None' THEN 'release_date' END,
                      CASE WHEN length IS NULL AND t.duration_ms <> 'None' THEN 'duration_ms' END) AS bad_columns
FROM (SELECT *, {parse_int_sql("popularity")} AS score, {parse_date_sql("release_date")} AS released,
             {parse_int_sql("duration_ms", "BIGINT")} AS length FROM raw_tracks) t
"""

RESPONSE_FIELD_AUDIT_SQL = rf"""{LAYER_CTES},
found AS (
    SELECT response_id, endpoint, fetched_at, regexp_replace(node.fullkey, '\[[0-9]+\]', '[]', 'g') AS path,
           CASE WHEN node.type = 'VARCHAR' THEN 'string' WHEN node.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
                THEN lower(node.type) ELSE 'number' END AS json_type
    FROM ok_calls, json_tree(body) node
)
SELECT endpoint, path, json_type, count(*) AS occurrences, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       responses / any_value(read) AS response_share
FROM found JOIN (SELECT endpoint, count(*) AS read FROM ok_calls GROUP BY ALL) USING (endpoint)
WHERE path <> '$' GROUP BY endpoint, path, json_type
"""
