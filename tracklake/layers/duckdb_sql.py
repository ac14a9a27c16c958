"""DuckDB SQL implementation of the layers, used in tests as a reference for the Spark jobs.

``LAYER_CTES`` opens a ``WITH`` clause over the input tables. Queries append further CTEs or select from it.
"""

# JSON schema of each endpoint's response body, in the format that ``json_transform`` expects.
_PAGE = '{"total": "INTEGER", "items": [{"track": {"name": "VARCHAR", "artists": [{"id": "VARCHAR"}]}}]}'
_PROFILE_SCHEMA = """{"id": "VARCHAR", "name": "VARCHAR", "popularity": "BIGINT", "genres": ["VARCHAR"],
    "followers": {"total": "BIGINT"}, "external_urls": {"spotify": "VARCHAR"}}"""
_SEARCH_SCHEMA = '{"artists": {"items": [{"id": "VARCHAR"}]}}'
_TRACKS_SCHEMA = """{"tracks": [{"id": "VARCHAR", "name": "VARCHAR", "popularity": "BIGINT",
    "album": {"name": "VARCHAR", "release_date": "VARCHAR"}, "preview_url": "VARCHAR", "duration_ms": "BIGINT",
    "external_urls": {"spotify": "VARCHAR"}}]}"""
_AUDIO_SCHEMA = """{"audio_features": [{"id": "VARCHAR", "danceability": "DOUBLE", "energy": "DOUBLE", "key": "INTEGER",
    "loudness": "DOUBLE", "mode": "INTEGER", "speechiness": "DOUBLE", "acousticness": "DOUBLE",
    "instrumentalness": "DOUBLE", "liveness": "DOUBLE", "valence": "DOUBLE", "tempo": "DOUBLE",
    "duration_ms": "BIGINT", "time_signature": "INTEGER"}]}"""


def parse_int_sql(column: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses a string column as an integer. A plain DuckDB cast would round ``7.6``."""
    return rf"try_cast(regexp_extract({column}, '^\s*([+-]?[0-9]+)\s*$', 1) AS {data_type})"


def number(column: str) -> str:
    """Return SQL that parses a string column as a double."""
    return rf"try_cast(regexp_extract({column}, '^\s*([+-]?[0-9.]+([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a string column as a ``yyyy-MM-dd`` date."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"if(regexp_full_match({column}, '{pattern}') AND {column} >= '0001', try_cast({column} AS DATE), NULL)"


def _dim_artist_sql(source: str) -> str:
    return f"""
    SELECT coalesce(id, 'unknown_id') AS id_artista, coalesce(name, 'unknown_name') AS nome_artista,
           coalesce(genres, 'unknown_genre') AS genero, coalesce({parse_int_sql("popularity")}, 0) AS popularidade,
           format('{{:t.}}', coalesce(round_even({number("followers")}, 0), 0)::BIGINT) AS qt_seguidores,
           coalesce(url, 'unknown_url') AS url_spotify
    FROM {source}"""


def _dim_track_sql(source: str) -> str:
    return f"""
    SELECT coalesce(artist_id, 'unknown_id') AS id_artista, coalesce(track_id, 'unknown_id') AS id_faixa,
           coalesce(track_name, 'unknown_track') AS nome_faixa, coalesce({parse_int_sql("popularity")}, 0) AS popularidade,
           coalesce(album_name, 'unknown_album') AS nome_album,
           coalesce({parse_date_sql("release_date")}, DATE '1900-01-01') AS data_lancamento,
           printf('%d:%02d', seconds // 60, seconds % 60) AS duracao_minutos,
           coalesce(external_url, 'unknown_url') AS url_spotify
    FROM (SELECT *, floor(greatest({number("duration_ms")}, 0) / 1000)::BIGINT AS seconds FROM {source})"""


def track_details_sql(tracks: str, artists: str) -> str:
    """Return SQL that builds the track details by left joining the track and artist dimensions."""
    return f"""
    SELECT t.id_faixa, t.nome_faixa, t.popularidade AS popularidade_faixa, t.nome_album, t.data_lancamento,
           t.duracao_minutos, t.id_artista AS id_artista_principal_faixa, who.* EXCLUDE (id, url)
    FROM {tracks} t LEFT JOIN {artists} who(
        id, nome_artista_principal, generos_artista_principal, popularidade_artista_principal,
        seguidores_artista_principal, url
    ) ON who.id = t.id_artista"""


def build_layer_ctes(playlists: str, artists: str, tracks: str) -> str:
    """Return a ``WITH`` clause for all three layers, with silver built from the given bronze tables."""
    return f"""
WITH calls AS (
    SELECT DISTINCT *, coalesce(status = 200 AND json_valid(body) AND trim(body) LIKE '{{%', false) AS ok
    FROM api_responses
),
ok_calls AS MATERIALIZED (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY endpoint, request_key, if(endpoint = 'playlist_tracks', page_offset, 0),
                     if(endpoint = 'top_tracks', market, '')
        ORDER BY fetched_at DESC, response_id DESC) AS is_current
    FROM calls WHERE ok
),
ok_pages AS (SELECT *, json_transform(body, '{_PAGE}') AS doc FROM ok_calls WHERE endpoint = 'playlist_tracks'),
ok_lists AS (SELECT *, json_transform(body, '{_TRACKS_SCHEMA}') AS doc FROM ok_calls WHERE endpoint = 'top_tracks'),
ok_batches AS (SELECT *, json_transform(body, '{_AUDIO_SCHEMA}') AS doc FROM ok_calls WHERE endpoint = 'audio_features'),
ok_searches AS (
    SELECT *, doc.artists.items[1].id AS hit_id
    FROM (SELECT *, json_transform(body, '{_SEARCH_SCHEMA}') AS doc FROM ok_calls WHERE endpoint = 'search')
),
ok_profiles AS (
    SELECT request_key AS artist_id, response_id, fetched_at, is_current, doc.id AS id, doc.name AS name,
           doc.genres AS genre_list, coalesce(list_aggregate(doc.genres, 'string_agg', ', '), '') AS genres,
           doc.popularity AS popularity, doc.followers.total AS followers, doc.external_urls.spotify AS url
    FROM (SELECT *, json_transform(body, '{_PROFILE_SCHEMA}') AS doc FROM ok_calls WHERE endpoint = 'artist')
),
outcomes AS (
    SELECT *, CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
                   WHEN NOT ok THEN 'malformed_body'
                   WHEN endpoint = 'search' AND coalesce(json_array_length(body, '$.artists.items'), 0) = 0
                   THEN 'no_search_hit' END AS reason
    FROM calls
),
profiles AS (FROM ok_profiles WHERE is_current),
searches AS (SELECT request_key AS name, hit_id FROM ok_searches WHERE is_current),
current_pages AS (SELECT request_key AS playlist_id, * FROM ok_pages WHERE is_current),
read_pages AS (
    FROM current_pages WHERE page_offset >= 0 AND page_offset % 100 = 0 AND len(doc.items) > 0
    WINDOW in_order AS (PARTITION BY playlist_id ORDER BY page_offset)
    QUALIFY page_offset = 100 * (row_number() OVER in_order - 1)
        AND (page_offset = 0 OR page_offset < first_value(doc.total) OVER in_order)
),
items AS (
    SELECT playlist_id, page_offset, generate_subscripts(doc.items, 1) - 1 AS item_place, unnest(doc.items) AS item
    FROM read_pages
),
credits AS (
    SELECT *, credit.id AS artist_id
    FROM (SELECT *, generate_subscripts(item.track.artists, 1) - 1 AS credit_place, unnest(item.track.artists) AS credit
          FROM items)
    WHERE credit.id <> ''
),
members AS (
    SELECT playlist_id, artist_id, page_offset, item_place, credit_place, item.track.name AS track_name,
           count(*) OVER (PARTITION BY playlist_id, artist_id) AS credits
    FROM credits
    QUALIFY 1 = row_number() OVER (PARTITION BY playlist_id, artist_id ORDER BY page_offset, item_place, credit_place)
),
listed_tracks AS (
    SELECT response_id, track_position, market, fetched_at, is_current, request_key AS artist_id, t.id AS track_id,
           t.name AS track_name, coalesce(t.popularity::VARCHAR, 'None') AS popularity, t.album.name AS album_name,
           t.album.release_date AS release_date, t.preview_url AS preview_url,
           coalesce(t.duration_ms::VARCHAR, 'None') AS duration_ms, t.external_urls.spotify AS external_url
    FROM (SELECT *, generate_subscripts(doc.tracks, 1) - 1 AS track_position, unnest(doc.tracks) AS t FROM ok_lists)
    WHERE t IS NOT NULL
),
df_lista AS (
    SELECT playlist_id, coalesce(list_aggregate(genre_list, 'string_agg', ','), '') AS genres, id, name,
           popularity::VARCHAR AS popularity, track_name
    FROM members JOIN profiles USING (artist_id)
),
df_artist_details AS (
    SELECT p.id, p.name, p.genres, p.popularity::VARCHAR AS popularity, p.followers::VARCHAR AS followers, p.url
    FROM searches s JOIN profiles p ON p.artist_id = s.hit_id
    WHERE s.name IN (SELECT name FROM df_lista)
),
df_top_tracks AS (
    SELECT t.* EXCLUDE (response_id, track_position, market, fetched_at, is_current)
    FROM df_artist_details a JOIN listed_tracks t ON t.artist_id = a.id
    WHERE t.is_current AND t.market = 'BR'
),
tidy_playlists AS (
    SELECT playlist_id, trim(genres, ' ') AS genres, trim(id, ' ') AS id, trim(name, ' ') AS name, popularity,
           trim(track_name, ' ') AS track_name
    FROM (SELECT DISTINCT * FROM {playlists}) WHERE COLUMNS(*) IS NOT NULL
),
tidy_artists AS (
    SELECT trim(COLUMNS(* EXCLUDE (followers, url)), ' '), followers, url
    FROM (SELECT DISTINCT * FROM {artists}) WHERE COLUMNS(*) IS NOT NULL
),
tidy_tracks AS (
    SELECT trim(COLUMNS(*), ' ')
    FROM (SELECT * REPLACE (coalesce(preview_url, 'unknown_preview_url') AS preview_url)
          FROM (SELECT DISTINCT * FROM {tracks}))
    WHERE COLUMNS(*) IS NOT NULL
),
dim_playlist AS (
    SELECT playlist_id, coalesce(id, 'unknown_id') AS id_artista, coalesce(name, 'unknown_name') AS nome_artista,
           coalesce(track_name, 'unknown_track') AS nome_musica, coalesce(genres, 'unknown_genre') AS genero,
           coalesce({parse_int_sql("popularity")}, 0) AS popularidade
    FROM {playlists}
),
dim_artista AS ({_dim_artist_sql(artists)}),
dim_faixa AS ({_dim_track_sql(tracks)}),
details AS ({track_details_sql("dim_faixa", "dim_artista")}),
recent(id_artista, nome_artista, media_popularidade_lancamentos_recentes, total_lancamentos_recentes_90_dias) AS (
    SELECT id_artista_principal_faixa, nome_artista_principal, round(avg(popularidade_faixa)), count(*)
    FROM details WHERE DATE '2025-06-30' - data_lancamento <= 90 GROUP BY ALL
),
genre_listings AS (
    SELECT * REPLACE (trim(unnest(string_split(genero, ',')), ' ') AS genero),
           replace(qt_seguidores, '.', '')::BIGINT AS followers
    FROM dim_artista
),
by_genre(genero, media_popularidade_artista, total_artistas_no_genero, total_seguidores_genero) AS (
    SELECT genero, ceil(avg(popularidade))::BIGINT, count(DISTINCT id_artista), sum(followers)::BIGINT
    FROM genre_listings GROUP BY ALL
),
by_playlist(playlist_id, genero, total_musicas_por_genero_em_playlists, media_popularidade_musicas_em_playlists) AS (
    SELECT playlist_id, genero, count(*), round(avg(popularidade)) FROM dim_playlist GROUP BY ALL
)
"""


LAYER_CTES = build_layer_ctes("raw_playlist_artists", "raw_artists", "raw_tracks")

USABLE_PAGES_SQL = f"""{LAYER_CTES}
SELECT playlist_id, page_offset, response_id, fetched_at, len(doc.items)::INTEGER AS items FROM read_pages
"""

FIRST_SEEN_SQL = f"""{LAYER_CTES}
SELECT * REPLACE (item_place::INTEGER AS item_place, credit_place::INTEGER AS credit_place) FROM members
"""

EXPLODE_GENRES_SQL = f"{LAYER_CTES} SELECT * EXCLUDE (followers) FROM genre_listings"

RECENT_FILTER_SQL = f"""{LAYER_CTES}
SELECT *, (DATE '2025-06-30' - data_lancamento)::INTEGER AS days_since_release
FROM details WHERE days_since_release <= 90
"""

PLAYLIST_ITEMS_SQL = f"""{LAYER_CTES}
SELECT playlist_id, page_offset, (page_offset + item_place)::INTEGER AS item_position, item.track.name AS track_name,
       coalesce(len(item.track.artists), 0)::INTEGER AS credit_count, item.track.artists[1].id AS first_artist_id
FROM items
"""

PLAYLIST_ARTIST_RANKING_SQL = f"""{LAYER_CTES}
SELECT playlist_id, artist_id, name, popularity, row_number() OVER (
    PARTITION BY playlist_id ORDER BY popularity DESC NULLS LAST, page_offset, item_place, credit_place
)::INTEGER AS artist_rank
FROM members JOIN profiles USING (artist_id)
"""

ARTIST_PROFILES_SQL = f"""{LAYER_CTES}
SELECT artist_id, id AS profile_id, name, genres, popularity, followers, url FROM profiles
"""

SEARCH_ARTIST_IDS_SQL = f"""{LAYER_CTES}
SELECT name AS artist_name, hit_id AS artist_id FROM searches WHERE hit_id IS NOT NULL
"""

CLEAN_PLAYLIST_ARTISTS_SQL = f"{LAYER_CTES} FROM tidy_playlists"

CLEAN_ARTISTS_SQL = f"{LAYER_CTES} FROM tidy_artists"

CLEAN_TRACKS_SQL = f"{LAYER_CTES} FROM tidy_tracks"

CLEANED_TRACK_DETAILS_SQL = f"""{LAYER_CTES},
tidy_dim_faixa AS ({_dim_track_sql("tidy_tracks")}),
tidy_dim_artista AS ({_dim_artist_sql("tidy_artists")})
{track_details_sql("tidy_dim_faixa", "tidy_dim_artista")}
"""
