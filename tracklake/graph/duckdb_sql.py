"""Recursive DuckDB SQL for the exact graph analyses, used in tests as a reference for the Spark jobs."""

from tracklake.analytics.duckdb_sql import ENTITY_CTES

_NETWORK_CTES = f"""{ENTITY_CTES},
nodes AS (SELECT DISTINCT artist_id FROM track_credits),
links AS MATERIALIZED (
    SELECT DISTINCT a.artist_id AS source, b.artist_id AS target
    FROM track_credits a JOIN track_credits b USING (track_id) WHERE a.artist_id <> b.artist_id
)
"""

# Connected components over ``nodes`` and ``links``: each node with its component's minimum id and size.
_COMPONENTS_SUBQUERY = """(
    WITH RECURSIVE labels(artist_id, label) USING KEY (artist_id) AS (
        SELECT artist_id, artist_id FROM nodes
        UNION ALL
        SELECT target, min(changed.label)
        FROM labels changed JOIN links ON source = changed.artist_id
        JOIN recurring.labels held ON held.artist_id = target
        WHERE changed.label < held.label GROUP BY target
    )
    SELECT artist_id, label, count(*) OVER (PARTITION BY label) FROM labels
)"""

COLLABORATION_COMPONENTS_SQL = f"{_NETWORK_CTES} FROM {_COMPONENTS_SUBQUERY} components(artist_id, component_id, component_size)"

HEADLINER_DISTANCE_SQL = f"""{_NETWORK_CTES}
FROM nodes LEFT JOIN (
    WITH RECURSIVE reached(artist_id, hops, headliner_id) USING KEY (artist_id) AS (
        SELECT DISTINCT artist_id, 0, artist_id FROM artist_rows WHERE score >= 80
        UNION ALL
        SELECT target, hops + 1, min(headliner_id) FROM reached JOIN links ON source = artist_id
        WHERE target NOT IN (SELECT artist_id FROM recurring.reached) GROUP BY target, hops
    )
    FROM reached
) USING (artist_id)
"""

GENRE_PROPAGATION_SQL = f"""{_NETWORK_CTES}
FROM nodes ANTI JOIN artist_genres USING (artist_id) LEFT JOIN (
    WITH RECURSIVE tagged(artist_id, genre, round_no) USING KEY (artist_id, genre) AS (
        SELECT artist_id, genre, 0 FROM artist_genres
        UNION ALL
        SELECT target, first(genre ORDER BY votes DESC, genre), (SELECT max(round_no) + 1 FROM tagged)
        FROM (SELECT target, genre, count(*) AS votes
              FROM recurring.tagged JOIN links ON source = artist_id GROUP BY ALL)
        WHERE target NOT IN (SELECT artist_id FROM recurring.tagged) GROUP BY target
    )
    FROM tagged
) USING (artist_id)
"""

CONFUSABLE_ARTIST_GROUPS_SQL = f"""{ENTITY_CTES},
nodes AS (SELECT artist_id, name, lower(nfc_normalize(trim(name, ' '))) AS plain_name FROM profiles),
found AS (SELECT artist_id, hit_id FROM nodes JOIN searches USING (name) WHERE hit_id IN (SELECT artist_id FROM nodes)),
links(source, target) AS MATERIALIZED (
    SELECT a.artist_id, b.artist_id FROM nodes a JOIN nodes b USING (plain_name) WHERE plain_name <> ''
    UNION FROM found UNION SELECT hit_id, artist_id FROM found
)
FROM {_COMPONENTS_SUBQUERY} confusable(artist_id, group_id, group_size) WHERE group_size > 1
"""
