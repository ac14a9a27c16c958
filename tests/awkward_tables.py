"""Generate deliberately corrupted input tables with hot keys, nulls, edge-case values, duplicates and shuffled rows."""

from __future__ import annotations

import json
import random
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq

from tracklake.sources.tables import SCHEMAS, table_path

_NON_NULLABLE_COLUMNS = {
    "response_id",
    "endpoint",
    "request_key",
    "fetched_at",
    "landed_at",
    "playlist_id",
    "snapshot_date",
}

# Fraction of rows to overwrite with a single value in each column, to simulate data skew.
_HOT_KEY_FRACTIONS = {
    "raw_playlist_artists": {"playlist_id": 0.3},
    "raw_artists": {"id": 0.02},
    "raw_tracks": {"artist_id": 0.3, "track_id": 0.03},
    "track_audio": {"track_id": 0.3},
    "playlist_snapshots": {"playlist_id": 0.3},
}

# Synthetic test values.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "None",
    "\\N",
    'a,"b"\r\nc\\',
    " é😀 ",
    "-7",
    "+5\t",
    "1e3",
    "2.5",
]
_EDGE_CASE_FLOATS = [float("nan"), float("inf"), float("-inf"), 0.0]


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    rng = random.Random(11)
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist()
        if name == "api_responses":
            rows = list({row["response_id"]: row for row in rows}.values())
            for row in rows:
                with suppress(TypeError, ValueError):
                    row["body"] = json.dumps(
                        _inject_missing_values(json.loads(row["body"]), rng)
                    )
        first_row = dict(rows[0])
        for row in rows:
            for column, fraction in _HOT_KEY_FRACTIONS.get(name, {}).items():
                if rng.random() < fraction:
                    row[column] = first_row[column]
            row.update(
                {
                    column: _corrupt_value(row[column], rng)
                    for column in row
                    if column not in _NON_NULLABLE_COLUMNS
                }
            )
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(target_dir, name)
        )


def _inject_missing_values(json_value, rng: random.Random):
    """Recursively copy a JSON value, randomly dropping fields and setting fields or list entries to null or empty."""

    def corrupt_child(value):
        return (
            rng.choice([None, type(value)()])
            if rng.random() < 0.04
            else _inject_missing_values(value, rng)
        )

    if isinstance(json_value, dict):
        return {
            name: corrupt_child(value)
            for name, value in json_value.items()
            if rng.random() > 0.02
        }
    return (
        [corrupt_child(entry) for entry in json_value]
        if isinstance(json_value, list)
        else json_value
    )


def _corrupt_value(value, rng: random.Random):
    sample = rng.random()
    if sample < 0.01:
        return None
    if sample < 0.02 and isinstance(value, str):
        return rng.choice(_EDGE_CASE_STRINGS)
    if sample < 0.02 and isinstance(value, float):
        return rng.choice(_EDGE_CASE_FLOATS)
    return value
