"""Helpers for building test inputs and comparing results. All artists, tracks and responses are synthetic."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import count

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.sources.tables import SCHEMAS, table_path

START = datetime(2025, 6, 1, tzinfo=UTC)

_response_ids = count(1)


def at(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def make_response(endpoint: str, key: str, body, minute: float = 0, **fields) -> dict:
    """Build an ``api_responses`` record, serializing ``body`` as JSON if it is a dict."""
    return {
        "response_id": next(_response_ids),
        "endpoint": endpoint,
        "request_key": key,
        "status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "fetched_at": at(minute),
        "landed_at": at(minute),
        **fields,
    }


def playlist_page_response(
    playlist_id: str,
    offset: int | None,
    total: int | None,
    tracks: dict[str, list],
    **fields,
) -> dict:
    """Build a playlist page response from a mapping of track names to artist IDs."""
    items = [
        {"track": {"name": name, "artists": [{"id": i} for i in ids]}}
        for name, ids in tracks.items()
    ]
    return make_response(
        "playlist_tracks",
        playlist_id,
        {"total": total, "items": items},
        page_offset=offset,
        **fields,
    )


def artist_response(
    artist_id: str,
    name: str | None,
    popularity=50,
    genres=("pop",),
    followers=10,
    **fields,
) -> dict:
    body = {
        "id": artist_id,
        "name": name,
        "popularity": popularity,
        "genres": genres,
        "followers": {"total": followers},
    }
    return make_response("artist", artist_id, body, **fields)


def search(name: str, *hits: str | None, **fields) -> dict:
    return make_response(
        "search", name, {"artists": {"items": [{"id": hit} for hit in hits]}}, **fields
    )


def top_tracks_response(
    artist_id: str, popularities: dict, market: str = "BR", **fields
) -> dict:
    album = {"name": "Album", "release_date": "2025-06-01"}
    tracks = [
        {"id": track_id, "popularity": score, "album": album}
        for track_id, score in popularities.items()
    ]
    return make_response(
        "top_tracks", artist_id, {"tracks": tracks}, market=market, **fields
    )


def arrow_table(schema: str, records: list) -> pa.Table:
    """Build an Arrow table from a DDL schema and a list of tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark: SparkSession, schema: str, records: list) -> DataFrame:
    """Create a DataFrame from records. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), records))


def responses(spark: SparkSession, *calls: dict) -> DataFrame:
    return frame(spark, "api_responses", list(calls))


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, with timestamps in UTC."""
    return Counter(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def executed_operators(df: DataFrame) -> list:
    """Run a query and return the operators of its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    return nodes


def shuffled_bytes(df: DataFrame) -> int:
    """Run a query and return its total uncompressed shuffle size in bytes."""
    shuffles = (
        node for node in executed_operators(df) if node.nodeName() == "Exchange"
    )
    return sum(shuffle.metrics().apply("dataSize").value() for shuffle in shuffles)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def multiset(*expected: tuple) -> Counter:
    return Counter(expected)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        *(sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)),
        strict=True,
    ):
        assert all(map(_values_match, got, wanted)), f"{got} differs from {wanted}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> list:
    return sorted(
        (isinstance(value, float), index, value is not None, value)
        for index, value in enumerate(row)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted and type(got) is type(wanted)
