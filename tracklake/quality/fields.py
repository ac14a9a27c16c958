"""Profile each endpoint's fields and types over time to detect schema drift that fixed-schema parsing hides."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from tracklake.operators.joins import lookup_join
from tracklake.session import setting
from tracklake.sources.scratch import materialize

_ROOT_PATH = "$"

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

# As in every other job, a body that Spark cannot parse (e.g. nested 1,000 levels deep) is treated as malformed.
# The json_array_length scan checks every parser limit except string length, which only a huge body can exceed.
_MAX_STRING_LENGTH = 20_000_000
_IS_VALID_JSON = f"""json_array_length(concat('[', body, ']')) = 1
    AND (octet_length(body) <= {_MAX_STRING_LENGTH} OR try_parse_json(body) IS NOT NULL)"""

# Timestamps are in epoch microseconds.
_BATCH_COUNTS_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("endpoint", "path", "json_type")),
        *(
            (name, pa.int64())
            for name in ("occurrences", "responses", "first_fetch", "last_fetch")
        ),
    ]
)


def audit_fields(responses: DataFrame) -> DataFrame:
    """Return occurrence and response counts and the fetch time range per endpoint, ``path`` and ``json_type``.

    Every successful response whose body is exactly one JSON object counts once, whether or not it matches the
    endpoint's schema. Paths look like ``$.items[].track.name``; for duplicate keys, the last value is used.
    """
    with (
        setting(responses.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"),
        # Each task holds one batch of bodies in memory, so limit batches by bytes as well as by row count.
        setting(
            responses.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
        ),
    ):
        field_counts = materialize(_count_field_values(responses))
    totals = field_counts.where(col("path") == _ROOT_PATH).select(
        "endpoint", col("responses").alias("read")
    )
    with_totals = field_counts.where(col("path") != _ROOT_PATH).join(totals, "endpoint")
    return with_totals.withColumn(
        "response_share", col("responses") / col("read")
    ).drop("read")


def _count_field_values(responses: DataFrame) -> DataFrame:
    """Aggregate field statistics, including root path rows but not ``response_share``.

    Bodies are traversed in Python because SQL would copy the variant again at every nesting level.
    """
    calls = responses.where("status = 200").select(
        "response_id", "endpoint", "fetched_at", "body"
    )
    bodies = _deduplicate_responses(calls).selectExpr(
        "endpoint",
        "unix_micros(fetched_at) AS fetched",
        f"IF({_IS_VALID_JSON}, binary(body), NULL) AS body",
    )
    counts = bodies.mapInArrow(_count_batches, from_arrow_schema(_BATCH_COUNTS_SCHEMA))
    return counts.groupBy("endpoint", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("responses").alias("responses"),
        timestamp_micros(F.min("first_fetch")).alias("first_fetched_at"),
        timestamp_micros(F.max("last_fetch")).alias("last_fetched_at"),
    )


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates by endpoint, path and type for each batch of deduplicated responses."""
    for batch in batches:
        fetch_times, counts = batch["fetched"].to_pylist(), []
        for field, row_indices in _row_indices_by_field(batch).items():
            distinct_rows = set(row_indices)
            times = [
                fetch_times[row]
                for row in distinct_rows
                if fetch_times[row] is not None
            ]
            counts.append(
                (
                    *field,
                    len(row_indices),
                    len(distinct_rows),
                    min(times, default=None),
                    max(times, default=None),
                )
            )
        if counts:
            yield pa.record_batch(list(zip(*counts, strict=True)), _BATCH_COUNTS_SCHEMA)


def _row_indices_by_field(batch: pa.RecordBatch) -> dict[tuple, list[int]]:
    """Map each (endpoint, path, JSON type) to its row indices in the batch, with one entry per occurrence."""
    paths_by_endpoint = defaultdict(lambda: defaultdict(list))
    for row, (endpoint, body) in enumerate(
        zip(batch["endpoint"].to_pylist(), batch["body"].to_pylist(), strict=True)
    ):
        if (document := _parse_json_object(body)) is not None:
            _collect_json_paths(document, row, paths_by_endpoint[endpoint])
    rows_by_field = defaultdict(list)
    for endpoint, rows_by_path in paths_by_endpoint.items():
        for (path, value_type), row_indices in rows_by_path.items():
            # A key may contain an escaped lone surrogate, which cannot be encoded as UTF-8.
            rows_by_field[
                endpoint, path.encode(errors="replace"), _JSON_TYPES[value_type]
            ] += row_indices
    return rows_by_field


def _parse_json_object(body: bytes | None) -> dict | None:
    """Parse the body, returning ``None`` unless it is exactly one JSON object."""
    try:
        document = json.loads(body.decode(errors="replace")) if body else None
    except json.JSONDecodeError:
        return None
    return document if isinstance(document, dict) else None


def _collect_json_paths(
    document: dict, row: int, rows_by_path: dict[tuple[str, type], list[int]]
) -> None:
    """Append ``row`` to ``rows_by_path`` under the path and type of the document and of every nested value."""
    rows_by_path[_ROOT_PATH, dict].append(row)
    stack = [(_ROOT_PATH, document)]
    while stack:
        parent, container = stack.pop()
        is_object = type(container) is dict
        for key, value in container.items() if is_object else enumerate(container):
            path = f"{parent}.{key}" if is_object else f"{parent}[]"
            value_type = type(value)
            rows_by_path[path, value_type].append(row)
            if value_type is dict or value_type is list:
                stack.append((path, value))


def _deduplicate_responses(calls: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Duplicate IDs are found first, so only those rows' bodies are sorted."""
    duplicate_ids = calls.groupBy("response_id").count().where("count > 1")
    flagged = lookup_join(
        calls, duplicate_ids.hint("shuffle_hash"), "response_id", "left"
    )
    is_unique = expr("coalesce(count, IF(response_id IS NULL, 0, 1)) = 1")
    return (
        flagged.where(is_unique)
        .unionByName(flagged.where(~is_unique).dropDuplicates(["response_id"]))
        .drop("count")
    )
