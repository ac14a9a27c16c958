"""Decode, validate and deduplicate landed responses from the catalog web API.

A response is *ok* if its status is 200 and its body is a single complete JSON object matching the endpoint's
schema. A request's *current* response is its latest ok response.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tracklake.operators.picking import last_per_key
from tracklake.session import setting
from tracklake.sources.scratch import ScratchFolder
from tracklake.sources.tables import AUDIO_FIELDS

PLAYLIST_TRACKS = "playlist_tracks"
ARTIST = "artist"
SEARCH = "search"
TOP_TRACKS = "top_tracks"
AUDIO_FEATURES = "audio_features"

# Fields parsed from each endpoint's response body; all others are ignored.
PAYLOAD_SCHEMAS = {
    PLAYLIST_TRACKS: "total int, items array<struct<track struct<name string, artists array<struct<id string>>>>>",
    ARTIST: (
        "id string, name string, popularity bigint, genres array<string>, followers struct<total bigint>, "
        "external_urls struct<spotify string>"
    ),
    SEARCH: "artists struct<items array<struct<id string>>>",
    TOP_TRACKS: (
        "tracks array<struct<id string, name string, popularity bigint, "
        "album struct<name string, release_date string>, preview_url string, duration_ms bigint, "
        "external_urls struct<spotify string>>>"
    ),
    AUDIO_FEATURES: f"audio_features array<struct<id string, {AUDIO_FIELDS}>>",
}

# Per-endpoint columns that, together with request_key, uniquely identify a request.
_REQUEST_PARAMETERS = {PLAYLIST_TRACKS: ["page_offset"], TOP_TRACKS: ["market"]}

# Sort key that orders responses to the same request from oldest to newest.
RECENCY_COLUMNS = ("fetched_at", "response_id")
RECENCY_FIELDS = "fetched_at timestamp, response_id bigint"

_STRICT_JSON_OPTIONS = "map('columnNameOfCorruptRecord', 'corrupt', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Randomized so that a response body cannot spoof the sentinel field.
END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Columns added by ``decoded_once``: one payload column per endpoint and two partition columns.
_PAYLOAD_COLUMNS = {endpoint: f"_{endpoint}_payload" for endpoint in PAYLOAD_SCHEMAS}
_PAYLOAD_OF = "_payload_of"
_IS_REJECTED = "_is_rejected"


def _decode_body_sql(schema_ddl: str) -> str:
    """Build SQL for a single-element array holding the parsed payload, which is null unless the response is ok.

    Spark evaluates an array element only once, which avoids reparsing the body for each field a filter uses.
    The JSON parser stops after the first value, so the body is wrapped in a JSON array with a trailing sentinel,
    which is the second element only if the body is exactly one value. The parser also coerces any value to a
    string, so string fields are read as variants to preserve their original type.
    """
    schema = StructType.fromDDL(schema_ddl)
    element_type = StructType(
        [*_strings_to_variants(schema), StructField(END_SENTINEL, BooleanType())]
    ).simpleString()
    wrapped = f"""IF(status = 200, concat('{{"{END_SENTINEL}":[', body, ',{{"{END_SENTINEL}":true}}]}}'), NULL)"""
    parsed = f"from_json({wrapped}, '{END_SENTINEL} array<{element_type}>, corrupt string', {_STRICT_JSON_OPTIONS})"
    body, sentinel = (f"get(parsed.{END_SENTINEL}, {index})" for index in (0, 1))
    is_complete = (
        f"parsed.corrupt IS NULL AND {sentinel}.{END_SENTINEL} AND {body} IS NOT NULL"
    )
    is_valid = " AND ".join([is_complete, *_string_type_checks(body, schema)])
    values = ", ".join(f"{body}.{name}" for name in schema.names)
    return f"transform(array({parsed}), parsed -> IF({is_valid}, CAST(struct({values}) AS struct<{schema_ddl}>), NULL))"


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_to_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _string_type_checks(expr: str, data_type: DataType) -> list[str]:
    """Build SQL predicates checking that every field of ``expr`` declared as a string holds a string or null."""
    if isinstance(data_type, StructType):
        return [
            check
            for field in data_type
            for check in _string_type_checks(f"{expr}.{field.name}", field.dataType)
        ]
    if isinstance(data_type, ArrayType):
        checks = " AND ".join(_string_type_checks("entry", data_type.elementType))
        return [f"forall({expr}, entry -> {checks}) IS NOT FALSE"] if checks else []
    if isinstance(data_type, StringType):
        return [f"(schema_of_variant({expr}) IN ('STRING', 'VOID')) IS NOT FALSE"]
    return []


def _payload_sql(responses: DataFrame, endpoint: str) -> str:
    """Build an endpoint's payload SQL like ``_decode_body_sql``, reusing the decoded column if present."""
    column = _PAYLOAD_COLUMNS[endpoint]
    return (
        f"array({column})"
        if column in responses.columns
        else _decode_body_sql(PAYLOAD_SCHEMAS[endpoint])
    )


def parse_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's responses with the body decoded into ``payload``, which is null unless they are ok."""
    endpoint_df = responses.where(
        f"endpoint = '{endpoint}' AND request_key IS NOT NULL"
    )
    return endpoint_df.selectExpr(
        "*", f"explode({_payload_sql(responses, endpoint)}) AS payload"
    )


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's ok responses, with ``payload`` in place of ``body``."""
    prefilter = (
        f"{_PAYLOAD_OF} = '{endpoint}'"
        if _PAYLOAD_OF in responses.columns
        else "status = 200"
    )
    return (
        parse_responses(responses.where(prefilter), endpoint)
        .where("payload IS NOT NULL")
        .drop("body")
    )


def current_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the latest ok response per request, with its key columns, ``RECENCY_COLUMNS`` and ``payload``."""
    key_columns = ["request_key", *_REQUEST_PARAMETERS.get(endpoint, [])]
    return last_per_key(
        ok_responses(responses, endpoint),
        key_columns,
        RECENCY_COLUMNS,
        [*RECENCY_COLUMNS, "payload"],
    )


def request_identity() -> Column:
    """Build a null-safe composite key that identifies a request across all endpoints."""
    parameters = [
        when(col("endpoint") == endpoint, col(name)).alias(name)
        for endpoint, names in _REQUEST_PARAMETERS.items()
        for name in names
    ]
    return struct("endpoint", "request_key", *parameters)


def failure_reason(
    body_error_sql: str = "IF(payload IS NULL, 'malformed_body', NULL)",
) -> Column:
    """Return the failure reason, or null for an ok response. ``body_error_sql`` validates HTTP 200 bodies."""
    return F.expr(
        f"CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error' ELSE {body_error_sql} END"
    )


def with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for usable responses. Covers all endpoints in one pass with no shuffle."""

    def build_error_sql(payload_sql: str, if_valid: str = "NULL") -> str:
        return f"transform({payload_sql}, payload -> IF(payload IS NULL, 'malformed_body', {if_valid}))[0]"

    error_exprs = {
        endpoint: build_error_sql(_payload_sql(responses, endpoint))
        for endpoint in PAYLOAD_SCHEMAS
    }
    error_exprs[SEARCH] = build_error_sql(
        _payload_sql(responses, SEARCH),
        "IF(size(payload.artists.items) > 0, NULL, 'no_search_hit')",
    )
    when_clauses = " ".join(
        f"WHEN '{endpoint}' THEN {sql}" for endpoint, sql in error_exprs.items()
    )
    fallback_sql = build_error_sql(_decode_body_sql(f"not_{END_SENTINEL} boolean"))
    return responses.withColumn(
        "reason",
        failure_reason(f"CASE endpoint {when_clauses} ELSE {fallback_sql} END"),
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated failed calls, malformed responses and empty searches, with their body and ``reason``."""
    if _IS_REJECTED in responses.columns:
        rejected_df = responses.where(_IS_REJECTED).drop(
            _PAYLOAD_OF, _IS_REJECTED, *_PAYLOAD_COLUMNS.values()
        )
    else:
        rejected_df = with_rejection_reason(responses).where("reason IS NOT NULL")
    return rejected_df.dropDuplicates(["response_id"])


@contextmanager
def decoded_once(
    responses: DataFrame, wanted: Mapping[str, Column]
) -> Iterator[DataFrame]:
    """Decode and validate all responses in one scan, yielding an intermediate table that is deleted on exit.

    Pass it to ``ok_responses``, ``current_responses`` or ``rejected_responses`` instead of the raw responses
    so that each reads only the partitions it needs. ``wanted`` maps each endpoint to a predicate selecting the
    ok responses whose payloads to keep; other payloads are dropped. Rejected responses are kept in full.
    """
    payloads = {
        _PAYLOAD_COLUMNS[endpoint]: when(
            col("endpoint") == endpoint,
            F.expr(_decode_body_sql(PAYLOAD_SCHEMAS[endpoint]))[0],
        )
        for endpoint in wanted
    }
    filtered_payloads = {
        column: when(condition, col(column))
        for column, condition in zip(payloads, wanted.values())
    }
    payload_endpoint = coalesce(
        *(
            when(isnotnull(payload), col("endpoint"))
            for payload in filtered_payloads.values()
        )
    )
    is_rejected = isnotnull("reason")
    decoded_df = with_rejection_reason(responses.withColumns(payloads)).withColumns(
        {
            **filtered_payloads,
            "body": when(is_rejected, col("body")),
            _PAYLOAD_OF: payload_endpoint,
            _IS_REJECTED: is_rejected,
        }
    )
    spark = responses.sparkSession
    folder = ScratchFolder(spark, "responses")
    try:
        path = f"{folder.path}/rows"
        max_partitions = 2 * (len(wanted) + 1)
        # IDs, names and URLs have high cardinality, so dictionary encoding would waste time and memory.
        writer = decoded_df.write.option("parquet.enable.dictionary", "false")
        # Keep a writer open per output partition so that tasks can skip sorting payloads before writing.
        with setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(max_partitions + 1)
        ):
            writer.parquet(
                path, partitionBy=[_PAYLOAD_OF, _IS_REJECTED], compression="zstd"
            )
        # Downstream readers do sort payloads. Reading one file per task limits each sort to one input split.
        with setting(
            spark,
            "spark.sql.files.openCostInBytes",
            spark.conf.get("spark.sql.files.maxPartitionBytes"),
        ):
            yield spark.read.schema(decoded_df.schema).parquet(path)
    finally:
        folder.discard()
