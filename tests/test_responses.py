import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from tests.helpers import (
    at,
    multiset,
    make_response,
    executed_operators,
    playlist_page_response,
    artist_response,
    responses,
    rows,
    search,
    top_tracks_response,
)
from tracklake.layers.bronze import endpoint_filters
from tracklake.quality import fields
from tracklake.quality.fields import audit_fields
from tracklake.sources.responses import (
    current_responses,
    decoded_once,
    ok_responses,
    rejected_responses,
)

# Synthetic response bodies, intentionally malformed.
MALFORMED = [
    None,
    "",
    " ",
    "null",
    "5",
    "[{}]",
    "<html></html>",
    '{"id": "a"',
    '{"id": "a"} trailing',
    '{"id": "a"}}',
    '{"id": "a"}{"id": "b"}',
    "{'id': 'a'}",
    '{"popularity": "high"}',
    '{"popularity": 7.5}',
    '{"genres": "pop"}',
    '{"followers": {"total": "many"}}',
    '{"name":"A"},"x":1',
    '{"name":"A"},"complete":true} <html>',
    '{"name":"A"},"payload":{"name":"B"}',
    '{"name":"A"},{"name":"B"}',
    '{"name":"A"}],"x":[{}',
    '{"name":{"x":1}}',
    '{"name":7}',
    '{"genres":[{"a":1},3]}',
    '{"external_urls":{"spotify":true}}',
]
WELL_FORMED = [
    "{}",
    ' {"id": null}\n',
    '{"extra": [1, {"corrupt": "x"}], "complete": false}',
    '{"name": "{}", "id": "7", "genres": [null, ""]}',
]


def test_ok_responses_require_valid_json_objects_matching_schema(spark, any_ansi_mode):
    responses_df = responses(
        spark,
        *(
            make_response("artist", repr(body), body)
            for body in MALFORMED + WELL_FORMED
        ),
    )
    assert rows(ok_responses(responses_df, "artist"), "request_key") == multiset(
        *((repr(body),) for body in WELL_FORMED)
    )
    assert rows(rejected_responses(responses_df), "body", "reason") == multiset(
        *((body, "malformed_body") for body in MALFORMED)
    )


def test_rejected_responses_are_deduplicated_and_report_first_matching_reason(spark):
    throttled_record = artist_response("throttled", "A", status=429)
    responses_df = responses(
        spark,
        throttled_record,
        throttled_record,
        artist_response("throttled", "A"),
        make_response("search", "lost", None, status=None),
        search("nobody"),
        make_response("search", "bare", {}),
        search("hit without id", None),
        make_response("albums", "unknown and fine", {}),
        make_response("albums", "unknown and broken", "{"),
    )
    assert rows(rejected_responses(responses_df), "request_key", "reason") == multiset(
        ("throttled", "http_error"),
        ("lost", "no_response"),
        ("nobody", "no_search_hit"),
        ("bare", "no_search_hit"),
        ("unknown and broken", "malformed_body"),
    )


@pytest.mark.parametrize("order", [1, -1])
def test_current_responses_select_latest_ok_response(spark, order):
    records = [
        artist_response("a", "Tied", minute=5),
        artist_response("a", "Tied, later id", minute=5, market="US"),
        artist_response("a", "Older", minute=4),
        artist_response("a", "Failed", minute=6, status=500),
        *(make_response("artist", "a", body, minute=7) for body in MALFORMED),
    ]
    current_df = current_responses(responses(spark, *records[::order]), "artist")
    assert rows(current_df, "payload.name") == multiset(("Tied, later id",))


def test_current_responses_are_deduplicated_per_market(spark):
    responses_df = responses(
        spark,
        top_tracks_response("a", {}),
        top_tracks_response("a", {}, market="US"),
        top_tracks_response("a", {}),
    )
    assert rows(current_responses(responses_df, "top_tracks"), "market") == multiset(
        ("BR",), ("US",)
    )


def test_decoded_once_preserves_current_and_rejected_responses(spark, any_ansi_mode):
    filters = endpoint_filters("BR")
    endpoints = [*filters, "audio_features", "albums", "ARTIST", "", None]
    records = [
        *(
            make_response(endpoint, repr(body), body, market="BR")
            for endpoint in endpoints
            for body in MALFORMED + WELL_FORMED
        ),
        *(
            playlist_page_response("p", offset, None, {"Song": ["a", None, ""]})
            for offset in (0, None)
        ),
        *(
            artist_response(key, None, status=status)
            for key in ("a", "", None)
            for status in (200, 500, None)
        ),
        *(
            top_tracks_response("a", {"t": score}, market=market)
            for market in ("BR", "US", None)
            for score in (1, "high")
        ),
        search("Ana", "a"),
        search("Ana", minute=1),
    ]
    responses_df = responses(spark, *records, *records[::3])
    with decoded_once(responses_df, filters) as decoded_df:
        assert (
            rejected_responses(decoded_df).dtypes
            == rejected_responses(responses_df).dtypes
        )
        assert rows(rejected_responses(decoded_df)) == rows(
            rejected_responses(responses_df)
        )
        for endpoint, condition in filters.items():
            actual_df, expected_df = (
                current_responses(df, endpoint)
                for df in (decoded_df, responses_df.where(condition))
            )
            assert sorted(map(repr, actual_df.collect())) == sorted(
                map(repr, expected_df.collect())
            )


def test_decoded_once_prunes_partitions_preserves_splits_and_cleans_up(spark):
    num_splits = 2 * spark.sparkContext.defaultParallelism
    records = [
        *(artist_response(f"a{i}", "Ana") for i in range(8 * num_splits)),
        search("Ana", "a0"),
        search("Bia"),
    ]
    with decoded_once(
        responses(spark, *records).repartition(num_splits), endpoint_filters("BR")
    ) as decoded_df:
        for result_df, expected_count in [
            (ok_responses(decoded_df, "search"), 2),
            (rejected_responses(decoded_df), 1),
        ]:
            scans = [
                operator
                for operator in executed_operators(result_df)
                if operator.nodeName().startswith("Scan")
            ]
            assert [
                scan.metrics().apply("numOutputRows").value() for scan in scans
            ] == [expected_count]
            assert (
                "from_json"
                not in result_df._jdf.queryExecution().executedPlan().toString()
            )
        files = [Path(urlparse(uri).path) for uri in decoded_df.inputFiles()]
        assert all(file.exists() for file in files)
        assert ok_responses(decoded_df, "artist").rdd.getNumPartitions() == sum(
            "=artist" in str(file) for file in files
        )
    assert not any(file.exists() for file in files)


def test_field_audit_reports_every_value_in_valid_json_objects(spark, any_ansi_mode):
    valid_bodies = [
        '{"a": 1, "a": [[null, 2.5, {}], "1"], "\\u0062.c": true}',
        '{"b": {"c": false}}',
        "{}",
    ]
    records = [
        make_response("artist", "key", body)
        for body in [*valid_bodies, "{} x", "{},1", "[]", None]
    ]
    audit_df = audit_fields(
        responses(
            spark,
            *records,
            records[0],
            make_response("artist", "key", {"lost": 1}, status=500),
        )
    )
    assert rows(
        audit_df, "path", "json_type", "occurrences", "response_share"
    ) == multiset(
        ("$.a", "array", 1, 1 / 3),
        ("$.a[]", "array", 1, 1 / 3),
        ("$.a[]", "string", 1, 1 / 3),
        *(
            ("$.a[][]", json_type, 1, 1 / 3)
            for json_type in ("null", "number", "object")
        ),
        ("$.b", "object", 1, 1 / 3),
        ("$.b.c", "boolean", 2, 2 / 3),
    )


def test_field_audit_does_not_group_by_response_and_path(spark, stored_frames):
    records = [make_response("artist", "key", {"a b": [1, 2, 3]}) for _ in range(2)]
    audit_df = audit_fields(responses(spark, *records, records[0], records[0]))
    assert rows(audit_df, "path", "occurrences", "responses") == multiset(
        ("$.a b", 2, 2), ("$.a b[]", 6, 2)
    )
    grouping_keys = [
        keys
        for _, plan in stored_frames
        for keys in re.findall(r"Aggregate\(keys?=\[(.*?)]", plan)
    ]
    assert grouping_keys
    assert not [keys for keys in grouping_keys if "response_id" in keys and "," in keys]


def test_field_audit_does_not_explode_values(spark, stored_frames):
    audit_df = audit_fields(
        responses(spark, make_response("artist", "key", {"a": [{"b": 1}, {"b": 2.5}]}))
    )
    assert rows(
        audit_df.where("json_type = 'number'"), "path", "occurrences", "responses"
    ) == multiset(("$.a[].b", 2, 1))
    assert ["Generate" in plan for _, plan in stored_frames] == [False]


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_field_audit_aggregates_across_batches_with_nulls_and_duplicates(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    records = [
        make_response("artist", "key", {"a": 1}, minute=1),
        make_response("artist", None, {"a": 2}, minute=3, response_id=None),
        make_response("artist", "key", {"a": 3, "b": 4}, fetched_at=None),
        make_response("artist", "key", {}, minute=4),
        make_response("artist", "key", None, minute=5),
        make_response("search", "key", {"a": 5}, minute=6),
        make_response(None, "key", {"a": 6}),
    ]
    assert rows(audit_fields(responses(spark, *records, *records[1:]))) == multiset(
        ("artist", "$.a", "number", 3, 3, at(1), at(3), 3 / 4),
        ("artist", "$.b", "number", 1, 1, None, None, 1 / 4),
        ("search", "$.a", "number", 1, 1, at(6), at(6), 1.0),
    )
    assert rows(audit_fields(responses(spark))) == multiset()


def test_field_audit_limits_batch_size_for_large_bodies(spark, configure, monkeypatch):
    def report_batch_sizes(batches):
        for batch in batches:
            counts = [
                ("artist", path, "object", 1, 1, 0, 0)
                for path in ("$", str(batch.num_rows))
            ]
            yield pa.record_batch(list(zip(*counts, strict=True)), schema)

    schema = fields._BATCH_COUNTS_SCHEMA
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(fields, "_count_batches", report_batch_sizes)
    audit_df = audit_fields(
        responses(
            spark,
            *(make_response("artist", "key", {"a": "x" * 2**20}) for _ in range(12)),
        )
    )
    assert max(int(row.path) for row in audit_df.collect()) <= 4


def test_field_audit_accepts_same_bodies_as_spark_json_parser(spark):
    def make_nested_json(depth):
        return '{"a":' * depth + "1" + "}" * depth

    # Synthetic response bodies, intentionally malformed or oversized.
    invalid_bodies = [
        "",
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": "\t"}',
        "\ufeff{}",
        "{}]",
        make_nested_json(1000),
        f'{{"a":{"1" * 1001}}}',
    ]
    records = [
        make_response("artist", "key", body)
        for body in [*invalid_bodies, '{"\\ud800": 1e999, "": 0}']
    ]
    audit_df = audit_fields(
        responses(
            spark, *records, make_response("search", "key", make_nested_json(999))
        )
    )
    assert rows(
        audit_df.where("endpoint = 'artist'"), "path", "response_share"
    ) == multiset(("$.?", 1.0), ("$.", 1.0))
    assert audit_df.where("endpoint = 'search'").count() == 999
