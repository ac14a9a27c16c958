"""Test the catalog, keyed tables, CSV exports, landing zone ingestion and scratch storage."""

import json
import os
import shutil
import time
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tests.helpers import multiset, frame, artist_response, responses, rows, search
from tracklake.sources import scratch
from tracklake.sources.catalog import Catalog
from tracklake.sources.csv_exports import EXPORT_COLUMNS, read_exports, write_export
from tracklake.sources.landing import ingest_landed_files

DAY, NEXT_DAY = date(2025, 6, 1), date(2025, 6, 2)


def folders_read(df):
    return {Path(file).parent for file in df.inputFiles()}


def failing_rows(spark):
    return spark.range(9).where("id < 8 OR boolean(raise_error('cut short'))")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_table_never_appends(spark, catalog, file_format):
    catalog = replace(catalog, file_format=file_format)
    initial_df = catalog.replace_table("bronze", "t", spark.range(3))
    assert initial_df.count() == 3
    catalog.replace_table("bronze", "t", spark.range(5))
    assert catalog.read("bronze", "t").count() == 5
    assert catalog.replace_table(
        "bronze", "t", spark.range(0).toDF("other")
    ).columns == ["other"]
    assert len(catalog.superseded_folders("bronze", "t")) == 2


def test_failed_write_leaves_table_unchanged(spark, catalog):
    catalog.replace_table("bronze", "t", spark.range(3), "first")
    with pytest.raises(SparkRuntimeException, match="cut short"):
        catalog.replace_table("bronze", "t", failing_rows(spark), "second")
    assert catalog.read("bronze", "t").count() == 3
    assert not catalog.resume_table("bronze", "t", "second")
    assert catalog.resume_table("bronze", "t", "first")


def test_new_metastore_discovers_existing_tables(spark, tmp_path):
    location = str(tmp_path / "it's a lake")
    for num_rows in (2, 3):
        Catalog(spark, "before", location).replace_table(
            "silver", "t", spark.range(num_rows)
        )
    assert Catalog(spark, "after", location).read("silver", "t").count() == 3
    with pytest.raises(AnalysisException):
        Catalog(spark, "after", location).read("silver", "absent")


def test_catalog_supports_relative_location(spark, tmp_path):
    catalog = Catalog(spark, "relative", os.path.relpath(tmp_path / "a lake"))
    assert [
        catalog.replace_table("bronze", "t", spark.range(num_rows)).count()
        for num_rows in (2, 3)
    ] == [2, 3]


def test_catalog_rejects_sql_injection_in_name(spark, tmp_path):
    with pytest.raises(ValueError, match="catalog name"):
        Catalog(spark, "x; DROP", str(tmp_path)).qualified("gold", "t")


def make_snapshots(spark, values):
    return frame(
        spark,
        "playlist_snapshots",
        [{"playlist_id": v, "genres": v, "id": v, "name": v} for v in values],
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text(',"\\\r\n \tN#'), min_size=20, max_size=60)
)
@example(
    [
        None,
        "",
        " ",
        '""',
        '"',
        "\\N",
        "null",
        "a\r\nb",
        "\r",
        "\n",
        "\\",
        '\\"',
        "#x",
        " é😀 ",
        "\0",
        "\ufeff",
    ]
)
def test_csv_round_trip_preserves_values(spark, values):
    export_dir = scratch.new_folder(spark, "exports")
    write_export(make_snapshots(spark, values), export_dir, DAY)
    assert rows(read_exports(spark, export_dir)) == multiset(
        *((DAY, value, value, value, value, None) for value in values)
    )


def test_export_overwrites_only_its_date_partition(spark, tmp_path):
    write_export(
        make_snapshots(spark, ["a", "b", "c"]), str(tmp_path), DAY, single_file=True
    )
    write_export(make_snapshots(spark, ["old"]), str(tmp_path), NEXT_DAY)
    write_export(make_snapshots(spark, []), str(tmp_path), NEXT_DAY)
    assert rows(read_exports(spark, str(tmp_path)), "snapshot_date", "id") == multiset(
        (DAY, "a"), (DAY, "b"), (DAY, "c")
    )
    (csv_file,) = tmp_path.glob(f"snapshot_date={DAY}/*.csv")
    assert (
        csv_file.read_text().splitlines()[0] == "playlist_id,genres,id,name,popularity"
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    write_export(make_snapshots(spark, ["old"]), str(tmp_path), DAY)
    failing_df = failing_rows(spark).selectExpr(
        *(f"string(id) AS {column}" for column in EXPORT_COLUMNS)
    )
    with pytest.raises(SparkRuntimeException, match="cut short"):
        write_export(failing_df, str(tmp_path), DAY)
    assert rows(read_exports(spark, str(tmp_path)), "id") == multiset(("old",))


def test_ingestion_loads_files_once_and_quarantines_malformed_lines(spark, tmp_path):
    first = artist_response("a", 'A\n"é"', minute=1 / 60e6)
    second = search("A", status=None)
    third = artist_response("b", "B")
    # Synthetic lines, intentionally malformed.
    malformed_lines = ['{"response_id": 1, "endpo', "{}", '{"response_id": "one"}']
    (tmp_path / "landed").mkdir()

    def write_and_ingest(file_name, records, extra_lines=()):
        (tmp_path / "landed" / file_name).write_text(
            "\n".join(
                [*(json.dumps(r, default=str) for r in records), "", *extra_lines]
            )
        )
        return rows(
            ingest_landed_files(
                spark,
                *(
                    str(tmp_path / subdir)
                    for subdir in ("landed", "table", "quarantine")
                ),
            )
        )

    assert write_and_ingest("1.jsonl", [first, second, first], malformed_lines) == rows(
        responses(spark, first, second)
    )
    (tmp_path / "landed" / "1.jsonl").write_text("A loaded file is never opened again.")
    assert write_and_ingest("2.jsonl", [second, third]) == rows(
        responses(spark, first, second, third)
    )
    assert write_and_ingest("3.jsonl", []) == rows(
        responses(spark, first, second, third)
    )
    assert rows(spark.read.parquet(str(tmp_path / "quarantine")), "line") == multiset(
        *((line,) for line in malformed_lines)
    )


def test_scratch_table_persists_in_checkpoint_dir_until_discarded(spark):
    table = scratch.ScratchTable(spark.range(4), total=F.sum("id"))
    assert (table.rows, table.aggregates["total"]) == (4, 6)
    table_dir = Path(table.frame.inputFiles()[0].removeprefix("file://")).parent
    assert table_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    table.discard()
    assert not table_dir.exists()


def test_scratch_table_counts_each_row_once_after_worker_loss(spark, losing_workers):
    slow_udf = udf(lambda x: time.sleep(0.01) or x, "bigint")
    table = scratch.ScratchTable(
        spark.range(400).repartition("id").select(slow_udf("id").alias("id")),
        total=F.sum("id"),
    )
    assert (table.rows, table.aggregates["total"]) == (400, sum(range(400)))
    assert rows(table.frame) == multiset(*((i,) for i in range(400)))


def test_materialize_step_cleans_up_intermediates_on_success_and_failure(spark):
    source_df = scratch.materialize(spark.range(3))
    app_dir = Path(scratch.new_folder(spark, "unused")).parent
    initial_paths = set(app_dir.iterdir())
    with pytest.raises(AnalysisException, match="missing"):
        scratch.materialize_step(
            lambda: scratch.materialize(source_df).select("missing")
        )
    assert set(app_dir.iterdir()) == initial_paths
    result_table = scratch.materialize_step(
        lambda: scratch.materialize(scratch.materialize(source_df).where("id > 0"))
    )
    assert len(set(app_dir.iterdir()) - initial_paths) == 1
    assert (rows(result_table.frame), source_df.count()) == (multiset((1,), (2,)), 3)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
