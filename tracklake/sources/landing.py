"""Ingest the crawler's JSON Lines files from the landing folder into the responses table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, from_json, inline, when
from pyspark.sql.types import StructType

from tracklake.sources.folders import qualify_path, hadoop_path
from tracklake.sources.scratch import ScratchTable
from tracklake.sources.tables import MAX_FILE_AGE, SCHEMAS

_RESPONSE_SCHEMA = SCHEMAS["api_responses"]
_QUARANTINE_SCHEMA = "file string, line string"

# A record without these fields cannot be deduplicated, routed or ordered.
_REQUIRED_COLUMNS = (
    "response_id",
    "endpoint",
    "request_key",
    "fetched_at",
    "landed_at",
)


def stream_landed_lines(
    spark: SparkSession, landing_folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream non-blank lines as parsed responses. ``file`` and ``line`` are set only for malformed records."""
    reader = spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )
    lines = reader.text(landing_folder, recursiveFileLookup=True).select(
        "value", "_metadata.file_path"
    )
    record = from_json(
        "value",
        f"{_RESPONSE_SCHEMA}, corrupt string",
        {"columnNameOfCorruptRecord": "corrupt"},
    )
    is_malformed = expr(
        " OR ".join(
            [
                "corrupt IS NOT NULL",
                *(f"{field} IS NULL" for field in _REQUIRED_COLUMNS),
            ]
        )
    )
    return (
        lines.where("trim(value) <> ''")
        .select("*", inline(array(record)))
        .withColumns(
            {
                "file": when(is_malformed, col("file_path")),
                "line": when(is_malformed, col("value")),
            }
        )
        .drop("value", "file_path", "corrupt")
    )


def ingest_landed_files(
    spark: SparkSession, landing_folder: str, table_folder: str, quarantine_folder: str
) -> DataFrame:
    """Append new responses to the table, quarantine malformed lines and return the table.

    A checkpoint in the table folder tracks ingested files. Only new files are read, so each file must be
    complete when it lands. Writes to both the table and the quarantine are idempotent, so a failed load is
    safe to retry. The table is partitioned by endpoint because every extraction filters on it.
    """
    source_id = hashlib.sha256(
        qualify_path(spark, landing_folder).encode()
    ).hexdigest()[:16]
    writer = stream_landed_lines(spark, landing_folder).writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: _append_batch(batch_df, table_folder, quarantine_folder)
    )
    writer.start(
        checkpointLocation=f"{table_folder}/_loaded/{source_id}"
    ).awaitTermination()
    return _read_or_empty(spark, table_folder, _RESPONSE_SCHEMA).select(
        StructType.fromDDL(_RESPONSE_SCHEMA).names
    )


def _append_batch(
    batch_df: DataFrame, table_folder: str, quarantine_folder: str
) -> None:
    spark = batch_df.sparkSession
    id_range = array(F.min("response_id"), F.max("response_id"))
    with ScratchTable(batch_df, unreadable=count("line"), ids=id_range) as staged:
        if staged.aggregates["unreadable"]:
            malformed_df = (
                staged.frame.where("line IS NOT NULL").select("file", "line").distinct()
            )
            malformed_df.exceptAll(
                _read_or_empty(spark, quarantine_folder, _QUARANTINE_SCHEMA)
            ).write.parquet(quarantine_folder, "append")
        valid_df = (
            staged.frame.where("line IS NULL")
            .drop("file", "line")
            .dropDuplicates(["response_id"])
        )
        # IDs increase over time, so the range filter lets the scan skip most of a large table.
        existing_df = _read_or_empty(spark, table_folder, _RESPONSE_SCHEMA).where(
            col("response_id").between(*staged.aggregates["ids"])
        )
        valid_df.join(existing_df, "response_id", "left_anti").write.parquet(
            table_folder, "append", "endpoint"
        )


def _read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist yet."""
    file_system, path = hadoop_path(spark, folder)
    return spark.read.schema(schema).parquet(
        *([folder] if file_system.exists(path) else [])
    )
