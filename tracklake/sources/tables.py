"""Schemas and readers for the six input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklake.sources.folders import hadoop_path

# Default as-of date for queries over the input tables.
REPORT_DATE = date(2025, 6, 30)

# By default, file streams ignore files over a week older than the newest, which can skip restored or copied files.
MAX_FILE_AGE = "36500d"

AUDIO_FIELDS = (
    "danceability double, energy double, key int, loudness double, mode int, speechiness double, "
    "acousticness double, instrumentalness double, liveness double, valence double, tempo double, "
    "duration_ms bigint, time_signature int"
)

SCHEMAS = {
    "api_responses": (
        "response_id bigint, endpoint string, request_key string, page_offset int, market string, "
        "status int, body string, fetched_at timestamp, landed_at timestamp"
    ),
    "raw_playlist_artists": (
        "playlist_id string, genres string, id string, name string, popularity string, track_name string"
    ),
    "raw_artists": "id string, name string, genres string, popularity string, followers string, url string",
    "raw_tracks": (
        "artist_id string, track_id string, track_name string, popularity string, album_name string, "
        "release_date string, preview_url string, duration_ms string, external_url string"
    ),
    "track_audio": f"track_id string, {AUDIO_FIELDS}",
    "playlist_snapshots": (
        "playlist_id string, snapshot_date date, genres string, id string, name string, popularity bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the declared schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the responses table as a file stream, so that a backlog is processed in bounded batches."""
    # File streams require a directory or glob, so convert a single file path to a glob matching only that file.
    file_system, jvm_path = hadoop_path(spark, path)
    source_path = f"{path[:-1]}[{path[-1]}]" if file_system.isFile(jvm_path) else path
    # The table may be partitioned by endpoint. Spark puts partition columns last and matches batch columns by position.
    declared_schema = StructType.fromDDL(SCHEMAS["api_responses"])
    read_schema = StructType(
        sorted(declared_schema, key=lambda field: field.name == "endpoint")
    )
    reader = spark.readStream.schema(read_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return (
        reader.option("maxFileAge", MAX_FILE_AGE)
        .parquet(source_path)
        .select(declared_schema.names)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_files(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
