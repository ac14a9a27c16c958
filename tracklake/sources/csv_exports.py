"""Dated CSV exports of playlists' artists: ``<folder>/snapshot_date=<date>/*.csv``.

The files follow RFC 4180 and keep every value as it is. Null is an empty field and empty text is ``""``.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, regexp_extract

from tracklake.sources.tables import MAX_FILE_AGE

EXPORT_COLUMNS = ("playlist_id", "genres", "id", "name", "popularity")

# snapshot_date must be last: Spark appends partition columns, and streams match batch columns by position.
_SCHEMA = "playlist_id string, genres string, id string, name string, popularity bigint, snapshot_date date"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The CSV reader substitutes nullValue for empty fields and reads any matching value as null, even if quoted.
# A random sentinel prevents real strings from being read as null.
_READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": uuid.uuid4().hex,
    "mode": "FAILFAST",
}


def write_export(
    artists: DataFrame, folder: str, snapshot_date: date, single_file: bool = False
) -> None:
    """Overwrite one date partition once the new export is complete. A failed run leaves the old export intact.

    ``single_file`` writes in a single task and is only suitable for small exports.
    """
    export_df = artists.select(*EXPORT_COLUMNS)
    observation = Observation()
    snapshot_df = (export_df.repartition(1) if single_file else export_df).withColumn(
        "snapshot_date", lit(snapshot_date)
    )
    writer = snapshot_df.observe(
        observation, count("*").alias("rows")
    ).write.partitionBy("snapshot_date")
    writer.options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic").csv(
        folder, mode="overwrite"
    )
    if not observation.get["rows"]:
        # Dynamic overwrite only replaces partitions that receive rows, so write the empty partition explicitly.
        partition_path = f"{folder}/snapshot_date={snapshot_date.isoformat()}"
        export_df.limit(0).write.options(**WRITE_OPTIONS).csv(
            partition_path, mode="overwrite"
        )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports, deriving ``snapshot_date`` from the partition path."""
    exports = spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).csv(folder)
    return exports.select("snapshot_date", *EXPORT_COLUMNS)


def stream_exports(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream export files as they arrive, deriving ``snapshot_date`` from the partition path.

    ``attempt`` is the UUID that Spark includes in every file name of a write, or empty if the name does not
    match that pattern. ``exported_at`` is the file modification time.
    """
    reader = spark.readStream.schema(_SCHEMA).options(
        **_READ_OPTIONS, maxFileAge=MAX_FILE_AGE
    )
    attempt_id = regexp_extract(
        "_metadata.file_name", r"^part-\d+-([0-9a-f-]{36})", 1
    ).alias("attempt")
    exported_at = col("_metadata.file_modification_time").alias("exported_at")
    exports = reader.option("maxFilesPerTrigger", files_per_batch).csv(folder)
    return exports.select("snapshot_date", *EXPORT_COLUMNS, attempt_id, exported_at)
