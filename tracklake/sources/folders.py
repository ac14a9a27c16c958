"""Write-once output folders on any Hadoop file system.

Each write attempt uses a unique folder, and only committed writes are visible to readers.
Nothing is overwritten, so readers are unaffected by crashes and retries.
"""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    # Look up the class in one call; chained attribute access costs a Py4J round trip per segment.
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as resolved by Spark readers and writers."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def write_once(
    df: DataFrame,
    parent: str,
    name: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> str:
    """Write a DataFrame to a new folder under ``parent`` and return its path."""
    folder = f"{parent}/{name}.{uuid.uuid4().hex[:12]}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(folder, file_format, partitionBy=partition_by)
    return folder


def list_committed_writes(spark: SparkSession, parent: str) -> dict[str, str]:
    """Map each ``write_once`` name under ``parent`` to the folder of one committed attempt, in sorted order."""
    file_system, pattern = hadoop_path(spark, f"{parent}/*/_SUCCESS")
    folders = sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    )
    return {folder.rpartition(".")[0]: f"{parent}/{folder}" for folder in folders}


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = hadoop_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(status.getPath().getName() for status in statuses)


def write_metadata(spark: SparkSession, folder: str, metadata: Any) -> None:
    """Write JSON metadata to a temporary file, then commit it by renaming it to the next version number."""
    file_system, temp_path = hadoop_path(spark, f"{folder}/draft-{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(json.dumps(metadata).encode())
    _, version_path = hadoop_path(
        spark, f"{folder}/{int(_latest_metadata_file(spark, folder) or 0) + 1:08d}"
    )
    if not file_system.rename(temp_path, version_path):
        raise OSError(f"Could not write {version_path.toString()}")


def read_metadata(spark: SparkSession, folder: str) -> Any:
    """Return the latest metadata written to a folder by ``write_metadata``, or None if there is none."""
    if not (file_name := _latest_metadata_file(spark, folder)):
        return None
    file_system, path = hadoop_path(spark, f"{folder}/{file_name}")
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def _latest_metadata_file(spark: SparkSession, folder: str) -> str | None:
    return max(filter(str.isdigit, list_folder(spark, folder)), default=None)
