"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table survives the loss of any executor. Unlike a checkpoint it can also be read one column at a
time, and it gives the planner a true size, so later joins broadcast only what is known to be small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tracklake.session import setting
from tracklake.sources.folders import hadoop_path

_step_folders: ContextVar[list[ScratchFolder]] = ContextVar("folders_of_step")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    return f"{shared_folder(spark)}/tracklake-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary folder for intermediate files, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.path = new_folder(spark, label)
        self._file_system, self._made = hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)
        _step_folders.get([]).append(self)

    def discard(self) -> None:
        """Delete the folder immediately. This operation is idempotent."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. ``compression`` overrides the session's Parquet codec."""
    return _store(frame, ScratchFolder(frame.sparkSession, "table"), compression)


class ScratchTable:
    """A materialized DataFrame with its row count and optional aggregates, collected during the write."""

    def __init__(self, frame: DataFrame, **aggregates: Column) -> None:
        observation = Observation()
        agg_exprs = [column.alias(name) for name, column in aggregates.items()]
        self._folder = ScratchFolder(frame.sparkSession, "table")
        self.frame = _store(
            frame.observe(observation, count("*").alias("rows"), *agg_exprs),
            self._folder,
        )
        self.aggregates: dict[str, Any] = observation.get
        self.rows: int = self.aggregates["rows"]

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the table's files. Call this only when ``frame`` is no longer needed."""
        self._folder.discard()


def materialize_step(step: Callable[[], DataFrame]) -> ScratchTable:
    """Materialize the result of a job step and delete the intermediate tables it created.

    Cleanup runs even if the step fails, so a job only needs enough scratch space for its largest step.
    """
    created_folders: list[ScratchFolder] = []
    token = _step_folders.set(created_folders)
    try:
        try:
            result = step()
        finally:
            _step_folders.reset(token)
        return ScratchTable(result)
    finally:
        for folder in created_folders:
            folder.discard()


def _store(
    frame: DataFrame, folder: ScratchFolder, compression: str | None = None
) -> DataFrame:
    spark = frame.sparkSession
    path = f"{folder.path}/rows"
    # Shuffle files are not needed after the write, so clean them up without waiting for garbage collection.
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        frame.write.parquet(path, mode="errorifexists", compression=compression)
    return spark.read.schema(frame.schema).parquet(path)
