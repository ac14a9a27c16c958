"""An incremental index of a corpus's line hashes, stored as LSM-style levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash, with one row per hash: the number of ``documents``
containing the line and their largest ID, the ``owner``. All runs share the same bucketing, so Spark merges
them with each other and with a new batch bucket by bucket, and only the batch is shuffled.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tracklake.session import setting
from tracklake.sources.folders import qualify_path, list_committed_writes


class Run(NamedTuple):
    """Metadata for a sorted run covering batches ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    level: int
    buckets: int
    folder: str


class LineRunStore:
    """A single-writer store of sorted runs in one folder. Later jobs can resume by opening the same folder.

    Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at the next.
    Each hash is therefore rewritten once per level, and the run count is logarithmic in the batch count.
    A run becomes visible only once its write is committed. ``buckets`` applies only to a new folder and
    defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 3,
        buckets: int | None = None,
        id_type: str = "bigint",
    ) -> None:
        if fanout < 2:
            raise ValueError("Compaction merges at least two runs.")
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._fanout = fanout
        self._columns = f"hash binary, documents bigint, owner {id_type}, run string"
        default_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = next((run.buckets for run in self.live_runs()), default_buckets)

    def live_runs(self) -> list[Run]:
        """Return the runs not superseded by compaction, oldest first."""
        live: list[Run] = []
        for run in sorted(self._all_runs(), key=lambda run: (run.first, -run.end)):
            if not live or run.first >= live[-1].end:
                live.append(run)
        return live

    def superseded_folders(self) -> list[str]:
        """Return the folders of runs superseded by compaction, for cleanup by a retention job."""
        return sorted(
            run.folder for run in set(self._all_runs()) - set(self.live_runs())
        )

    def batches(self) -> int:
        """Return the number of batches added so far."""
        return max((run.end for run in self._all_runs()), default=0)

    def frequent_lines(
        self, min_documents: int, among: DataFrame | None = None
    ) -> DataFrame:
        """Return ``hash`` and ``owner`` for lines that occur in at least ``min_documents`` documents.

        Requires at least one batch. ``among`` restricts the result to its ``hash`` values via a sort-merge semi join.
        """
        frequent_df = (
            self._merged(self.live_runs())
            .where(col("documents") >= min_documents)
            .drop("documents")
        )
        if among is None:
            return frequent_df
        lookup_hashes = (
            among.select("hash").distinct().repartition(self._buckets, "hash")
        )
        return frequent_df.join(lookup_hashes.hint("merge"), "hash", "left_semi")

    def add(self, lines: DataFrame, min_documents: int) -> None:
        """Add a batch of ``hash`` and ``doc_id`` rows. Its documents must not appear in any earlier batch.

        A sort-merge anti join against the runs first skips lines that are already frequent and whose owner is
        unchanged. Counts are thus exact only up to ``min_documents``, which must not increase between batches.
        """
        distinct_df = lines.select("hash", "doc_id").distinct()
        entries = distinct_df.groupBy("hash").agg(
            count("*").alias("documents"), F.max("doc_id").alias("owner")
        )
        entries = entries.repartition(self._buckets, "hash")
        if batch_id := self.batches():
            frequent_df = (
                self.frequent_lines(min_documents)
                .toDF("known_hash", "known_owner")
                .hint("merge")
            )
            entries = entries.join(
                frequent_df,
                expr("hash = known_hash AND owner <= known_owner"),
                "left_anti",
            )
        self._write(entries, batch_id, batch_id + 1, level=0)
        self._compact()

    def _compact(self) -> None:
        while True:
            live = self.live_runs()
            level_runs = [run for run in live if run.level == live[-1].level]
            if len(level_runs) < self._fanout:
                return
            to_merge = live[live.index(level_runs[0]) :]
            self._write(
                self._merged(to_merge),
                to_merge[0].first,
                to_merge[-1].end,
                to_merge[-1].level + 1,
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        by_hash = self._scan(runs).groupBy("hash")
        return by_hash.agg(
            F.sum("documents").alias("documents"), F.max("owner").alias("owner")
        )

    def _all_runs(self) -> list[Run]:
        committed = list_committed_writes(self._spark, self._folder)
        return [
            Run(*map(int, name.removeprefix("run=").split("-")), folder)
            for name, folder in committed.items()
        ]

    def _write(
        self, entries: DataFrame, first_batch: int, end_batch: int, level: int
    ) -> None:
        """Write a run via a named table, which bucketing requires. It is external, so dropping it keeps the files."""
        table = _unique_run_name()
        folder = f"{self._folder}/run={first_batch:09d}-{end_batch:09d}-{level}-{self._buckets}.{table}"
        writer = entries.write.bucketBy(self._buckets, "hash").sortBy("hash")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.saveAsTable(table, "parquet", path=folder)
        self._spark.sql(f"DROP TABLE {table}")

    def _scan(self, runs: list[Run]) -> DataFrame:
        """Read runs as partitions of one bucketed table. The DataFrame keeps that layout after the table is dropped."""
        table = _unique_run_name()
        partition_values = [run.folder.rpartition("run=")[2] for run in runs]
        layout = f"PARTITIONED BY (run) CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS"
        # Discover partitions from the file system so the DataFrame does not query the metastore for them later.
        with setting(self._spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            statement = f"CREATE TABLE {table} ({self._columns}) USING parquet {layout} LOCATION {{folder}}"
            self._spark.sql(statement, folder=self._folder)
            entries = self._spark.table(table).where(col("run").isin(partition_values))
        self._spark.sql(f"DROP TABLE {table}")
        return entries


def _unique_run_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"
