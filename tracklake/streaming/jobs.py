"""Shared trigger, sink and checkpoint handling for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, df: DataFrame, folder: str) -> StreamJob:
        """Create a job that appends a stream to a Parquet table with exactly-once semantics."""
        table_path = f"{folder}/table"
        writer = df.writeStream.format("parquet").options(
            path=table_path, checkpointLocation=f"{folder}/checkpoint"
        )
        return cls(
            writer, lambda: df.sparkSession.read.schema(df.schema).parquet(table_path)
        )

    @classmethod
    def per_batch(
        cls,
        df: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
    ) -> StreamJob:
        """Create a job that calls ``write_batch`` on each micro-batch. A batch may be replayed after a failure."""
        writer = df.writeStream.foreachBatch(write_batch)
        return cls(writer.option("checkpointLocation", f"{folder}/checkpoint"), read)

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Process all available data and return the table, or keep polling for files if ``trigger_interval`` is set."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self.writer.trigger(**trigger).start().awaitTermination()
        return self.read()


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in each Arrow batch.

    Streaming ``dropDuplicates`` does not pre-aggregate before its shuffle, so all rows of a hot key would go to one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)
