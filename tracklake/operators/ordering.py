"""Window functions over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tracklake.sources.scratch import materialize


@dataclass(frozen=True)
class RangePartitions:
    """Rows split into range partitions of similar size, by group and then by a sort order without ties.

    Each window covers one group within one partition, and state from the group's other partitions is joined in
    as a carry value. Only groups that cross a partition boundary need one, so there is at most one per partition.
    Their count depends on the number of shuffle partitions rather than the data size, so they are safe to broadcast.
    """

    _rows: DataFrame
    _groups: Sequence[str]
    _order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> RangePartitions:
        """Range-partition a DataFrame. Boundaries are sampled, so the result is materialized to keep them stable."""
        partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(materialize(partitioned), group_by, order_by)

    @property
    def frame(self) -> DataFrame:
        """The underlying DataFrame, including any columns added so far."""
        return self._rows.drop("_slice")

    def where(self, condition: Column | str) -> RangePartitions:
        """Filter the rows used by subsequent calculations."""
        return replace(self, _rows=self._rows.where(condition))

    def with_row_number(self, name: str) -> RangePartitions:
        """Add a 1-based row number within each group, as a bigint."""
        return self.with_running_sum(name, lit(1))

    def with_running_sum(self, name: str, value: Column | str) -> RangePartitions:
        """Add the running sum of a non-null ``value`` within each group, including the current row."""
        return self.with_running_sums(**{name: value})

    def with_running_sums(self, **values: Column | str) -> RangePartitions:
        """Add several running sums that share one window and one carry join."""
        running = self._inside_slice().rowsBetween(Window.unboundedPreceding, 0)
        preceding = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        local = self._rows.withColumns(
            {name: F.sum(value).over(running) for name, value in values.items()}
        )
        totals = self._rows.groupBy(*self._groups, "_slice").agg(
            array(*map(F.sum, values.values())).alias("_edge")
        )
        carry = array(
            *(F.sum(col("_edge")[i]).over(preceding) for i in range(len(values)))
        )
        joined = self._with_carry(
            local, totals, when(count("*").over(preceding) > 0, carry)
        )
        sums = {
            name: expr(f"{name} + coalesce(_carry[{i}], 0)")
            for i, name in enumerate(values)
        }
        return replace(self, _rows=joined.withColumns(sums).drop("_carry"))

    def with_previous(self, name: str, value: Column | str) -> RangePartitions:
        """Add the previous row's ``value`` (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, 1)

    def with_next(self, name: str, value: Column | str) -> RangePartitions:
        """Add the next row's ``value`` (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, -1)

    def _with_neighbour(
        self, name: str, value: Column | str, lag: int
    ) -> RangePartitions:
        # Box the value in an array to distinguish a null value from a missing adjacent row.
        boxed = self._rows.withColumn("_edge", array(value))
        boundaries = boxed.withColumn(
            "_beyond", lead("_edge", lag).over(self._inside_slice())
        ).where("_beyond IS NULL")
        local = boxed.withColumn(
            name, F.lag("_edge", lag).over(self._inside_slice())
        ).drop("_edge")
        joined = self._with_carry(
            local, boundaries, F.lag("_edge", lag).over(self._across_slices())
        )
        return replace(
            self,
            _rows=joined.withColumn(name, coalesce(name, "_carry")[0]).drop("_carry"),
        )

    def _with_carry(
        self, df: DataFrame, boundaries: DataFrame, carry: Column
    ) -> DataFrame:
        join_key = struct(*self._groups, "_slice").alias("_part")
        carry_values = boundaries.select(join_key, carry.alias("_carry")).where(
            "_carry IS NOT NULL"
        )
        return (
            df.select("*", join_key)
            .join(broadcast(carry_values), "_part", "left")
            .drop("_part")
        )

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._groups, "_slice").orderBy(*self._order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._groups).orderBy("_slice")


def assign_surrogate_keys(df: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Materialize rows with unique ids, adding a bigint key that sorts like the id but is much cheaper to shuffle.

    Keys are not consecutive and are valid only for the returned DataFrame.
    """
    return materialize(
        df.orderBy(id_col).withColumn(key_col, monotonically_increasing_id())
    )


def id_batches(ids: DataFrame, id_col: str, batch_size: int) -> DataFrame:
    """Batch unique ids in ascending order, returning a 0-based ``batch_no``, ``id_count`` and ``ids``."""
    numbered = (
        RangePartitions.of(ids.select(id_col), [], [id_col])
        .with_row_number("place")
        .frame
    )
    return numbered.groupBy(
        expr(f"(place - 1) DIV {batch_size}").alias("batch_no")
    ).agg(
        count("*").cast("int").alias("id_count"),
        array_join(sort_array(collect_list(id_col)), ",").alias("ids"),
    )
