"""Skew-resistant joins that distribute hot keys across the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, last, pmod, struct, xxhash64

TILE_ROWS = 1000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies
    on the join's partitioning. Neither holds next to an aggregation on the same key. Adding the key's hash to
    the join keys gives the join its own partitioning. A side that turns out to be small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    # Cast to string so that equal integers of different widths get the same hash.
    key_hash = xxhash64(*(expr(f"string(`{key}`)") for key in keys))
    joined = facts.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def shuffled_join(
    facts: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join, so neither side is broadcast through the driver.

    Spark estimates a stored table's size from its compressed files and ignores ``explode``, so it can decide to
    broadcast millions of rows. In a loop, it would also repeat the broadcast in every iteration.
    """
    return lookup_join(facts, lookup.hint("merge"), keys, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides.

    Such keys produce a large output from a small input, which AQE does not detect as skew. Their matches are
    split into tiles of about ``tile_rows`` rows per side, which are distributed across tasks. Both inputs are
    read twice, so they should be materialized or cheap to compute.
    """
    tagged_keys = left.selectExpr(key, "1 AS _left", "0 AS _right").union(
        right.selectExpr(key, "0", "1")
    )
    grid_sizes = (
        tagged_keys.groupBy(key)
        .agg(
            ceil(F.sum("_left") / tile_rows).alias("_rows"),
            ceil(F.sum("_right") / tile_rows).alias("_columns"),
        )
        .where("_rows * _columns > 1")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [key, "_row", "_column"]

    def add_salt(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), expr(f"coalesce({axis}s, 1)"))
        all_salts = expr(f"explode(sequence(0L, coalesce({other_axis}s, 1) - 1))")
        salted = lookup_join(df, grid_sizes, key, "left").select(
            *df.columns, salt.alias(axis), all_salts.alias(other_axis)
        )
        return salted.repartition(num_partitions, *tile_keys)

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row").hint("merge"), tile_keys
    )
    return joined.drop("_row", "_column")


def as_of_join(
    facts: DataFrame, daily: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each fact to the latest ``daily`` row for its key on or before its date.

    ``daily`` must have at most one row per key and date. Values are forward-filled over distinct dates only, so
    a key's window size is bounded by the number of dates, regardless of how many facts it has.
    """
    value_cols = [column for column in daily.columns if column not in (key, date_col)]
    snapshots = daily.select(key, date_col, struct(*value_cols).alias("_known"))
    timeline = snapshots.unionByName(
        facts.select(key, date_col).distinct(), allowMissingColumns=True
    )
    window = Window.partitionBy(key).orderBy(date_col)
    filled = timeline.withColumn(
        "_latest", last("_known", ignorenulls=True).over(window)
    ).where("_known IS NULL")
    return lookup_join(
        facts, filled.select(key, date_col, "_latest.*"), [key, date_col], "left"
    )
