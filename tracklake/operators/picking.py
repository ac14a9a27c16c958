"""Per-key row selection. Rows are reduced map-side first, so hot keys add little shuffle volume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and ``value_cols`` (default: all other columns) of each key's first row; nulls sort first."""
    return _select_per_key(min_by, df, keys, order_by, value_cols)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and ``value_cols`` (default: all other columns) of each key's last row; nulls sort first."""
    return _select_per_key(max_by, df, keys, order_by, value_cols)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str] | None,
) -> DataFrame:
    if value_cols is None:
        value_cols = [column for column in df.columns if column not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*keys).agg(selected_row.alias("_chosen")).select(*keys, "_chosen.*")
    )
