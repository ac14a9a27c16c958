"""Table-level type conversion and data cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, struct, when

from tracklake.functions import parsing

_PARSERS = {
    "int": parsing.parse_int,
    "bigint": parsing.parse_long,
    "double": parsing.parse_number,
    "date": parsing.parse_date,
}


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    return df.selectExpr(
        *(f"CAST(`{column}` AS STRING) AS `{column}`" for column in df.columns)
    )


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces, but no other whitespace, from the given columns."""
    return df.withColumns({column: F.trim(column) for column in columns})


def drop_missing_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Trim the id columns and drop rows where any of them is null or empty."""
    return trim_columns(df, id_cols).where(
        " AND ".join(f"`{column}` <> ''" for column in id_cols)
    )


def clean_rows(
    df: DataFrame, trim: Sequence[str], fill: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop exact duplicates, trim columns, fill nulls, then drop rows that still contain a null.

    Deduplication runs before trimming, so rows that differ only in padding are both kept.
    """
    trimmed = trim_columns(df.distinct(), trim)
    return (trimmed.fillna(dict(fill)) if fill else trimmed).dropna()


def conform_types(df: DataFrame, types: Mapping[str, str], missing: str) -> DataFrame:
    """Parse string columns into ``types`` and list those that fail, comma-separated, in ``bad_columns``.

    Nulls and the ``missing`` placeholder become null without counting as failures. ``original`` holds the raw row.
    """
    converted = df.withColumn("original", struct(*df.columns)).withColumns(
        {column: _PARSERS[data_type](column) for column, data_type in types.items()}
    )
    failures = [
        when(isnull(column) & (col("original")[column] != missing), column)
        for column in types
    ]
    return converted.withColumn("bad_columns", concat_ws(",", *failures))
