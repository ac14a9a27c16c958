"""Strict parsers for bronze string columns. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, trim, when

# Spark's casts also accept strings such as "1d" or "2011-4-5", so validate the format first.
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_SHORT_EXPONENT_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\s*\z"
)
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

EARLIEST_RELEASE_YEAR = 1900


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer with an optional sign, ignoring surrounding whitespace."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_long(text: Column | str) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding whitespace."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding whitespace."""
    return finite_or_null(_cast_if_matches(text, _DECIMAL_PATTERN, "double"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a number as ``decimal(38, 18)``, ignoring surrounding whitespace."""
    return _cast_if_matches(text, _SHORT_EXPONENT_DECIMAL_PATTERN, "decimal(38, 18)")


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Partial or whitespace-padded dates return null."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_popularity(text: Column | str) -> Column:
    """Parse an integer popularity score. Values outside 0 to 100 return null."""
    score = parse_int(text)
    return when(score.between(0, 100), score)


def parse_release_year(text: Column | str) -> Column:
    """Extract the year from a full or partial release date. Placeholder years return null."""
    year = _cast_if_matches(substring(trim(text), 1, 4), r"\A\d{4}\z", "int")
    return when(year >= EARLIEST_RELEASE_YEAR, year)


def finite_or_null(number: Column) -> Column:
    """Replace infinite values and NaN (which Spark orders above infinity) with null."""
    return when(F.abs(number) < float("inf"), number)
