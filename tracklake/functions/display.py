"""Format numbers as the strings stored in the bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    floor,
    format_number,
    greatest,
    lit,
    lpad,
    replace,
    rint,
)

from tracklake.functions.parsing import parse_decimal, parse_long, parse_number

# Placeholder stored in bronze when the API returns no popularity or duration for a track.
MISSING_NUMBER = "None"


def number_to_text(number: Column) -> Column:
    """Cast a number to a string, replacing null with ``MISSING_NUMBER``."""
    return coalesce(number.cast("string"), lit(MISSING_NUMBER))


def format_followers(text: Column | str) -> Column:
    """Format a count with dots as thousands separators, e.g. ``1.234.567``. Unparseable input returns ``0``."""
    # Adding 0.0 normalises negative zero, which results from rounding values such as -0.4.
    rounded = rint(parse_number(text)) + 0.0
    candidates = parse_long(text), bround(parse_decimal(text)), rounded
    formatted = coalesce(
        *(format_number(candidate, 0) for candidate in candidates), lit("0")
    )
    return replace(formatted, lit(","), lit("."))


def format_duration(milliseconds: Column | str) -> Column:
    """Format milliseconds as ``m:ss``, e.g. ``3725000`` as ``62:05``. Negative or unparseable input returns ``0:00``."""
    exact_ms = coalesce(
        parse_long(milliseconds), parse_decimal(milliseconds).try_cast("bigint")
    )
    seconds = coalesce(
        call_function("div", exact_ms, lit(1000)),
        floor(parse_number(milliseconds) / 1000),
    )
    seconds = greatest(seconds, lit(0))
    minutes = call_function("div", seconds, lit(60))
    return concat(
        minutes.cast("string"), lit(":"), lpad((seconds % 60).cast("string"), 2, "0")
    )
