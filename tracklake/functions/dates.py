"""Column expressions for dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    sequence,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def trailing_window_ends(day: Column | str, window_days: int) -> Column:
    """Return the end dates of all trailing windows of ``window_days`` calendar days that contain ``day``."""
    return sequence(day, date_add(day, window_days - 1))
