"""Column expressions for genre lists and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    lower,
    pandas_udf,
    regexp_replace,
    split,
    trim,
)


def join_genres(genres: Column | str, separator: str = ", ") -> Column:
    """Concatenate the non-null array elements. An empty or null array returns an empty string."""
    return concat_ws(separator, genres)


def split_genres(text: Column | str) -> Column:
    """Split on commas and trim spaces, keeping empty and duplicate elements."""
    return split(trim(text), " *, *")


def genre_tags(text: Column | str) -> Column:
    """Return the distinct non-empty genres in a comma-separated string."""
    return array_distinct(array_remove(split_genres(text), ""))


def title_key(name: Column | str) -> Column:
    """Normalise a track name for matching: lowercase, collapse spaces and tabs to a single space, and trim."""
    return trim(regexp_replace(lower(name), "[ \t]+", " "))


def name_key(name: Column | str) -> Column:
    """Normalise an artist name for matching: trim, convert to Unicode NFC and lowercase."""
    # Spark has no built-in function for Unicode normalisation.
    normalize_nfc = pandas_udf(lambda names: names.str.normalize("NFC"), "string")
    return lower(normalize_nfc(trim(name)))
