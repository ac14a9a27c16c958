"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame
from tracklake.sources.tables import table_path

# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "document",
    "key",
    "row",
    "size",
    "count",
    "label",
    "node",
    "quality",
    "kept",
    "leaks",
    "found",
    "target",
    "weight",
    "name",
    "draw",
    "copies",
    "dropped",
    "cut",
    "score",
    "rank",
    "features",
    "host",
    "odd.name",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(n_words: int, seed: object) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(ascii_lowercase + "é", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, very long and duplicate texts, as well as null and duplicate IDs."""
    duplicate_text = random_text(70, "twice")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n"),
        (4, "É😀\0 \xa0x"),
        (5, random_text(40_000, "long")),
        (6, "z" * 3000),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, random_text(60, "one")),
        (8, random_text(60, "other")),
        (None, random_text(60, "unnamed")),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of IDs and texts, plus extra columns that conflict with the operators' internal names."""
    return with_conflicting_columns(
        frame(spark, "doc_id bigint, text string", list(rows))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_extras_unchanged(df: DataFrame) -> None:
    assert df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [CONFLICTING_COLUMNS]


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb_on_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{table_path(data_dir, 'documents')}'"
        )
        return connection.sql(sql).to_arrow_table()
