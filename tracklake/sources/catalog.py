"""Catalog of lakehouse tables and views, addressed by layer and name."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklake.sources.folders import (
    qualify_path,
    list_committed_writes,
    read_metadata,
    write_metadata,
    write_once,
)
from tracklake.sources.scratch import new_folder

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"

_IDENTIFIER_PATTERN = r"[A-Za-z_]\w*"
_RUN_ID_PATTERN = r"[\w-]*"


class _WriteMetadata(NamedTuple):
    number: int
    run_id: str
    folder: str


def _validate_pattern(value: str, pattern: str, label: str) -> str:
    if not re.fullmatch(pattern, value, re.ASCII):
        raise ValueError(f"{value!r} is not a valid {label}")
    return value


@dataclass(frozen=True)
class Catalog:
    """A catalog with one ``<name>_<layer>`` database per layer, stored in a single file format under ``location``.

    Tables are replaced by writing a new folder and then updating the table location. Readers see either the
    old or the new version, and a failed write leaves the table unchanged. Previous versions are retained for
    in-flight queries; ``superseded_folders`` lists them for a retention job. View definitions are also stored
    under ``location``, so the whole catalog can be read from that path, with or without a metastore.
    """

    spark: SparkSession
    name: str
    location: str
    file_format: str = "parquet"
    _attached: dict[str, object] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Catalog:
        """Create an empty catalog in the shared folder to isolate a run from published tables."""
        return cls.at(spark, new_folder(spark, "catalog"))

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, file_format: str = "parquet"
    ) -> Catalog:
        """Open the catalog at ``location`` under a unique name to avoid collisions with other jobs."""
        return cls(spark, f"scratch_{uuid.uuid4().hex[:12]}", location, file_format)

    def qualified(self, layer: str, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self._database(layer)}.{_validate_pattern(table, _IDENTIFIER_PATTERN, 'table name')}"

    def read(self, layer: str, table: str) -> DataFrame:
        """Read the latest version of a table or view written by any job, and register it for SQL queries."""
        qualified_name = self.qualified(layer, table)
        if writes := self._writes(layer, table):
            if self._attached.get(qualified_name) != writes[-1].folder:
                self._attach_write(layer, table, writes[-1])
        elif view_definition := read_metadata(self.spark, self._folder(layer, table)):
            self._attach_view(layer, table, **view_definition)
        return self.spark.table(qualified_name)

    def has_table(self, layer: str, table: str) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._writes(layer, table))

    def replace_table(
        self, layer: str, table: str, df: DataFrame, run_id: str = ""
    ) -> DataFrame:
        """Create or replace a table and return the stored data. ``run_id`` is recorded for ``resume_table``."""
        version = (
            max((write.number for write in self._writes(layer, table)), default=0) + 1
        )
        write_name = (
            f"{version:08d}_{_validate_pattern(run_id, _RUN_ID_PATTERN, 'run id')}"
        )
        folder = write_once(
            df, self._folder(layer, table), write_name, self.file_format
        )
        return self.attach(layer, table, folder, df.schema)

    def attach(
        self, layer: str, table: str, path: str, schema: StructType
    ) -> DataFrame:
        """Register existing files as an external table without copying them."""
        # Qualify the path, since a metastore resolves relative paths against its warehouse directory.
        qualified_name = self.qualified(layer, table)
        location = qualify_path(self.spark, path)
        exists = self.spark.catalog.tableExists(qualified_name)
        if (
            exists
            and self.spark.table(qualified_name).schema.simpleString()
            == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {{path}}", path=location
            )
        else:
            if exists:
                self.spark.sql(f"DROP TABLE {qualified_name}")
            self._create_database(layer)
            self.spark.catalog.createTable(
                qualified_name, location, self.file_format, schema
            )
        self._attached[qualified_name] = path
        return self.spark.table(qualified_name)

    def resume_table(self, layer: str, table: str, run_id: str) -> bool:
        """Attach the latest committed write if it belongs to ``run_id``, and return whether it was attached."""
        writes = self._writes(layer, table)
        if not (run_id and writes and writes[-1].run_id == run_id):
            return False
        self._attach_write(layer, table, writes[-1])
        return True

    def publish_view(
        self, layer: str, view: str, query: str, reads: Mapping[str, str]
    ) -> DataFrame:
        """Create or replace a persistent view and return it.

        ``reads`` maps each table referenced as a ``{placeholder}`` in ``query`` to its layer.
        """
        self._attach_view(layer, view, query, reads)
        write_metadata(
            self.spark,
            self._folder(layer, view),
            {"query": query, "reads": dict(reads)},
        )
        return self.spark.table(self.qualified(layer, view))

    def superseded_folders(self, layer: str, table: str) -> list[str]:
        """List the folders of a table's previous versions, oldest first."""
        return [write.folder for write in self._writes(layer, table)[:-1]]

    def _folder(self, layer: str, table: str) -> str:
        return f"{self.location}/{layer}/{table}"

    def _writes(self, layer: str, table: str) -> list[_WriteMetadata]:
        committed_writes = list_committed_writes(self.spark, self._folder(layer, table))
        parsed_writes = (
            (name.split("_", 1), folder) for name, folder in committed_writes.items()
        )
        return [
            _WriteMetadata(int(version), run_id, folder)
            for (version, run_id), folder in parsed_writes
        ]

    def _attach_write(self, layer: str, table: str, write: _WriteMetadata) -> None:
        self.attach(
            layer,
            table,
            write.folder,
            self.spark.read.load(write.folder, self.file_format).schema,
        )

    def _attach_view(
        self, layer: str, view: str, query: str, reads: Mapping[str, str]
    ) -> None:
        for table, source_layer in reads.items():
            self.read(source_layer, table)
        qualified_name = self.qualified(layer, view)
        if self._attached.get(qualified_name) != query:
            source_tables = {
                table: self.qualified(source_layer, table)
                for table, source_layer in reads.items()
            }
            self._create_database(layer)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_name} AS {query.format(**source_tables)}"
            )
            self._attached[qualified_name] = query

    def _database(self, layer: str) -> str:
        return _validate_pattern(
            f"{self.name}_{layer}", _IDENTIFIER_PATTERN, "catalog name"
        )

    def _create_database(self, layer: str) -> None:
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {self._database(layer)} LOCATION {{path}}"
        )
        self.spark.sql(
            statement, path=qualify_path(self.spark, f"{self.location}/{layer}")
        )
