"""Register a release's files as tables in a dedicated database.

The tables are external, so publishing copies no data and dropping a table deletes none.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from facetry.errors import ConfigError
from facetry.functions.text import quote
from facetry.release.catalog import CATALOG_TABLES, CATALOG_VIEWS
from facetry.sources import files
from facetry.sources.tables import table_path

# Marks the tables and views created by this library. No others are ever dropped.
OWNERSHIP_COMMENT = "Published by facetry"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")


def check_dataset_names(names: Iterable[str]) -> None:
    """Reject invalid table names, duplicates, and collisions with catalog tables or views."""
    used_names = {*CATALOG_TABLES, *CATALOG_VIEWS}
    for name in names:
        if not _IDENTIFIER_PATTERN.fullmatch(name):
            raise ConfigError(f"the dataset name {name!r} is no plain table name")
        if name.lower() in used_names:
            raise ConfigError(
                f"the dataset name {name!r} is taken by another table of the release"
            )
        used_names.add(name.lower())


def find_datasets(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map dataset names to paths for Parquet files and committed Parquet folders in ``folder``."""
    entries = [
        entry for entry in files.list_names(spark, folder) if entry.endswith(".parquet")
    ]
    names = [
        entry.removesuffix(".parquet") for entry in entries if entry[0] not in "._"
    ]
    paths = {name: table_path(folder, name) for name in names}
    committed_paths = {
        name: path
        for name, path in paths.items()
        if files.is_file(spark, path)
        or files.exists(spark, files.join(path, "_SUCCESS"))
    }
    check_dataset_names(committed_paths)
    return committed_paths


@dataclass(frozen=True)
class Database:
    """The session catalog database ``name`` for the release stored in ``folder``."""

    spark: SparkSession
    name: str
    folder: str

    def claim(self) -> None:
        """Create the database if it is missing. Raise if it is not owned by this release."""
        location = files.qualify_path(self.spark, self.folder)
        comment = f"{OWNERSHIP_COMMENT} from {location}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.name)} COMMENT :comment LOCATION :location",
            {"comment": comment, "location": location},
        )
        if self.spark.catalog.getDatabase(quote(self.name)).description != comment:
            raise ConfigError(f"the database {self.name!r} belongs to something else")

    def publish(
        self, paths: Mapping[str, str], schemas: Mapping[str, StructType] | None = None
    ) -> None:
        """Register the Parquet paths as external tables, replacing those published earlier.

        Also create each flattened catalog view whose source tables are all present.
        """
        self.claim()
        self._withdraw()
        for name, path in paths.items():
            self.spark.catalog.createTable(
                self._qualified(name),
                path=files.qualify_path(self.spark, path),
                source="parquet",
                schema=(schemas or {}).get(name),
                description=OWNERSHIP_COMMENT,
            )
        for name, (dependencies, query) in CATALOG_VIEWS.items():
            if paths.keys() >= set(dependencies):
                select = query.format_map(
                    {table: self._qualified(table) for table in dependencies}
                )
                self.spark.sql(
                    f"CREATE VIEW {self._qualified(name)} COMMENT '{OWNERSHIP_COMMENT}' AS {select}"
                )

    def names(self) -> list[str]:
        """Return the sorted names of the database's tables and views."""
        rows = self.spark.sql(f"SHOW TABLES IN {quote(self.name)}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def table(self, name: str) -> DataFrame:
        """Read a table or view through the session catalog."""
        return self.spark.table(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{quote(self.name)}.{quote(name)}"

    def _withdraw(self) -> None:
        tables = [
            self.spark.catalog.getTable(self._qualified(name)) for name in self.names()
        ]
        owned_tables = [
            table for table in tables if table.description == OWNERSHIP_COMMENT
        ]
        for table in sorted(owned_tables, key=lambda table: table.tableType != "VIEW"):
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {object_type} {self._qualified(table.name)}")
