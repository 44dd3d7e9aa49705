"""Release storage with atomic publishing.

Each run writes to a new folder, ``<root>/<release>/build-<number>-<random>``, and commits by
writing a manifest there. The latest manifest defines the release, so a failed run does not
affect readers and no output is ever overwritten.
"""

import json
import logging
import posixpath
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from facetry.errors import ConfigError, ReleaseExistsError
from facetry.release.tables import Database, check_dataset_names
from facetry.sources import files
from facetry.sources.tables import table_path, write_dataset

log = logging.getLogger(__name__)

MANIFEST = "_RELEASE.json"

_RELEASE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

# Build folders created by this process, across all stores. Only these may be deleted.
_managed_folders: dict[str, files.ManagedFolder] = {}


@dataclass(frozen=True)
class StoredTable:
    """A manifest entry: ``kind`` (dataset or catalog), path within the release, and schema."""

    kind: str
    path: str
    schema: dict


@dataclass(frozen=True)
class Release:
    """A published release."""

    database: Database
    build: str
    tables: Mapping[str, StoredTable]

    @property
    def folder(self) -> str:
        """The folder of the published build, which contains the release's documents."""
        return files.join(self.database.folder, self.build)

    def path_of(self, name: str) -> str:
        """Return the path to a table's data files."""
        return files.join(self.database.folder, self.tables[name].path)

    def read(self, name: str) -> DataFrame:
        """Read a table from its Parquet files using the schema in the manifest."""
        reader = self.database.spark.read.schema(
            StructType.fromJson(self.tables[name].schema)
        )
        return reader.parquet(self.path_of(name))

    def builds(self) -> set[str]:
        """Return the build folders in use: the published one and any it reuses datasets from."""
        return {self.build} | {
            table.path.partition("/")[0] for table in self.tables.values()
        }

    def register(self) -> None:
        """Register the release's tables. Call this in sessions without a shared metastore."""
        self.database.publish(
            {name: self.path_of(name) for name in self.tables},
            {
                name: StructType.fromJson(table.schema)
                for name, table in self.tables.items()
            },
        )


class Build:
    """The staged output of one run, invisible to readers until it is published."""

    def __init__(
        self, spark: SparkSession, release: str, folder: str, aborted_builds: list[str]
    ):
        self.release = release
        self.folder = folder
        self.tables: dict[str, StoredTable] = {}
        self.reused: set[str] = set()
        self._spark = spark
        self._stopped = aborted_builds

    def add_dataset(
        self, name: str, df: DataFrame, fingerprint: str | None = None
    ) -> DataFrame:
        """Write a dataset and return a DataFrame backed by the written files.

        ``fingerprint`` must cover everything the dataset depends on. If an aborted run completed
        the dataset with the same fingerprint, its output is reused instead.
        """
        check_dataset_names([name])
        marker = f"_FINISHED-{fingerprint}"
        for folder in self._stopped if fingerprint else []:
            path = table_path(folder, name)
            if files.exists(self._spark, files.join(path, marker)):
                log.info("dataset %r is taken over from %s", name, folder)
                self.reused.add(name)
                written_df = self._spark.read.schema(df.schema).parquet(path)
                return self.include("dataset", name, written_df, folder)
        path = table_path(self.folder, name)
        written_df = write_dataset(df, path)
        if fingerprint:
            files.write_text(self._spark, files.join(path, marker), "")
        return self.include("dataset", name, written_df, self.folder)

    def include(self, kind: str, name: str, df: DataFrame, folder: str) -> DataFrame:
        """Add a manifest entry for the table ``name``, already written to ``folder``."""
        path = table_path(folder, name).removeprefix(
            f"{posixpath.dirname(self.folder)}/"
        )
        self.tables[name] = StoredTable(kind, path, df.schema.jsonValue())
        return df


class ReleaseStore:
    """Manages releases under a root folder on any file system. One run per release at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def current(self, name: str) -> Release | None:
        """Return the latest published release with this name, or None if there is none."""
        database = self._database(name)
        for build in reversed(self._builds(name)):
            manifest_path = files.join(database.folder, f"{build}/{MANIFEST}")
            if files.exists(self.spark, manifest_path):
                manifest = json.loads(files.read_text(self.spark, manifest_path))
                tables = {
                    table: StoredTable(**entry) for table, entry in manifest.items()
                }
                return Release(database, build, tables)
        return None

    def begin(self, name: str, force: bool = False) -> Build:
        """Start a new build. Raise if the release already exists, unless ``force`` is set."""
        current = self.current(name)
        if current and not force:
            raise ReleaseExistsError(
                f"the release {name!r} exists; force the run to replace it"
            )
        database = self._database(name)
        database.claim()
        builds = self._builds(name)
        build_number = int(builds[-1].split("-")[1]) + 1 if builds else 1
        folder = files.ManagedFolder(
            self.spark, database.folder, f"build-{build_number:06d}"
        )
        _managed_folders[folder.path] = folder
        aborted_builds = [
            build for build in builds if not current or build > current.build
        ]
        return Build(
            self.spark,
            name,
            folder.path,
            [files.join(database.folder, b) for b in aborted_builds],
        )

    def publish(self, build: Build) -> Release:
        """Commit a build as the current release, fully replacing the previous one.

        Superseded folders are deleted if this process created them, and logged otherwise.
        """
        manifest = {name: vars(table) for name, table in sorted(build.tables.items())}
        files.write_text(
            self.spark, files.join(build.folder, MANIFEST), json.dumps(manifest)
        )
        release = self.current(build.release)
        release.register()
        for path in self.unused_folders(build.release):
            if managed_folder := _managed_folders.pop(path, None):
                managed_folder.remove()
            else:
                log.warning(
                    "%s is no longer part of the release and can be deleted", path
                )
        return release

    def unused_folders(self, name: str) -> list[str]:
        """Return the older build folders that the current release does not reference."""
        release = self.current(name)
        if release is None:
            return []
        older = {build for build in self._builds(name) if build < release.build}
        return [
            files.join(release.database.folder, b)
            for b in sorted(older - release.builds())
        ]

    def _database(self, name: str) -> Database:
        if not _RELEASE_NAME_PATTERN.fullmatch(name):
            raise ConfigError(
                f"a release name has letters, digits, '_', '.' and '-', not {name!r}"
            )
        return Database(
            self.spark, re.sub(r"\W", "_", name).lower(), files.join(self.root, name)
        )

    def _builds(self, name: str) -> list[str]:
        return files.list_names(
            self.spark, self._database(name).folder, prefix="build-"
        )
