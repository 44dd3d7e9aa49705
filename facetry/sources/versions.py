"""Versioned Parquet outputs in a single folder, each committed atomically."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from facetry.sources import files
from facetry.sources.tables import write_dataset

_ROWS, _MARKER = "rows.parquet", "_COMMITTED"


class VersionStore:
    """Stores table snapshots or streaming micro-batches as versioned subfolders.

    Each write attempt uses its own subfolder and becomes visible only once its commit marker
    exists, so a failed write leaves earlier versions readable and nothing is overwritten. If
    ``keep`` is set, only that many of the versions written by this instance are retained. Assumes
    a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self._spark = spark
        self._folder = folder
        self._keep = keep
        self._written: dict[int, files.ManagedFolder] = {}
        self._seen_committed: set[str] = set()

    def _committed(self) -> dict[int, str]:
        self._seen_committed = {
            name
            for name in files.list_names(self._spark, self._folder, prefix="v-")
            if name in self._seen_committed
            or files.exists(self._spark, files.join(self._folder, f"{name}/{_MARKER}"))
        }
        return {
            int(name.split("-")[1]): files.join(self._folder, f"{name}/{_ROWS}")
            for name in sorted(self._seen_committed)
        }

    def numbers(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return list(self._committed())

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next version) and return the version number.

        An existing version is left unchanged, which makes replaying a micro-batch idempotent.
        """
        committed = self._committed()
        if version is None:
            version = max(committed, default=-1) + 1
        if version in committed:
            # A replayed batch must still be consumed, or its state stores would not advance.
            df.write.format("noop").mode("append").save()
            return version
        attempt_dir = files.ManagedFolder(
            self._spark, self._folder, f"v-{version:010d}"
        )
        write_dataset(df, files.join(attempt_dir.path, _ROWS))
        files.write_text(self._spark, files.join(attempt_dir.path, _MARKER), "")
        self._written[version] = attempt_dir
        if self._keep is not None:
            self.retire(below=sorted(self._written)[-self._keep :][0])
        return version

    def retire(self, below: int) -> None:
        """Delete versions older than ``below`` that were written by this instance."""
        for version in [version for version in self._written if version < below]:
            self._written.pop(version).remove()

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the union of the given versions (default: all committed versions)."""
        committed = self._committed()
        paths = [
            committed[version]
            for version in (committed if versions is None else versions)
        ]
        if not paths:
            raise FileNotFoundError(f"{self._folder} holds no committed version")
        return self._spark.read.parquet(*paths)

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.numbers()[-1:])
