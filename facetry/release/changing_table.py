"""A merge-on-read table that supports upserts and deletes between releases."""

from pyspark.sql import DataFrame, SparkSession

from facetry.operators.changes import ChangeFeed
from facetry.sources import files
from facetry.sources.versions import VersionStore


class MergeOnReadTable:
    """A base snapshot plus a log of subsequent change batches.

    Write cost depends only on the batch size, and changes are visible to readers immediately.
    ``compact`` merges the log into a new snapshot. Snapshot n includes all batch IDs below n.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: ChangeFeed):
        self.folder = folder
        self._feed = feed
        self._snapshots = VersionStore(spark, files.join(folder, "snapshots"), keep=2)
        self._log = VersionStore(spark, files.join(folder, "changes"))

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot if the table has none."""
        if not self._snapshots.numbers():
            self._snapshots.commit(df, 0)

    def record(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch to the change log. Replaying the same ``batch_id`` is a no-op."""
        self._log.commit(self._feed.winners(changes_df), batch_id)

    def pending(self) -> list[int]:
        """Return the IDs of batches not yet compacted into the latest snapshot."""
        snapshot_version = max(self._snapshots.numbers(), default=0)
        return [
            batch_id for batch_id in self._log.numbers() if batch_id >= snapshot_version
        ]

    def compact(self) -> None:
        """Merge pending changes into a new snapshot. A failed write leaves the table unchanged."""
        if pending_ids := self.pending():
            self._snapshots.commit(self._merged(pending_ids), pending_ids[-1] + 1)
            # Readers may still be using the previous snapshot and the batches just compacted.
            self._log.retire(below=pending_ids[0])

    def read(self) -> DataFrame:
        """Return the current rows. Ordering columns are populated for rows from the change feed."""
        df = self._merged(self.pending())
        return self._feed.live(df) if self._feed.delete_flag in df.columns else df

    def _merged(self, batch_ids: list[int]) -> DataFrame:
        base_df = self._snapshots.latest()
        return (
            self._feed.merge(base_df, self._log.read(batch_ids))
            if batch_ids
            else base_df
        )
