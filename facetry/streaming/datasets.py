"""Streaming dataset updates: append-only ingestion and change data capture (CDC) merges."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from facetry.release.changing_table import MergeOnReadTable
from facetry.release.datasets import add_columns
from facetry.sources import files
from facetry.sources.tables import DATASET_CODEC
from facetry.streaming import runner

# Compact the table after this many change batches to keep reads cheap.
BATCHES_PER_SNAPSHOT = 100


class AppendOnlyDataset:
    """An append-only dataset in ``folder`` with exactly-once streaming writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.path = files.join(folder, "rows.parquet")

    def start(
        self,
        stream_df: DataFrame,
        commands: Iterable[tuple[str, str]] = (),
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that adds computed columns to the stream and appends it to the dataset."""
        writer = add_columns(stream_df, commands).writeStream.format("parquet")
        writer = writer.options(path=self.path, compression=DATASET_CODEC)
        return runner.start(writer, self._folder, interval)

    def read(self) -> DataFrame:
        """Read the rows from all committed batches."""
        return self._spark.read.parquet(self.path)


def merge_change_stream(
    table: MergeOnReadTable,
    changes_df: DataFrame,
    interval: str | None = None,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> StreamingQuery:
    """Merge a CDC stream into a table. The stream must be the table's only source of changes.

    The table retains tombstones and change timestamps, so no watermark is needed: a late or
    duplicate change never overwrites a newer one.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.record(batch_df, batch_id)
        if len(table.pending()) >= batches_per_snapshot:
            table.compact()

    return runner.start(
        changes_df.writeStream.foreachBatch(merge_batch), table.folder, interval
    )
