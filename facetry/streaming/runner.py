"""Shared streaming helpers for file sources, deduplication and checkpointed queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from facetry.sources import files

# Snapshots to retain for a small result table, since readers may still be using an older one.
RETAINED_SNAPSHOTS = 10

# Maximum files per micro-batch, so a backlog is processed and checkpointed incrementally.
FILES_PER_BATCH = 1_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using an explicit schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(schema).parquet(input_dir)


def deduplicate_conditions(
    conditions_df: DataFrame, keys: Sequence[str], horizon: str | None
) -> DataFrame:
    """Deduplicate a stream of logged conditions on ``keys`` and return only those columns.

    Without a ``horizon``, deduplication is exact for any arrival order, and the state grows with
    the number of distinct keys, distributed evenly across executors. With one, such as
    ``"2 days"``, a key may be evicted that long after it was first seen, and a later duplicate is
    then emitted again. The watermark uses processing time, so no row is ever dropped as late.
    """
    if horizon is None:
        return conditions_df.select(*keys).dropDuplicates()
    watermarked_df = conditions_df.withColumn(
        "_seen", F.current_timestamp()
    ).withWatermark("_seen", horizon)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).select(*keys)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``folder``, resuming from any existing checkpoint.

    With a trigger ``interval``, such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = files.join(folder, "progress")
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
