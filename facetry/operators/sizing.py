"""Size-based heuristics for broadcasting and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.functions.text import column

# Compressed input sizes for rows that are expensive to process: the minimum that justifies a task,
# and the size per core at which Spark's own file splitting already keeps all cores busy.
MIN_BYTES_PER_TASK = 64 * 1024
SUFFICIENT_BYTES_PER_CORE = 16 * 1024 * 1024

# Spark's size estimates ignore compression and exploded rows. A join side whose actual row count
# exceeds this limit is not broadcast, regardless of the estimate.
MAX_BROADCAST_ROWS = 2_000_000


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, usually too high downstream."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_estimated_broadcastable(frame: DataFrame) -> bool:
    """Return whether Spark would broadcast ``frame`` based on its size estimate."""
    return estimated_bytes(frame) <= broadcast_threshold(frame.sparkSession)


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether ``frame`` can be broadcast, by both size estimate and actual row count."""
    return is_estimated_broadcastable(frame) and frame.count() <= MAX_BROADCAST_ROWS


def is_underestimated(frame: DataFrame) -> bool:
    """Return whether ``frame`` looks broadcastable only because the estimate ignores an explode."""
    has_explode = "Generate " in frame._jdf.queryExecution().optimizedPlan().toString()
    return (
        has_explode
        and is_estimated_broadcastable(frame)
        and not is_broadcastable(frame)
    )


def prefilter(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` to drop unmatched rows before a later shuffle.

    Returns ``df`` unchanged if ``keys_df`` is too large to broadcast.
    """
    keys_df = keys_df.select(*map(column, keys))
    if not is_broadcastable(keys_df):
        return df
    filtered_df = df.join(F.broadcast(keys_df), list(keys), "left_semi")
    return filtered_df.select(*map(column, df.columns))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a table that is small on disk but has expensive rows, such as documents.

    Spark sizes tasks by bytes and would leave most cores idle. A table that is large or already
    has a file per task is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    needs_repartition = (
        size_bytes < num_cores * SUFFICIENT_BYTES_PER_CORE
        and num_partitions > max(1, len(df.inputFiles()))
    )
    return df.repartition(num_partitions) if needs_repartition else df


def rebalance(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle into reasonably sized partitions by ``keys``, or round-robin if none are given.

    Falls back to ``repartition`` when adaptive query execution is off, because Spark then ignores
    the rebalance hint.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *keys)
    return df.repartition(int(conf.get("spark.sql.shuffle.partitions")), *keys)
