"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from facetry.errors import ConfigError
from facetry.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return folder
        if sc.master.partition("[")[0] != "local":
            raise ConfigError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="facetry-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch space."""
    parent = _temporary_folder.get() or files.join(get_shared_dir(spark), "facetry")
    return files.join(parent, f"{prefix}-{files.unique_suffix()}")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch output to a temporary folder that is deleted on exit.

    DataFrames created in the ``with`` block must be written or collected inside it. Outside such
    a block, scratch output is retained, like Spark's own checkpoints.
    """
    folder = files.ManagedFolder(spark, get_shared_dir(spark), "facetry")
    token = _temporary_folder.set(folder.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, it
    preserves column pruning and gives the planner the actual size, so small results are broadcast.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
