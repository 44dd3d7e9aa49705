"""Create a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every Column makes building wide plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state on disk so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "facetry", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Set master and resources via ``spark-submit``."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in a thread pool so that their Spark jobs share the cluster.

    Results are returned in input order. If an action fails, the others still finish before its
    exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[K, V](
    spark: SparkSession, action: Callable[[K], V], keys: Iterable[K]
) -> dict[K, V]:
    """Return ``{key: action(key)}`` for all keys, evaluated with ``run_concurrently``."""
    keys = list(keys)
    results = run_concurrently(spark, *[partial(action, key) for key in keys])
    return dict(zip(keys, results, strict=True))
