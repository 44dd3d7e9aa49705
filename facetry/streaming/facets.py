"""Streaming aggregation of facet values and their row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetry.operators.facets import MAX_PICK_LIST_VALUES, Facet, aggregate_facet_values
from facetry.sources import files
from facetry.sources.versions import VersionStore
from facetry.streaming import runner


class StreamingFacets:
    """A facet table in ``folder``, written as a full snapshot after each micro-batch.

    The state holds one count per facet value, so it does not grow with the row count and late rows
    are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._snapshots = VersionStore(
            spark, files.join(folder, "counts"), runner.RETAINED_SNAPSHOTS
        )

    def start(
        self, stream_df: DataFrame, facets: Sequence[Facet], interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that counts rows per facet value."""
        counts_df = aggregate_facet_values(
            stream_df, facets, row_count=F.count("*")
        ).drop("label_key", "value_key")
        writer = counts_df.writeStream.outputMode("complete").foreachBatch(
            self._snapshots.commit
        )
        return runner.start(writer, self._folder, interval)

    def read(self) -> DataFrame:
        """Return ``(facet, value, label, row_count, over_limit)`` from the latest snapshot."""
        counts_df = self._snapshots.latest()
        limit_flags_df = counts_df.groupBy("facet").agg(
            (F.count("*") > MAX_PICK_LIST_VALUES).alias("over_limit")
        )
        return counts_df.join(F.broadcast(limit_flags_df), "facet")
