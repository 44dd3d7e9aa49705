"""Streaming jobs over the request log, which may contain late and duplicate rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetry.browse.searches import explode_request_terms, parse_valid_locations
from facetry.operators.intervals import count_overlaps
from facetry.operators.sizing import rebalance
from facetry.operators.skew import lookup_join
from facetry.sources import files
from facetry.sources.scratch import materialize, scratch_path, temporary_scratch
from facetry.sources.versions import VersionStore
from facetry.streaming import runner
from facetry.streaming.datasets import AppendOnlyDataset

MAX_DELAY_HOURS = 6

# Target rows per partition. Features are partitioned by a hash of region (the "shelf" column).
FEATURES_PER_SHELF = 1_000_000

_MICROS_PER_HOUR = 3_600_000_000


class _FeatureLocationIndex:
    """Feature counts per distinct location, hash-partitioned by region for partition pruning."""

    def __init__(self, features_df: DataFrame):
        spark = features_df.sparkSession
        location_columns = ["region", "start", "end", "strand"]
        self._shelf_count = features_df.count() // FEATURES_PER_SHELF + 1
        totals_df = (
            features_df.dropna(subset=location_columns[:3])
            .groupBy(location_columns)
            .agg(F.count("*").alias("row_count"))
            .withColumn("shelf", self._shelf())
        )
        path = scratch_path(spark, "features")
        rebalance(totals_df, "shelf").write.partitionBy("shelf").parquet(path)
        self._totals = spark.read.schema(totals_df.schema).parquet(path)

    def _shelf(self) -> Column:
        return F.pmod(F.hash("region"), F.lit(self._shelf_count))

    def count(self, terms_df: DataFrame) -> DataFrame:
        """Return ``(term, row_count)`` for each valid location. Terms must be distinct."""
        locations_df = parse_valid_locations(terms_df)
        partition_ids = locations_df.agg(F.collect_set(self._shelf())).first()[0]
        candidates_df = self._totals.filter(F.col("shelf").isin(partition_ids))
        return count_overlaps(candidates_df, locations_df, ["row_count"]).select(
            "term", "row_count"
        )


class LocationFeatureCounts:
    """A table in ``folder`` of overlapping feature counts per request and location."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._batches = VersionStore(spark, files.join(folder, "answers"))

    def start(
        self,
        conditions_df: DataFrame,
        features_df: DataFrame,
        interval: str | None = None,
        horizon: str | None = None,
    ) -> StreamingQuery:
        """Count features for a stream of location conditions, once per request and location.

        ``features_df`` is a static DataFrame with ``region``, ``start``, ``end`` and ``strand``. It
        is indexed in scratch storage once, at startup; each batch reads only the partitions that
        contain its regions. For ``horizon`` see ``runner.deduplicate_conditions``.
        """
        feature_index = _FeatureLocationIndex(features_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(batch_df.sparkSession):
                # Switch sessions because adaptive query execution is disabled in the stream's.
                requests_df = materialize(batch_df, features_df.sparkSession)
                counts_df = feature_index.count(requests_df.select("term").distinct())
                result_df = lookup_join(requests_df, counts_df, ["term"], "left")
                self._batches.commit(
                    result_df.withColumnRenamed("term", "location"), batch_id
                )

        deduplicated_df = runner.deduplicate_conditions(
            explode_request_terms(conditions_df), ["request_id", "term"], horizon
        )
        return runner.start(
            deduplicated_df.writeStream.foreachBatch(process_batch),
            self._folder,
            interval,
        )

    def read(self) -> DataFrame:
        """Return ``(request_id, location, row_count)``; the count is null for invalid locations."""
        return self._batches.read()


class FilterUsage:
    """Hourly request counts per view and filter, stored in ``folder``.

    Rows received more than ``MAX_DELAY_HOURS`` after their request are routed to a late-data table
    instead. Lateness depends only on the row's timestamps, not on processing time.

    Each batch writes only the updated counts. Counts never decrease, so the maximum is the latest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.updates = VersionStore(spark, files.join(folder, "counts"))
        self.too_late = AppendOnlyDataset(spark, files.join(folder, "too_late"))

    def start(
        self,
        conditions_df: DataFrame,
        interval: str | None = None,
        horizon: str | None = None,
    ) -> list[StreamingQuery]:
        """Start both tables' queries. For ``horizon`` see ``runner.deduplicate_conditions``."""
        requested_micros = F.unix_micros("requested_at")
        is_late = (
            F.unix_micros("received_at") - requested_micros
            > MAX_DELAY_HOURS * _MICROS_PER_HOUR
        )
        # Truncate to the hour in epoch time so the result is independent of the session time zone.
        hour_start = F.timestamp_micros(
            requested_micros - F.pmod(requested_micros, F.lit(_MICROS_PER_HOUR))
        )

        group_keys = ["hour_start", "view_id", "filter_id"]
        on_time_df = conditions_df.filter(~is_late).withColumn("hour_start", hour_start)
        counts_df = (
            runner.deduplicate_conditions(
                on_time_df.dropna(subset=group_keys),
                [*group_keys, "request_id"],
                horizon,
            )
            .groupBy(group_keys)
            .agg(F.count("*").alias("request_count"))
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(
            self.updates.commit
        )
        return [
            runner.start(writer, self._folder, interval),
            self.too_late.start(conditions_df.filter(is_late), interval=interval),
        ]

    def read(self) -> DataFrame:
        """Return ``(hour_start, view_id, filter_id, request_count)`` as of the latest commit."""
        grouped = self.updates.read().groupBy("hour_start", "view_id", "filter_id")
        return grouped.agg(F.max("request_count").alias("request_count"))
