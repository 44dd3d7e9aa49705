"""Skew-aware equi-joins that salt hot keys to spread them across tasks.

An initial job counts rows per key, reading only the join key columns. For each hot key, one side
is split into salt buckets and the other is replicated to every bucket. Adaptive query execution
is not a substitute: it does not split a join whose other side was just aggregated, and it detects
skew by input size rather than join output size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.frames import literal_frame, alias_columns, union_all
from facetry.functions.text import column
from facetry.operators.sizing import (
    MAX_BROADCAST_ROWS,
    is_underestimated,
    is_estimated_broadcastable,
)

# Session config: a key is never salted unless its input or output row count exceeds this value.
ROWS_PER_KEY_SETTING = "spark.facetry.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 200_000

# Session config: maximum join fan-out per input row when the pairs are only tested or counted.
PAIRS_PER_ROW_SETTING = "spark.facetry.pairsPerRow"
DEFAULT_PAIRS_PER_ROW = 50

# Caps the hot key list, which is collected and broadcast. Keys beyond the cap are joined without
# salting, and each accounts for less than 1 / MAX_HOT_KEYS of the total cost.
MAX_HOT_KEYS = 10_000


def rows_per_key(spark: SparkSession) -> int:
    """Return the session's value of ``ROWS_PER_KEY_SETTING``."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))


def pairs_per_row(spark: SparkSession) -> int:
    """Return the session's value of ``PAIRS_PER_ROW_SETTING``."""
    return int(spark.conf.get(PAIRS_PER_ROW_SETTING, str(DEFAULT_PAIRS_PER_ROW)))


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. Salting is skipped if ``table`` is small enough
    for Spark to broadcast or ``rows`` is too small to have hot keys. Otherwise the join keys of
    ``rows`` are read twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"lookup_join does not support {how!r} joins")
    join = _SkewJoin(rows, table, list(keys))
    small_sides = [table] if is_estimated_broadcastable(table) else []
    # Of the supported join types, only inner lets Spark broadcast the left side.
    if (how == "inner" or not small_sides) and is_estimated_broadcastable(rows):
        small_sides.append(rows)
    if any(map(is_underestimated, small_sides)):
        join = replace(join, right=table.hint("merge"))
    elif small_sides:
        return join.plain(how)
    return join.split(how, join.census(count_right=False))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that handles hot keys on either or both sides.

    The join keys of both inputs are read twice, so pass scans or materialized DataFrames.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"skew_join does not support {how!r} joins")
    join = _SkewJoin(left, right, list(keys))
    stats = join.census(count_right=True)
    if how == "left" and not stats.hot_keys:
        return join.split(how, stats)
    matched_df = join.thinned(stats).split("inner", stats)
    if how == "inner":
        return matched_df
    # A salted outer join would emit a replicated row as unmatched for every empty salt bucket.
    right_keys = right.select(*map(column, keys)).distinct()
    return union_all([matched_df, lookup_join(left, right_keys, keys, "left_anti")])


def join_if_cheap(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the inner ``skew_join``, or None if its fan-out per input row would be too high.

    Intended for callers that do not need every pair and have a more complex fallback.
    """
    join = _SkewJoin(left, right, list(keys))
    stats = join.census(count_right=True)
    if stats.work > pairs_per_row(left.sparkSession) * (stats.left + stats.right):
        return None
    return join.thinned(stats).split("inner", stats)


@dataclass(frozen=True)
class _KeyStats:
    """Statistics on the distribution of join keys.

    ``hot_keys`` lists each hot key's hash, salt bucket count and whether to split the left side.
    ``lonely`` counts the unmatched rows on both sides. ``work`` is the total cost, where a key's
    cost is the larger of its input and output row counts.
    """

    hot_keys: list[tuple[int, int, bool]]
    left: int
    right: int
    lonely: int
    work: float


@dataclass(frozen=True)
class _SkewJoin:
    left: DataFrame
    right: DataFrame
    keys: list[str]

    @property
    def tasks(self) -> int:
        """The number of shuffle partitions."""
        return int(self.left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @property
    def _key_hash(self) -> Column:
        """The join key hash, using the left side's types so equal keys match across both sides."""
        left_schema = self.left.schema.toNullable()
        return F.xxhash64(
            *[column(key).try_cast(left_schema[key].dataType) for key in self.keys]
        )

    def census(self, count_right: bool) -> _KeyStats:
        """Collect key statistics and find hot keys, which cost over half the per-task average."""
        min_hot_key_cost = rows_per_key(self.left.sparkSession)
        key_hashes = self.left.select(
            self._key_hash.alias("key_hash"), F.lit(True).alias("is_left")
        )
        if count_right:
            key_hashes = key_hashes.union(
                self.right.select(self._key_hash, F.lit(False))
            )
        left_count = F.col("left")
        right_count = F.col("right")
        cost = F.greatest(
            left_count.cast("double") * right_count, left_count + right_count
        )
        unmatched_count = F.when(
            F.least(left_count, right_count) == 0, left_count + right_count
        ).otherwise(0)
        metrics = {
            "work": cost,
            "left": left_count,
            "right": right_count,
            "lonely": unmatched_count,
        }
        # Aggregate all low-cost keys under a null hash and sort the grand total first.
        stats_rows = (
            key_hashes.groupBy("key_hash")
            .agg(
                *alias_columns(
                    left=F.count_if("is_left"), right=F.count_if(~F.col("is_left"))
                )
            )
            .withColumn("key_hash", F.when(cost > min_hot_key_cost, F.col("key_hash")))
            .rollup("key_hash")
            .agg(
                *alias_columns(
                    is_total=F.grouping_id(),
                    **{name: F.sum(expr) for name, expr in metrics.items()},
                )
            )
            .orderBy(F.desc("is_total"), F.desc("work"))
            .limit(MAX_HOT_KEYS + 2)
            .collect()
        )
        totals = {name: stats_rows[0][name] if stats_rows else 0 for name in metrics}
        skew_threshold = max(min_hot_key_cost, totals["work"] / (2 * self.tasks))
        hot_keys = [
            (
                row.key_hash,
                math.ceil(4 * row.work / skew_threshold),
                row.left >= row.right,
            )
            for row in stats_rows
            if row.key_hash is not None and row.work > skew_threshold
        ]
        return _KeyStats(hot_keys, **totals)

    def thinned(self, stats: _KeyStats) -> Self:
        """Drop unmatched rows from the larger side of an inner join before the shuffle.

        Only applies if most rows are unmatched and the smaller side's key hashes can be broadcast.
        """
        left_is_larger = stats.left > stats.right
        large_df, small_df = (
            (self.left, self.right) if left_is_larger else (self.right, self.left)
        )
        needs_shuffle = stats.hot_keys or not is_estimated_broadcastable(small_df)
        should_prefilter = (
            needs_shuffle and stats.lonely > (stats.left + stats.right) / 2
        )
        if not should_prefilter or min(stats.left, stats.right) > MAX_BROADCAST_ROWS:
            return self
        key_hashes = F.broadcast(small_df.select(self._key_hash.alias("_partner")))
        filtered_df = large_df.join(
            key_hashes, self._key_hash == F.col("_partner"), "left_semi"
        )
        return (
            replace(self, left=filtered_df)
            if left_is_larger
            else replace(self, right=filtered_df)
        )

    def plain(self, how: str) -> DataFrame:
        """Perform a regular Spark join, preserving the left side's column order."""
        output_columns = list(self.left.columns)
        if how in ("inner", "left"):
            output_columns += [
                name for name in self.right.columns if name not in self.keys
            ]
        return self.left.join(self.right, self.keys, how).select(
            *map(column, output_columns)
        )

    def split(self, how: str, stats: _KeyStats) -> DataFrame:
        """Perform the join, salting any hot keys."""
        left, right, keys = self.left, self.right, self.keys
        if stats.hot_keys:
            schema = "_key_hash bigint, _pieces int, _split_left boolean"
            hot_keys = F.broadcast(
                literal_frame(left.sparkSession, stats.hot_keys, schema)
            )
            keys = [*keys, "_salt"]
            # Set the partition count so small partitions with a large output are not coalesced.
            left, right = (
                self._salted(
                    side, hot_keys, is_left, multiplies=stats.right > 0
                ).repartition(self.tasks, *map(column, keys))
                for side, is_left in ((left, True), (right, False))
            )
        side_counts = (self.left, stats.left), (self.right, stats.right)
        if any(
            count > MAX_BROADCAST_ROWS and is_estimated_broadcastable(side)
            for side, count in side_counts
        ):
            right = right.hint("merge")
        return _SkewJoin(left, right, keys).plain(how).drop("_salt")

    def _salted(
        self, side: DataFrame, hot_keys: DataFrame, is_left: bool, multiplies: bool
    ) -> DataFrame:
        """Add ``_salt``: one bucket per row on the split side, all buckets on the replicated side.

        The salt depends on a row's content and source partition. If the join fans out
        (``multiplies``), even identical rows in one partition must be spread across buckets, so
        rows are sorted by content hash and salted by position. Both methods are deterministic
        across task retries.
        """
        hashable_columns = [
            (
                column(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else column(name)
            )
            for name, dtype in side.dtypes
        ]
        hashes = {
            "_key_hash": self._key_hash,
            "_turn": F.xxhash64(F.spark_partition_id(), *hashable_columns),
        }
        hashed_df = side.withColumns(hashes)
        if multiplies:
            position_hash = F.xxhash64(F.monotonically_increasing_id())
            hashed_df = hashed_df.sortWithinPartitions("_turn").withColumn(
                "_turn", position_hash
            )
        num_buckets = F.col("_pieces")
        salts = (
            F.when(num_buckets.isNull(), F.array(F.lit(0)))
            .when(
                F.col("_split_left") == is_left,
                F.array(F.pmod("_turn", num_buckets).cast("int")),
            )
            .otherwise(F.sequence(F.lit(0), num_buckets - 1))
        )
        return hashed_df.join(hot_keys, "_key_hash", "left").select(
            *map(column, side.columns), F.explode(salts).alias("_salt")
        )
