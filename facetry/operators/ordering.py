"""Ranks and running totals over groups of any size.

A window function sorts each group in a single task. To avoid that bottleneck, rows are
range-partitioned, the window is evaluated within each partition, and the result is combined with
the aggregate of the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from facetry.sources.scratch import materialize

_SLICE = "_slice"

# A group is skewed if it has more than _SKEW_FACTOR times the requested number of rows. Bounds are
# broadcast for at most _MAX_BOUNDED_GROUPS skewed groups; smaller groups are not pruned.
_SKEW_FACTOR = 10
_MAX_BOUNDED_GROUPS = 20_000


@dataclass(frozen=True)
class OrderedRows:
    """Rows in a fixed order within groups, to which running aggregates can be added."""

    sliced: DataFrame
    order: tuple[Column | str, ...]
    group: tuple[str, ...]

    @classmethod
    def by(
        cls, rows: DataFrame, order: Sequence[Column | str], group: Sequence[str] = ()
    ) -> Self:
        """Range-partition and materialize ``rows``, so that all readers see the same boundaries.

        The source partition id is used as a tiebreaker, so even a large number of identical rows
        is spread over several partitions.
        """
        partitioned = (
            rows.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(*group, *order, "_origin")
            .withColumn(_SLICE, F.spark_partition_id())
            .drop("_origin")
        )
        return cls(materialize(partitioned), tuple(order), tuple(group))

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(_SLICE)

    def running_sum(self, **values: Column) -> Self:
        """Add the running sum of each named value, including the current row."""
        frame = self._own_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._scan(
            values, frame, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def running_max(self, **values: Column) -> Self:
        """Add the running maximum of each named value, including ties in the same partition."""
        frame = self._own_slice.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._scan(values, frame, F.max, F.greatest)

    def previous_max(self, **values: Column) -> Self:
        """Add the maximum of each named value over preceding rows; null in a group's first row."""
        frame = self._own_slice.rowsBetween(Window.unboundedPreceding, -1)
        return self._scan(values, frame, F.max, F.greatest)

    @property
    def _own_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.group).orderBy(*self.order)

    def _scan(
        self,
        values: Mapping[str, Column],
        frame: WindowSpec,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        join_key = F.struct(_SLICE, *self.group).alias("_place")
        carry_cols = {name: f"_carried_{name}" for name in values}

        prior_partitions = (
            Window.partitionBy(*self.group)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only groups that span a partition boundary have a carry: at most one row per partition.
        carry = (
            self.sliced.groupBy(_SLICE, *self.group)
            .agg(
                *[
                    aggregate(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .select(
                join_key,
                *[
                    aggregate(F.col(n)).over(prior_partitions).alias(n)
                    for n in carry_cols.values()
                ],
            )
            .dropna("all", subset=list(carry_cols.values()))
        )

        local_aggs = [
            aggregate(value).over(frame).alias(name) for name, value in values.items()
        ]
        scanned = (
            self.sliced.select("*", *local_aggs)
            .select("*", join_key)
            .join(F.broadcast(carry), "_place", "left")
            .withColumns(
                {name: combine(F.col(name), F.col(carry_cols[name])) for name in values}
            )
            .drop("_place", *carry_cols.values())
        )
        return replace(self, sliced=scanned)


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add the bigint column ``name`` with gapless, 1-based row numbers within each group.

    Tied rows get consecutive numbers.
    """
    return OrderedRows.by(rows, order, group).running_sum(**{name: F.lit(1)}).rows


def sort_balanced(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort like ``rows.orderBy(order)``, but spread ties over adjacent partitions to avoid skew."""
    with_origin = rows.withColumn("_origin", F.spark_partition_id())
    return with_origin.orderBy(*order, "_origin").drop("_origin")


def select_top_k_candidates(
    rows: DataFrame,
    group: Sequence[str],
    sort_keys: Mapping[int, Column],
    count: int,
    row_id: Column,
    name: str,
) -> DataFrame:
    """Return each row once per sort key for which it may be in the top ``count`` of its group.

    The column ``name`` holds the sort key's id. A sort key is a non-null expression, such as a
    struct. Each skewed group is hashed into ``count`` buckets by ``row_id``. A row that sorts after
    every bucket's minimum has at least ``count`` rows before it and is pruned. One pass computes
    these bounds for all sort keys, and only the bucket minimums are shuffled.
    """
    prunable = rows
    bound_cols = {key_id: f"_bound_{key_id}" for key_id in sort_keys}
    if group:
        sizes = rows.groupBy(*group).agg(F.count("*").alias("_size"))
        skewed = sizes.filter(F.col("_size") > _SKEW_FACTOR * count).orderBy(
            F.desc("_size"), *group
        )
        prunable = rows.join(
            F.broadcast(skewed.limit(_MAX_BOUNDED_GROUPS)), list(group), "left_semi"
        )
    bounds = (
        prunable.groupBy(F.pmod(F.xxhash64(row_id), F.lit(max(count, 1))), *group)
        .agg(
            F.count("*"),
            *[
                F.min(sort_keys[key_id]).alias(col)
                for key_id, col in bound_cols.items()
            ],
        )
        .groupBy(*group)
        .agg(
            F.count("*").alias("_hands"),
            *[F.max(col).alias(col) for col in bound_cols.values()],
        )
        .filter(F.col("_hands") == count)
        .select(*group, F.struct("_hands", *bound_cols.values()).alias("_bounds"))
    )
    if group:
        rows = rows.join(F.broadcast(bounds), list(group), "left")
    else:
        rows = rows.withColumn("_bounds", bounds.scalar())
    limits = F.col("_bounds")
    matching_ids = [
        F.when(limits.isNull() | (sort_keys[n] <= limits[col]), n)
        for n, col in bound_cols.items()
    ]
    exploded_ids = F.explode(F.array(*matching_ids).cast("array<bigint>"))
    return rows.withColumn(name, exploded_ids).filter(F.isnotnull(name)).drop("_bounds")


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, with their row number in the int column ``name``."""
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if count <= int(threshold):
        # Spark applies a limit this small in each task before the shuffle, bounding the group size.
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        return rows.withColumn(name, row_number).filter(F.col(name) <= count)
    top = add_row_numbers(rows, order, name, group).filter(F.col(name) <= count)
    return top.withColumn(name, F.col(name).cast("int"))
