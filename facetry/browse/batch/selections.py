"""Group logged conditions into one row per request and classify them by evaluation strategy."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.browse.batch.anchors import count_matching_cells
from facetry.browse.batch.choices import combinations_per_value, is_combinable
from facetry.browse.batch.slots import FilterSlot, assign_slots
from facetry.browse.filters import Filter
from facetry.frames import all_of
from facetry.functions.text import digest
from facetry.operators.sizing import repartition_small_input
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

# Selections with more combinations than this per selected value use the anchor strategy. A single
# long list doesn't qualify: its combinations scale with the list, its matches with the dataset.
MAX_COMBINATIONS = 1_000

# Approximate limit on conditions aggregated into one row. Larger requests are split into parts.
MAX_CONDITIONS = 500


@dataclass(frozen=True)
class GroupedRequests:
    """Logged requests with their distinct conditions per filter, hashed into ``selection``.

    ``whole`` has one row per request and an ``is_choice`` flag. Oversized requests are instead
    split across multiple rows in ``parts``, which is None if there are no such requests.
    """

    slots: Sequence[FilterSlot]
    whole: DataFrame
    parts: DataFrame | None

    @classmethod
    def gather(cls, filters: Sequence[Filter], conditions: DataFrame) -> Self:
        """Group rows of ``(request_id, filter_id, terms, low, high)`` by request.

        Conditions on filters that are not in ``filters`` are ignored.
        """
        slots, parts = assign_slots(filters), None
        oversized_df = (
            conditions.groupBy("request_id")
            .count()
            .filter(F.col("count") > MAX_CONDITIONS)
        )
        if not oversized_df.isEmpty():
            sizes_df = materialize(oversized_df.toDF("request_id", "_length"))
            joined_df = lookup_join(conditions, sizes_df, ["request_id"], "left")
            condition_hash = F.xxhash64("filter_id", "terms", "low", "high")
            part_id = F.pmod(condition_hash, F.ceil(F.col("_length") / MAX_CONDITIONS))
            split_df = joined_df.filter(F.isnotnull("_length")).withColumn(
                "part", part_id
            )
            parts = materialize(
                _group_conditions(split_df, slots, "request_id", "part")
            )
            conditions = joined_df.filter(F.isnull("_length"))
        is_choice = all_of(
            ~slot.is_wanted() for slot in slots if not is_combinable(slot)
        )
        is_choice &= combinations_per_value(slots) <= MAX_COMBINATIONS
        unsplit_df = _group_conditions(
            repartition_small_input(conditions), slots, "request_id"
        ).withColumn("is_choice", is_choice)
        return cls(slots, materialize(unsplit_df), parts)

    def cells(self, rows: DataFrame, *extra_cols) -> DataFrame:
        """Select each filter's cell (its input value) from ``rows``, plus any extra columns."""
        return rows.select(
            *[slot.filter.cell().alias(slot.cell) for slot in self.slots], *extra_cols
        )

    def selections(self, is_choice: bool) -> DataFrame:
        """Return the distinct selections of unsplit requests with the given ``is_choice`` flag."""
        return (
            self.whole.filter(F.col("is_choice") == is_choice)
            .drop("request_id")
            .distinct()
        )

    def matches_of_parts(self, cells_df: DataFrame) -> DataFrame:
        """Return ``request_id``, the distinct cells matching all its parts, and their ``count``."""
        matched_parts_df = (
            count_matching_cells(cells_df, self.slots, self.parts)
            .groupBy("request_id", *cells_df.columns, "count")
            .agg(F.count("*").alias("parts"))
        )
        total_parts_df = self.parts.groupBy("request_id").agg(
            F.count("*").alias("parts")
        )
        return lookup_join(
            matched_parts_df, total_parts_df, ["request_id", "parts"], "left_semi"
        ).drop("parts")


def _group_conditions(
    conditions: DataFrame, slots: Sequence[FilterSlot], *keys: str
) -> DataFrame:
    agg_exprs = []
    for slot in slots:
        terms = F.when(
            F.col("filter_id") == slot.filter.definition.id, slot.filter.logged_terms()
        )
        agg_exprs.append(F.sort_array(F.collect_set(terms)).alias(slot.wants))
    # The placeholder makes this a valid aggregation even for a view without filters.
    grouped_df = conditions.groupBy(*keys).agg(
        F.lit(None).alias("selection"), *agg_exprs
    )
    return grouped_df.withColumn(
        "selection", digest(*[F.col(slot.wants) for slot in slots])
    )
