"""Decompose ranges into a few aligned blocks so they can be matched with an equi-join.

A filter's values are sorted into *buckets*; values with no requested bound between them share one.
A block at level n spans ``4 ** n`` consecutive buckets, so a value belongs to one block per level
and a range needs at most six per level. Block codes start at 1 and are assigned level by level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.browse.batch.slots import FilterSlot
from facetry.frames import explode_variants
from facetry.operators.ordering import OrderedRows
from facetry.operators.sizing import MAX_BROADCAST_ROWS
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

_LEVEL_BITS = 2

_ROLES = ("value", "low", "high")


def _ends(slot: FilterSlot) -> tuple[Column, Column]:
    low, high = slot.common_range()
    return F.coalesce(low, F.lit(float("-inf"))), F.coalesce(high, F.lit(float("inf")))


class RangeBlocks:
    """Maps the values in ``rows`` and the range bounds in ``selections`` to buckets."""

    def __init__(
        self, rows: DataFrame, slots: Sequence[FilterSlot], selections: DataFrame
    ):
        def build_point(
            slot: FilterSlot, value: Column, role: str
        ) -> dict[str, Column]:
            role_flags = {name: F.lit(name == role) for name in _ROLES}
            return {"slot": F.lit(slot.position), "number": value, **role_flags}

        values = [build_point(slot, F.col(slot.cell), "value") for slot in slots]
        bounds = [
            build_point(s, *bound)
            for s in slots
            for bound in zip(_ends(s), ("low", "high"))
        ]
        points = (
            rows.select(explode_variants(values))
            .union(selections.select(explode_variants(bounds)))
            .dropna()
            .groupBy("slot", "number")
            .agg(*[F.bool_or(role).alias(role) for role in _ROLES])
        )
        last_seen_exprs = {
            f"last_{role}": F.when(F.col(role), F.col("number")) for role in _ROLES
        }
        is_boundary = "last_value IS NULL OR low OR last_low > last_value OR last_high >= last_value"
        starts_bucket = F.when(F.col("value") & F.expr(is_boundary), 1).otherwise(0)
        bucketed = (
            OrderedRows.by(points, ["number"], ["slot"])
            .previous_max(**last_seen_exprs)
            .running_sum(up_to=starts_bucket)
        )
        buckets_below = (F.col("up_to") - starts_bucket).alias("below")
        self._slots = slots
        self._places = materialize(
            bucketed.rows.select("slot", "number", "up_to", buckets_below)
        )
        stats = self._places.groupBy("slot").agg(F.max("up_to"), F.count("*")).collect()
        self._place_counts = {
            position: bucket_count for position, bucket_count, _ in stats
        }
        self._number_counts = {position: count for position, _, count in stats}

    def largest_code(self, slot: FilterSlot) -> int:
        """Return an upper bound on the filter's block codes."""
        return self._first_code(slot, self._shifts(slot)[-1] + _LEVEL_BITS) - 1

    def coded(self, rows: DataFrame, slot: FilterSlot) -> DataFrame:
        """Replace the filter column with the ``code`` of the smallest block containing its value."""
        return self._placed(rows, slot, F.col(slot.cell), "up_to", "code").drop(
            slot.cell
        )

    def with_stretches(self, selections: DataFrame) -> DataFrame:
        """Add each range's half-open bucket interval, ``[first, stop)``, to the selections."""
        for slot in self._slots:
            low, high = _ends(slot)
            selections = self._placed(
                selections, slot, low, "below", f"{slot.wants}_first"
            )
            selections = self._placed(
                selections, slot, high, "up_to", f"{slot.wants}_stop"
            )
        return selections

    def holding(self, slot: FilterSlot, code: Column) -> list[Column]:
        """Return the codes of all blocks that contain a row encoded by ``coded``."""
        return [
            self._first_code(slot, shift) + F.shiftright(code - 1, shift)
            for shift in self._shifts(slot)
        ]

    def tiling(self, slot: FilterSlot) -> Column:
        """Return the codes of the largest blocks that exactly cover a ``with_stretches`` range."""

        def get_block_bounds(shift: int) -> tuple[Column, Column]:
            first = F.shiftright(F.col(f"{slot.wants}_first") + (1 << shift) - 1, shift)
            return first, F.shiftright(f"{slot.wants}_stop", shift)

        def get_block_codes(shift: int, first: Column, stop: Column) -> Column:
            offset = self._first_code(slot, shift)
            codes = F.sequence(first + offset, stop + offset - 1)
            return F.when(first < stop, codes).otherwise(F.array())

        edge_blocks = []
        for shift in self._shifts(slot):
            first, stop = get_block_bounds(shift)
            left, right = (
                F.shiftleft(bound, _LEVEL_BITS)
                for bound in get_block_bounds(shift + _LEVEL_BITS)
            )
            edge_blocks.append(get_block_codes(shift, first, F.least(left, stop)))
            edge_blocks.append(get_block_codes(shift, F.greatest(left, right), stop))
        return F.concat(*edge_blocks)

    def _first_code(self, slot: FilterSlot, shift: int) -> int:
        bucket_count = self._place_counts[slot.position]
        return 1 + sum(
            (bucket_count >> lower_shift) + 1
            for lower_shift in range(0, shift, _LEVEL_BITS)
        )

    def _shifts(self, slot: FilterSlot) -> range:
        return range(
            0, max(1, self._place_counts[slot.position].bit_length()), _LEVEL_BITS
        )

    def _placed(
        self,
        rows: DataFrame,
        slot: FilterSlot,
        value: Column,
        bucket_col: str,
        output_col: str,
    ) -> DataFrame:
        lookup_df = self._places.filter(F.col("slot") == slot.position).select(
            "number", bucket_col
        )
        rows = rows.withColumn("number", value)
        if self._number_counts[slot.position] <= MAX_BROADCAST_ROWS:
            joined = rows.join(F.broadcast(lookup_df), "number", "left")
        else:
            joined = lookup_join(rows, lookup_df, ["number"], "left")
        return joined.withColumn(output_col, F.col(bucket_col)).drop(
            "number", bucket_col
        )
