"""Evaluate selections that use only pick-list and range filters.

A selection such as "one of these drugs, in these years" expands into disjoint *combinations*, each
with one *part* per active filter: a selected value, or one of the few aligned blocks that cover a
range. A combination's key contains the code of each part, and 0 for inactive filters.

Rows are rolled up one or two filters at a time. Each step emits a row once with the filter unset
and once per part that contains it, keeps only the prefixes of requested keys, and aggregates by
key. Each step therefore builds on the previous rollup, and the fan-out does not grow with the
number of requests or of distinct filter sets. Prefixes are checked with a Bloom filter of bounded
size, so rows are aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.browse.batch.keys import KeyLayout, PickListEncoder
from facetry.browse.batch.range_blocks import RangeBlocks
from facetry.browse.batch.slots import FilterSlot
from facetry.operators import sieve
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

# Approximate blocks per range, used to estimate a selection's cost before the blocks are computed.
_TYPICAL_BLOCKS = 8

_PICK_LISTS_PER_STEP = 2


def is_combinable(slot: FilterSlot) -> bool:
    """Return whether conditions on the filter can be split into disjoint parts."""
    return slot.filter_type in ("select_list", "range")


def combinations_per_value(slots: Sequence[FilterSlot]) -> Column:
    """Estimate a selection's number of combinations per value of its longest pick list."""
    sizes, lengths = [], [F.lit(1)]
    for slot in filter(is_combinable, slots):
        if _is_range_filter(slot):
            sizes.append(F.when(slot.is_wanted(), _TYPICAL_BLOCKS))
        else:
            lengths.append(F.when(slot.is_wanted(), F.size(_allowed_values(slot))))
    other_lengths = F.slice(F.sort_array(F.array(*lengths), asc=False), 2, len(lengths))
    sizes = F.concat(F.array(*sizes).cast("array<int>"), other_lengths)
    return F.aggregate(
        sizes, F.lit(1.0), lambda acc, size: acc * F.greatest(size, F.lit(1))
    )


class Combinations:
    """Expands distinct ``selections`` into combinations over the values in ``cells``.

    Each selection specifies the ``series`` of rows it reads; series are rolled up independently.
    """

    def __init__(
        self, cells: DataFrame, slots: Sequence[FilterSlot], selections: DataFrame
    ):
        self._steps = _steps(
            [slot for slot in slots if is_combinable(slot)], selections
        )
        self._used = [slot for step in self._steps for slot in step]
        self._cells = cells.drop(
            *[slot.cell for slot in slots if slot not in self._used]
        )
        if range_slots := [slot for slot in self._used if _is_range_filter(slot)]:
            self._blocks = RangeBlocks(cells, range_slots, selections)
            selections = self._blocks.with_stretches(selections)
        # Use a surrogate key to avoid repeating a selection's long digest in every combination.
        surrogate_key = F.monotonically_increasing_id().alias("number")
        parts = [self._parts(slot).alias(slot.wants) for slot in self._used]
        self._selections = materialize(
            selections.select("selection", "series", surrogate_key, *parts)
        )
        if pick_list_slots := [
            slot for slot in self._used if not _is_range_filter(slot)
        ]:
            self._picks = PickListEncoder(pick_list_slots, self._selections)
        self._layout = KeyLayout(
            {s.position: self._coder(s).largest_code(s) for s in self._used}
        )

    @property
    def key(self) -> list[str]:
        """The names of the packed key columns."""
        return self._layout.words

    def keyed_rows(self) -> DataFrame:
        """Return ``cells`` with the filter columns replaced by the packed ``key`` columns."""
        rows = self._layout.blank(self._cells)
        for slot in self._used:
            rows = self._layout.packed(self._coder(slot).coded(rows, slot), slot)
        return rows

    def look_up(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Return the aggregated measures for each ``selection`` that has matching rows.

        ``rows`` must contain the ``key`` columns and ``series``; all other columns are measures.
        ``merge_fn(rows, group_cols)`` reduces them to a few rows per group, and must give the same
        result when reapplied to its own output.
        """
        group_cols = [*self.key, "series"]
        requested_keys = self._wanted()
        prefix_hashes = [
            F.xxhash64(*self._layout.only(prefix_slots), "series")
            for prefix_slots in accumulate(self._steps)
        ]
        counts = requested_keys.agg(
            F.count("*"), *map(F.approx_count_distinct, prefix_hashes)
        ).first()[1:]
        rows = merge_fn(rows, group_cols)
        for step, prefix_hash, count in zip(
            self._steps, prefix_hashes, counts, strict=True
        ):
            for slot in step:
                exploded = rows.withColumn("code", F.explode(self._ways(slot)))
                rows = self._layout.packed(exploded.filter(F.isnotnull("code")), slot)
            rows = merge_fn(
                sieve.apply_bloom_filter(rows, requested_keys, prefix_hash, count),
                group_cols,
            )
            if count > sieve.CAPACITY:
                # False positives from a saturated Bloom filter would multiply in later steps.
                valid_prefixes = requested_keys.select(
                    prefix_hash.alias("beginning")
                ).distinct()
                rows = materialize(rows).withColumn("beginning", prefix_hash)
                rows = lookup_join(
                    rows, valid_prefixes, ["beginning"], "left_semi"
                ).drop("beginning")
        aggregated = merge_fn(
            lookup_join(requested_keys, materialize(rows), group_cols).drop(
                *group_cols
            ),
            ["number"],
        )
        return (
            self._selections.select("selection", "number")
            .join(aggregated, "number")
            .drop("number")
        )

    def _coder(self, slot: FilterSlot) -> RangeBlocks | PickListEncoder:
        return self._blocks if _is_range_filter(slot) else self._picks

    def _parts(self, slot: FilterSlot) -> Column:
        """Return a selection's values or range blocks, or ``[null]`` if the filter is inactive."""
        parts = (
            self._blocks.tiling(slot)
            if _is_range_filter(slot)
            else _allowed_values(slot)
        )
        return F.when(slot.is_wanted(), parts).otherwise(F.array(F.lit(None)))

    def _ways(self, slot: FilterSlot) -> Column:
        """Return the codes a row rolls up to. All except 0 are null if no part contains it."""
        code = self._layout.code(slot)
        parts = self._blocks.holding(slot, code) if _is_range_filter(slot) else [code]
        return F.array(F.lit(0), *[F.when(code > 0, part) for part in parts])

    def _wanted(self) -> DataFrame:
        """Return each combination's ``key`` with its selection's ``number`` and ``series``."""
        requested_keys = self._layout.blank(self._selections)
        for slot in self._used:
            part = F.explode(slot.wants)
            if _is_range_filter(slot):
                requested_keys = requested_keys.withColumn("code", part)
            else:
                requested_keys = self._picks.coded(
                    requested_keys.withColumn(slot.cell, part), slot
                )
            requested_keys = self._layout.packed(requested_keys, slot)
        return materialize(requested_keys.select("number", "series", *self.key))


def _is_range_filter(slot: FilterSlot) -> bool:
    return slot.filter_type == "range"


def _steps(
    slots: Sequence[FilterSlot], selections: DataFrame
) -> list[tuple[FilterSlot, ...]]:
    """Group active filters into steps. High-cardinality pick lists prune the most and go first."""
    cardinality_exprs = [
        F.approx_count_distinct(F.when(s.is_wanted(), F.hash(s.wants)), 0.2)
        for s in slots
    ]
    counts = selections.agg(F.array(*cardinality_exprs)).first()[0]
    active_slots = [
        slot
        for count, slot in sorted(zip(counts, slots), key=lambda pair: -pair[0])
        if count
    ]
    pick_list_slots = [slot for slot in active_slots if not _is_range_filter(slot)]
    return [
        *batched(pick_list_slots, _PICK_LISTS_PER_STEP),
        *batched(filter(_is_range_filter, active_slots), 1),
    ]


def _allowed_values(slot: FilterSlot) -> Column:
    """Intersect the values of all of a selection's conditions on a pick-list filter."""
    first_terms = F.get(slot.wants, 0).cast("array<string>")
    return F.aggregate(
        slot.wants, first_terms, lambda acc, terms: F.array_intersect(acc, terms)
    )
