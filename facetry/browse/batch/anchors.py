"""Evaluate arbitrary selections starting from their most selective condition, the *anchor*.

An equi-join finds the rows that match the anchor. These are pre-aggregated by the filter columns
that the remaining conditions reference before those conditions are applied.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.browse.batch.places import count_location_matches
from facetry.browse.batch.slots import FilterSlot, masked_cells, active_filter_mask
from facetry.browse.filters import Filter, Location, Range, TextFilter
from facetry.frames import all_of, literal_list, alias_columns, union_all
from facetry.functions.text import digest
from facetry.operators.ranges import count_in_ranges
from facetry.operators.sizing import prefilter
from facetry.operators.skew import join_if_cheap, skew_join
from facetry.session import run_concurrently
from facetry.sources.scratch import materialize

# Sentinel anchor for range-only selections. It has a single empty term that matches every row.
_ALL_ROWS = -1


def count_anchored(
    cells: DataFrame, slots: Sequence[FilterSlot], selections: DataFrame
) -> DataFrame:
    """Return ``(selection, row_count)`` for the distinct selections."""
    plans = materialize(_extract_anchors(selections, slots, active_filter_mask(slots)))
    hits = _SearchMatcher(cells, slots, plans).hits()
    plans = plans.drop("texts", "places")
    joined = join_if_cheap(hits, plans, ["search"])
    if joined is None:
        return _count_with_running_sums(hits, slots, plans)
    return (
        joined.filter(_matches_all_conditions(slots))
        .groupBy("selection")
        .agg(F.sum("count").alias("row_count"))
    )


def count_matching_cells(
    cells: DataFrame, slots: Sequence[FilterSlot], selections: DataFrame
) -> DataFrame:
    """Join each selection to its distinct matching rows in ``cells``, with a ``count`` for each.

    Columns of ``cells`` that do not belong to a slot are passed through.
    """
    all_positions = literal_list([slot.position for slot in slots], "int")
    plans = materialize(_extract_anchors(selections, slots, all_positions))
    hits = _SearchMatcher(cells, slots, plans).hits()
    return skew_join(hits, plans.drop("texts", "places"), ["search"]).filter(
        _matches_all_conditions(slots)
    )


def _matches_all_conditions(slots: Sequence[FilterSlot]) -> Column:
    return all_of(F.forall(slot.wants, slot.any_matches) for slot in slots)


def _count_with_running_sums(
    hits: DataFrame, slots: Sequence[FilterSlot], plans: DataFrame
) -> DataFrame:
    """Count matches, joining hits once per ``base`` (selections that differ only in one range)."""
    range_slot = next((slot for slot in slots if isinstance(slot.filter, Range)), None)
    other_slots = [slot for slot in slots if slot is not range_slot]
    base_cols = ["search", "shape", *[slot.wants for slot in other_slots]]
    plans = plans.withColumn("base", digest(*map(F.col, base_cols)))
    joined = skew_join(hits, plans.select("base", *base_cols).distinct(), ["search"])

    value = low = high = F.lit(0.0)
    if range_slot:
        value = F.when(range_slot.in_shape(), F.col(range_slot.cell)).otherwise(value)
        low, high = range_slot.common_range()
    totals = (
        joined.filter(_matches_all_conditions(other_slots))
        .groupBy("base", value.alias("value"))
        .agg(F.sum("count").alias("row_count"))
    )
    bounds = plans.select("selection", "base", *alias_columns(low=low, high=high))
    return count_in_ranges(totals, bounds, ["base"]).select("selection", "row_count")


def _extract_anchors(
    selections: DataFrame, slots: Sequence[FilterSlot], shape: Column
) -> DataFrame:
    """Extract each selection's anchor: one condition's ``texts``, or all conditions' ``places``.

    ``anchor`` is the anchor filter's position. ``shape`` is evaluated after extraction and lists
    the filters whose columns are kept. Selections that match on all four share a ``search`` key.
    """
    positions, residual_conditions = [], {}
    texts = [F.when(F.col("anchor") == _ALL_ROWS, F.array(F.lit("")))]
    locations = [F.lit(None).cast(f"array<array<{Location.TERM_TYPE}>>")]
    for slot in slots:
        if not isinstance(slot.filter, Range):
            is_anchor = F.col("anchor") == slot.position
            conditions = F.col(slot.wants)
            positions.append(F.when(slot.is_wanted(), slot.position))
            if isinstance(slot.filter, Location):
                locations.append(F.when(is_anchor, conditions))
                remaining = F.slice(conditions, 1, 0)
            else:
                texts.append(F.when(is_anchor, conditions[0]))
                remaining = F.slice(conditions, 2, F.size(conditions))
            residual_conditions[slot.wants] = F.when(is_anchor, remaining).otherwise(
                conditions
            )
    return (
        selections.withColumn("anchor", F.coalesce(*positions, F.lit(_ALL_ROWS)))
        .withColumns(
            {
                "texts": F.coalesce(*texts),
                "places": F.coalesce(*locations),
                **residual_conditions,
            }
        )
        .withColumn("shape", shape)
        .withColumn(
            "search", digest(*map(F.col, ["anchor", "shape", "texts", "places"]))
        )
    )


class _SearchMatcher:
    """Finds the matching rows for each search. A row that matches several terms is counted once."""

    def __init__(self, cells: DataFrame, slots: Sequence[FilterSlot], plans: DataFrame):
        self._cells = cells
        self._slots = slots
        self._plans = plans
        self._carried = cells.drop(*[slot.cell for slot in slots]).columns
        active_filters = plans.select(
            "anchor", F.explode_outer("shape").alias("position")
        )
        self._looked_at = dict(
            active_filters.groupBy("anchor").agg(F.collect_set("position")).collect()
        )

    def hits(self) -> DataFrame:
        """Count matches by search and filter values, nulling filters not in the search's shape."""
        location_slots = self._anchors(Location)
        jobs = [partial(self._by_place, slot) for slot in location_slots]
        if len(self._looked_at) > len(location_slots):
            jobs.append(self._by_text)
        # Union with empty DataFrames so the schema includes columns that no search references.
        schema_dfs = (
            self._plans.select("search", "shape", F.lit(0).alias("count")),
            self._cells,
        )
        results = run_concurrently(self._cells.sparkSession, *jobs) + [
            df.limit(0) for df in schema_dfs
        ]
        grouped = union_all(results).groupBy(
            "search", *masked_cells(self._slots), *self._carried
        )
        return materialize(
            grouped.agg(F.sum("count").alias("count")).filter("count > 0")
        )

    def _anchors(self, filter_cls: type[Filter]) -> list[FilterSlot]:
        slots = (slot for slot in self._slots if slot.position in self._looked_at)
        return [slot for slot in slots if isinstance(slot.filter, filter_cls)]

    def _needed(self, anchor: int) -> list[FilterSlot]:
        return [
            slot for slot in self._slots if slot.position in self._looked_at[anchor]
        ]

    def _searches(self, terms_col: str) -> DataFrame:
        return (
            self._plans.select("search", "anchor", "shape", terms_col)
            .dropna()
            .distinct()
        )

    def _by_text(self) -> DataFrame:
        """Match all text anchors in a single join against rows pre-aggregated by term."""
        anchor_dfs, slots = [], self._anchors(TextFilter)
        terms = (
            self._searches("texts").withColumn("term", F.explode("texts")).drop("texts")
        )
        terms = materialize(terms)
        if _ALL_ROWS in self._looked_at:
            anchor_dfs.append(
                self._cut_down(_ALL_ROWS, self._cells.withColumn("term", F.lit("")))
            )
        for slot in slots:
            slot_terms = terms.filter(F.col("anchor") == slot.position)
            rows = slot.filter.with_terms(self._cells, slot.cell, slot_terms)
            anchor_dfs.append(self._cut_down(slot.position, rows))
        rows = prefilter(union_all(anchor_dfs), terms, ["anchor", "term"])
        rows = materialize(rows.groupBy(rows.columns).count())
        joined = skew_join(rows, terms, ["anchor", "term"])
        overlapping_anchors = [
            slot.position for slot in slots if slot.filter.terms_overlap
        ]
        if not overlapping_anchors:
            return joined
        # Null out the term to deduplicate rows that match several terms of the same search.
        dedup_term = F.when(~F.col("anchor").isin(overlapping_anchors), F.col("term"))
        return joined.withColumn("term", dedup_term).distinct()

    def _cut_down(self, anchor: int, rows: DataFrame) -> DataFrame:
        """Prune unused columns, keeping the anchor's if a row can match two terms of one search."""
        required_slots = self._needed(anchor)
        required_cols = [
            slot.cell
            for slot in self._slots
            if slot in required_slots
            or (slot.position == anchor and slot.filter.terms_overlap)
        ]
        return rows.select(
            F.lit(anchor).alias("anchor"), "term", *required_cols, *self._carried
        )

    def _by_place(self, slot: FilterSlot) -> DataFrame:
        searches = self._searches("places").filter(F.col("anchor") == slot.position)
        return count_location_matches(
            self._cells, slot, self._needed(slot.position), self._carried, searches
        )
