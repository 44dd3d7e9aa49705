"""Assign columns to each filter in a batch. A *shape* is a set of filters, stored as positions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetry.browse.filters import Filter, Prefix

_FILTER_TYPES_BY_SELECTIVITY = (
    "select_in",
    "location",
    "select",
    "list_contains",
    "select_list",
    "range",
)


@dataclass(frozen=True)
class FilterSlot:
    """A filter and its position among the batch's filters."""

    filter: Filter
    position: int

    @property
    def filter_type(self) -> str:
        """The type declared in the filter's definition."""
        return self.filter.definition.filter_type

    @property
    def cell(self) -> str:
        """Name of the column holding the filter's input value for each row."""
        return f"cell_{self.position}"

    @property
    def wants(self) -> str:
        """Name of the column holding a selection's conditions (term lists) for this filter."""
        return f"wants_{self.position}"

    def is_wanted(self) -> Column:
        """Return whether the selection has a condition on this filter."""
        return F.size(self.wants) > 0

    def in_shape(self) -> Column:
        """Return whether the ``shape`` column contains this filter's position."""
        return F.array_contains("shape", self.position)

    def common_range(self) -> tuple[Column, Column]:
        """Intersect a range filter's conditions and return the bounds, null where unbounded."""
        ranges = F.flatten(self.wants)
        return F.array_max(ranges["low"]), F.array_min(ranges["high"])

    def any_matches(self, terms: Column) -> Column:
        """Return whether the cell matches any of the terms."""
        has_match = F.exists(
            terms, lambda term: self.filter.matches(F.col(self.cell), term)
        )
        return has_match.eqNullSafe(True)


def assign_slots(filters: Sequence[Filter]) -> list[FilterSlot]:
    """Assign a slot to each filter, ordered by expected selectivity, most selective first."""

    def selectivity_key(filter_: Filter) -> tuple[int, bool]:
        return (
            _FILTER_TYPES_BY_SELECTIVITY.index(filter_.definition.filter_type),
            type(filter_) is not Prefix,
        )

    return [
        FilterSlot(filter_, i)
        for i, filter_ in enumerate(sorted(filters, key=selectivity_key))
    ]


def masked_cells(slots: Sequence[FilterSlot]) -> list[Column]:
    """Return the slots' cell columns, set to null for filters not in the ``shape`` column."""
    return [
        F.when(slot.in_shape(), F.col(slot.cell)).alias(slot.cell) for slot in slots
    ]


def active_filter_mask(slots: Sequence[FilterSlot]) -> Column:
    """Return the selection's shape: the positions of the filters it has conditions on."""
    positions = F.array(*[F.when(slot.is_wanted(), slot.position) for slot in slots])
    return F.array_compact(positions.cast("array<int>"))
