"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def repeats(items: Column) -> Column:
    """Return the non-null duplicates. An element that occurs n times is returned n - 1 times."""
    sorted_items = F.sort_array(or_empty(items))
    next_items = F.slice(sorted_items, 2, F.size(sorted_items))
    return F.array_compact(
        F.zip_with(sorted_items, next_items, lambda a, b: F.when(a == b, a))
    )


def missing_from(expected: Column, actual: Column) -> Column:
    """Return the distinct non-null elements of ``expected`` that are not in ``actual``.

    Null arrays are treated as empty.
    """
    return F.array_compact(F.array_except(or_empty(expected), or_empty(actual)))


def first_where(records: Column, field: str, value: Column) -> Column:
    """Return the first struct in the array whose ``field`` equals ``value``, or null."""
    return F.get(records, (F.array_position(records[field], value) - 1).cast("int"))


def true_condition_names(**conditions: Column) -> Column:
    """Return the names of the conditions that are true, in the order given."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )


def split_and_trim(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, trim spaces from each part and drop empty parts."""
    parts = F.transform(F.split(text, rf"\Q{delimiter}\E"), lambda part: F.trim(part))
    return F.array_remove(parts, "")
