"""Facets: the distinct values of columns, with their labels, counts and display order.

Each table is scanned once regardless of the number of facets, and rows are partially aggregated
before the shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType

from facetry.frames import (
    all_of,
    any_of,
    explode_variants,
    alias_columns,
    record,
    union_all,
    union_named,
)
from facetry.functions.text import as_text, column, normalize_text
from facetry.operators.ordering import add_row_numbers, top_per_group

# Maximum number of values that a pick list can display.
MAX_PICK_LIST_VALUES = 60


@dataclass(frozen=True)
class Facet:
    """A column whose values users choose from.

    ``label`` is an SQL expression over the row and defaults to the value itself. ``target`` is
    the name of the underlying column and defaults to ``name``.
    """

    name: str
    label: str | None = None
    target: str | None = None


def pick_list_status(value_count: Column, limit: int = MAX_PICK_LIST_VALUES) -> Column:
    """Classify a pick list as ``empty``, ``ok`` or ``too_many`` by its number of values."""
    return (
        F.when(value_count == 0, "empty")
        .when(value_count > limit, "too_many")
        .otherwise("ok")
    )


def facet_value_as_string(rows: DataFrame, name: str) -> Column:
    """Convert the column ``name`` of ``rows`` to the string form used for facet values."""
    return as_text(column(name), rows.schema[name].dataType)


def unpivot_facets(
    rows: DataFrame, columns: Sequence[str], *keep: Column | str
) -> DataFrame:
    """Unpivot ``columns`` into ``facet``, ``value`` and the ``keep`` columns; drop null values."""
    cells = explode_variants(
        [
            {"facet": F.lit(name), "value": facet_value_as_string(rows, name)}
            for name in columns
        ]
    )
    return rows.select(cells, *keep).filter(F.col("value").isNotNull())


def count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(facet, value, row_count)`` for the non-null values of ``columns``."""
    return (
        unpivot_facets(rows, columns)
        .groupBy("facet", "value")
        .agg(F.count("*").alias("row_count"))
    )


def aggregate_facet_values(
    rows: DataFrame,
    facets: Sequence[Facet],
    keep: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Return the distinct ``(facet, value, label)`` rows as strings, with aggregated measures.

    Measures may reference the ``keep`` columns. Values and labels are grouped in their native
    types, one slot column per type, and converted to strings after aggregation. The slots are kept
    in ``label_key`` and ``value_key`` so that ``rank_values`` sorts 9 before 10.
    """
    values = {facet.name: column(facet.target or facet.name) for facet in facets}
    labels = {
        facet.name: F.expr(facet.label) for facet in facets if facet.label is not None
    }
    value_slots = _TypedSlots(rows, "value", values)
    label_slots = _TypedSlots(rows, "label", labels)

    cells = explode_variants(
        [
            {"facet": F.lit(name)} | value_slots.of(name) | label_slots.of(name)
            for name in values
        ]
    )
    non_null = rows.select(cells, *keep).dropna("all", subset=list(value_slots.types))
    keys = ["facet", *value_slots.types, *label_slots.types]
    groups = (
        non_null.groupBy(keys).agg(*alias_columns(**measures))
        if measures
        else non_null.distinct()
    )

    value = value_slots.text()
    label = F.when(F.col("facet").isin(list(labels)), label_slots.text()).otherwise(
        value
    )
    return groups.select(
        "facet",
        *alias_columns(value=value, label=label),
        *measures,
        *alias_columns(
            label_key=F.struct(*label_slots.types),
            value_key=F.struct(*value_slots.types),
        ),
    )


class _TypedSlots:
    """Maps expressions to one column per data type, so they can be unpivoted without casting."""

    def __init__(self, rows: DataFrame, prefix: str, expressions: Mapping[str, Column]):
        self.types: dict[str, DataType] = {f"{prefix}_string": StringType()}
        self._filled = {}
        schema = rows.select(*expressions.values()).schema
        for (name, expression), field in zip(expressions.items(), schema, strict=True):
            slot = re.sub(r"\W", "_", f"{prefix}_{field.dataType.simpleString()}")
            if not isinstance(field.dataType, NullType):
                self.types[slot] = field.dataType
                self._filled[name] = {slot: expression}
        self._empty = {
            slot: F.lit(None).cast(dtype) for slot, dtype in self.types.items()
        }

    def of(self, name: str) -> dict[str, Column]:
        return self._empty | self._filled.get(name, {})

    def text(self) -> Column:
        return F.coalesce(
            *[as_text(F.col(slot), dtype) for slot, dtype in self.types.items()]
        )


def rank_values(values: DataFrame, group: Sequence[str] = ("facet",)) -> DataFrame:
    """Add ``value_rank`` to ``aggregate_facet_values`` output, by label (nulls last) then value."""
    order = [F.col("label").isNull(), "label_key", "value_key"]
    return add_row_numbers(values, order, "value_rank", group).drop(
        "label_key", "value_key"
    )


def get_top_values(
    rows: DataFrame, columns: Sequence[str], limit: int = MAX_PICK_LIST_VALUES
) -> DataFrame:
    """Return each column's ``limit`` most frequent values, plus one row aggregating the rest.

    Returns ``(facet, value_rank, value, row_count, value_count)``; the remainder's value is null.
    """
    counts = count_values(rows, columns).withColumn(
        "value_count", F.lit(1).cast("bigint")
    )
    top = top_per_group(
        counts, ["facet"], [F.desc("row_count"), "value"], limit, "value_rank"
    )
    count_cols = ["row_count", "value_count"]
    remainder = (
        counts.select("facet", *count_cols)
        .union(top.select("facet", *[-F.col(name) for name in count_cols]))
        .groupBy("facet")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter(F.col("value_count") > 0)
        .withColumn("value_rank", F.lit(limit + 1))
    )
    return union_all([top, remainder]).select(
        "facet", "value_rank", "value", *count_cols
    )


def drilldown_counts(
    rows: DataFrame, columns: Sequence[str], selection: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows for each value, applying only the selections on the *other* facets.

    Returns ``(facet, value, row_count, selected)`` for every value, including zero counts.
    """
    filters = {
        name: facet_value_as_string(rows, name).isin(list(values))
        for name, values in selection.items()
    }
    flags = {name: f"_holds_{index}" for index, name in enumerate(filters)}
    facet, value = F.col("facet"), F.col("value")
    matches_other_facets = all_of(
        F.col(flag) | (facet == name) for name, flag in flags.items()
    )
    is_selected = any_of(
        (facet == name) & value.isin(list(values)) for name, values in selection.items()
    )
    flagged = rows.withColumns({flags[name]: filters[name] for name in filters})
    return (
        unpivot_facets(flagged, columns, *flags.values())
        .groupBy("facet", "value")
        .agg(F.count_if(matches_other_facets).alias("row_count"))
        .withColumn("selected", is_selected)
    )


def find_label_collisions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ only in case or padding, and the most frequent spelling of each.

    Returns ``(facet, folded, variants, row_count, preferred)``.
    """
    return (
        count_values(rows, columns)
        .groupBy("facet", normalize_text(F.col("value")).alias("folded"))
        .agg(
            F.sort_array(F.collect_list("value")).alias("variants"),
            F.sum("row_count").alias("row_count"),
            F.min_by("value", F.struct(-F.col("row_count"), "value")).alias(
                "preferred"
            ),
        )
        .filter(F.size("variants") > 1)
    )


def count_array_elements(
    rows: DataFrame,
    arrays: Mapping[str, Column],
    keep: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Aggregate measures by ``(facet, value)`` for each non-null element of the array columns.

    Arrays are deduplicated first, so a row counts at most once per element.
    """
    cells = F.array(
        *[record(facet=F.lit(name), items=items) for name, items in arrays.items()]
    )
    return (
        rows.select(F.inline(cells), *keep)
        .select("facet", F.explode(F.array_distinct("items")).alias("value"), *keep)
        .filter(F.col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(*alias_columns(**measures))
    )


def compare_facets(
    tables: Mapping[str, DataFrame], columns: Sequence[str], entity_col: str
) -> DataFrame:
    """Compare the value distributions of shared facets across tables.

    Returns ``facet``, ``value``, ``rows`` (a struct with one count per table) and ``shared``: the
    number of distinct non-null entities that have the value in every table.
    """
    cells = union_named(
        {
            name: unpivot_facets(rows, columns, column(entity_col).alias("entity"))
            for name, rows in tables.items()
        },
        "table",
    )
    count_cols = {name: f"rows_{index}" for index, name in enumerate(tables)}
    per_entity = cells.groupBy("facet", "value", "entity").agg(
        *[
            F.count_if(F.col("table") == name).alias(col)
            for name, col in count_cols.items()
        ]
    )
    in_all_tables = all_of(F.col(col) > 0 for col in count_cols.values())
    return per_entity.groupBy("facet", "value").agg(
        record(**{name: F.sum(col) for name, col in count_cols.items()}).alias("rows"),
        F.count_if(F.col("entity").isNotNull() & in_all_tables).alias("shared"),
    )


def update_counts(
    counts: DataFrame, columns: Sequence[str], removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update a ``count_values`` result, scanning only the removed and added rows."""
    decrements = count_values(removed, columns).withColumn(
        "row_count", -F.col("row_count")
    )
    return (
        union_all([counts, decrements, count_values(added, columns)])
        .groupBy("facet", "value")
        .agg(F.sum("row_count").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def compare_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(facet, value, old_count, new_count, status)`` for two ``count_values`` results."""
    joined = old.withColumnRenamed("row_count", "old_count").join(
        new.withColumnRenamed("row_count", "new_count"), ["facet", "value"], "full"
    )
    status = (
        F.when(F.col("old_count") == 0, "added")
        .when(F.col("new_count") == 0, "removed")
        .otherwise("kept")
    )
    return joined.fillna(0, ["old_count", "new_count"]).withColumn("status", status)
