"""Column expressions shared by the corpus operators. None of them uses a Python UDF."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.frames import make_unique_name, record
from facetry.functions.text import column

_SUM_BLOCK_SIZE = 128


def text_or_empty(name: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Return a compact, non-null join key for documents whose ids may be null or duplicated."""
    return record(
        id=F.xxhash64(column(id_column)), text=F.xxhash64(text_or_empty(text_column))
    )


def with_fields(df: DataFrame, struct: Column, names: Iterable[str]) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing any with the same names."""
    temp_column = make_unique_name("_fields", df.columns)
    fields = {name: F.col(temp_column)[name] for name in names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of a non-empty integer array.

    Appending copies the array, so sums are computed across small blocks and then within each block.
    """

    def prefix_sums_from(start: Column, terms: Column) -> Column:
        sums = F.aggregate(
            terms,
            F.array(start).cast("array<int>"),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, F.size(terms))

    def sum_array(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)

    def split_into_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_SUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(numbers, start, _SUM_BLOCK_SIZE)
        )

    return let(
        let(numbers, split_into_blocks),
        lambda blocks: F.flatten(
            F.zip_with(
                prefix_sums_from(F.lit(0), F.transform(blocks, sum_array)),
                blocks,
                prefix_sums_from,
            )
        ),
    )
