"""Small DataFrame helpers used throughout the library."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from facetry.errors import ConfigError

# Sanity limit on the config and catalog rows collected to the driver to build query plans.
MAX_METADATA_ROWS = 100_000


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, readable without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def literal_list(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array column from a single literal, regardless of the number of values."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_lookup(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a constant map column from a small dictionary. Values may be nested."""
    return F.from_json(F.lit(json.dumps(dict(entries))), f"map<string, {value_type}>")


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect a metadata table, raising ``ConfigError`` if it exceeds ``MAX_METADATA_ROWS``."""
    rows = df.limit(MAX_METADATA_ROWS + 1).collect()
    if len(rows) > MAX_METADATA_ROWS:
        raise ConfigError(f"{description} has more than {MAX_METADATA_ROWS} rows")
    return rows


def find_field(schema: StructType, name: str) -> StructField | None:
    """Resolve a field name as SQL would: exact match first, then case-insensitive."""
    if name in schema.names:
        return schema[name]
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Prefix ``candidate`` with underscores until it matches no existing name, ignoring case."""
    existing_lower = {name.lower() for name in existing_names}
    while candidate.lower() in existing_lower:
        candidate = f"_{candidate}"
    return candidate


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_named(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union DataFrames, prepending a column that holds the name of each source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(name_column), "*") for name, df in dfs.items()
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return _reduce_balanced(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return _reduce_balanced(operator.or_, list(conditions) or [F.lit(False)])


def _reduce_balanced(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce expressions as a balanced tree, as a long chain would overflow the planner's stack."""
    if len(exprs) == 1:
        return exprs[0]
    mid = len(exprs) // 2
    return combine(
        _reduce_balanced(combine, exprs[:mid]), _reduce_balanced(combine, exprs[mid:])
    )


def alias_columns(**values: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [value.alias(name) for name, value in values.items()]


def record(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*alias_columns(**fields))


def explode_variants(variants: Sequence[Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that explodes each input row into one row per variant.

    Every variant must map the same output names to expressions of the same types. This lets
    several facets, measures or checks share one scan and one shuffle.
    """
    names = list(variants[0])
    exprs = [variant[name] for variant in variants for name in names]
    return F.stack(F.lit(len(variants)), *exprs).alias(*names)
