"""Matching logic for each filter type, for both single requests and batches.

A filter compares a *cell* (its input value from each row) with *terms*. A condition is true if any
of its terms matches, so a condition without terms is false. A null cell never matches.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from facetry.config.model import FilterDef
from facetry.errors import ConfigError
from facetry.frames import all_of, any_of, find_field, literal_frame, record
from facetry.functions.arrays import or_empty
from facetry.functions.locations import in_candidate_bins, parse_location
from facetry.functions.text import as_number, as_text, column
from facetry.operators.ranges import normalize_bound

# Longer lists of exact-match terms are joined as a table instead of inlined in the query plan.
MAX_LITERAL_TERMS = 1_000

# Types whose values round-trip losslessly through a string.
_ROUND_TRIP_TYPES = (
    IntegralType | DecimalType | BooleanType | DateType | TimestampNTZType
)


@dataclass(frozen=True)
class Condition:
    """A request's criteria for one filter: terms, or a range where None means unbounded."""

    filter_id: str
    terms: Sequence[str] = ()
    low: float | None = None
    high: float | None = None


class Filter(ABC):
    """A filter definition bound to a dataset's schema. A missing target column is read as null."""

    # Whether one cell can match several of a condition's ``logged_terms``.
    terms_overlap = True

    def __init__(self, definition: FilterDef, schema: StructType):
        self.definition = definition
        self._schema = schema

    def _source(self, col_name: str | None) -> tuple[Column, DataType]:
        field = find_field(self._schema, col_name) if col_name is not None else None
        return (
            (column(field.name), field.dataType) if field else (F.lit(None), NullType())
        )

    def cell(self) -> Column:
        """Return the expression that extracts the filter's input value from a dataset row."""
        return as_text(*self._source(self.definition.target))

    @abstractmethod
    def matches(self, cell: Column, term: Column) -> Column:
        """Return whether a cell matches a single term."""

    def logged_terms(self) -> Column:
        """Return sorted, distinct terms from the log's ``terms``, ``low`` and ``high`` columns."""
        return F.sort_array(F.array_distinct(F.array_compact(or_empty(F.col("terms")))))

    def predicate(self, condition: Condition) -> Column:
        """Build the condition's predicate from literals to allow predicate pushdown."""
        return any_of(
            self.matches(self.cell(), F.lit(term)) for term in condition.terms
        )


class TextFilter(Filter):
    """A filter whose matching terms can be derived from a cell and used as equi-join keys."""

    @abstractmethod
    def with_terms(
        self, df: DataFrame, cell_col: str, terms_df: DataFrame
    ) -> DataFrame:
        """Return a row per ``term`` matching ``cell_col``, at least for those in ``terms_df``."""


class Equals(TextFilter):
    """Matches cells whose string value equals the term."""

    terms_overlap = False

    def matches(self, cell: Column, term: Column) -> Column:
        return cell == term

    def predicate(self, condition: Condition) -> Column:
        if len(condition.terms) > MAX_LITERAL_TERMS:
            term_rows = [[term] for term in condition.terms]
            return self.cell().isin(
                literal_frame(SparkSession.active(), term_rows, "_term string")
            )
        value, data_type = self._source(self.definition.target)
        predicates = [self.cell().isin(list(condition.terms))]
        if isinstance(data_type, _ROUND_TRIP_TYPES):
            # Logically redundant, but unlike the string comparison it enables file skipping.
            predicates.append(
                value.isin(
                    [F.lit(term).try_cast(data_type) for term in condition.terms]
                )
            )
        return all_of(predicates)

    def with_terms(
        self, df: DataFrame, cell_col: str, terms_df: DataFrame
    ) -> DataFrame:
        return df.withColumn("term", F.col(cell_col)).dropna(subset="term")


class Prefix(TextFilter):
    """Matches cells that start with the term, taken literally with no wildcards."""

    terms_overlap = False

    def logged_terms(self) -> Column:
        """Return the logged terms, dropping any made redundant by a shorter prefix.

        A prefix sorts directly before the terms that start with it, so one regex pass drops them.
        """
        hex_terms = F.transform(
            super().logged_terms(), lambda term: F.concat(F.lit(","), F.hex(term))
        )
        shortest_prefixes = F.regexp_extract_all(
            F.array_join(hex_terms, ""), F.lit(r",(\w*+)(?:,\1\w*+)*+"), 1
        )
        return F.transform(
            shortest_prefixes, lambda hex_term: F.unhex(hex_term).cast("string")
        )

    def matches(self, cell: Column, term: Column) -> Column:
        return cell.startswith(term)

    def with_terms(
        self, df: DataFrame, cell_col: str, terms_df: DataFrame
    ) -> DataFrame:
        return explode_prefixes(df, cell_col, terms_df)


class Contains(TextFilter):
    """Matches array cells that contain the term."""

    def cell(self) -> Column:
        value, data_type = self._source(self.definition.target)
        if not isinstance(data_type, ArrayType | NullType):
            raise ConfigError(
                f"filter {self.definition.id!r} needs a column that holds lists"
            )
        return value.cast("array<string>")

    def matches(self, cell: Column, term: Column) -> Column:
        return F.array_position(cell, term.cast("string")) > 0

    def with_terms(
        self, df: DataFrame, cell_col: str, terms_df: DataFrame
    ) -> DataFrame:
        return df.withColumn("term", F.explode(F.array_distinct(cell_col))).dropna(
            subset="term"
        )


class Location(Filter):
    """Matches intervals that overlap the term's interval, on its strand if one is specified.

    A filter without a strand column ignores the strands of its terms.
    """

    TERM_TYPE = "struct<region string, start bigint, end bigint, strand string>"

    def cell(self) -> Column:
        region, (start, _), (end, _), strand = (
            self._source(self.definition.query_columns.get(role))
            for role in ("region", "start", "end", "strand")
        )
        return record(
            region=as_text(*region),
            start=start.try_cast("bigint"),
            end=end.try_cast("bigint"),
            strand=as_text(*strand),
        )

    def matches(self, cell: Column, term: Column) -> Column:
        return (
            (cell["region"] == term["region"])
            & (cell["start"] <= term["end"])
            & (cell["end"] >= term["start"])
            & (term["strand"].isNull() | (cell["strand"] == term["strand"]))
        )

    def logged_terms(self) -> Column:
        """Parse the logged terms, deduplicating only as strings: Spark compares structs pairwise."""
        return F.sort_array(
            F.array_compact(F.transform(super().logged_terms(), self._parse))
        )

    def predicate(self, condition: Condition) -> Column:
        return any_of(
            self.matches(self.cell(), term) for term in self._parse_all(condition)
        )

    def bin_predicate(self, condition: Condition) -> Column:
        """Build a bin predicate that retains every match, provided the stored bins are correct."""
        if "bin" not in self.definition.query_columns:
            return F.lit(True)
        stored_bin = self._source(self.definition.query_columns["bin"])[0].try_cast(
            "int"
        )
        return stored_bin.isNull() | any_of(
            in_candidate_bins(stored_bin, term["start"], term["end"])
            for term in self._parse_all(condition)
        )

    def _parse(self, text: Column) -> Column:
        location = parse_location(text, self.definition.regex)
        if "strand" in self.definition.query_columns:
            return location
        return location.withField("strand", F.lit(None).cast("string"))

    def _parse_all(self, condition: Condition) -> list[Column]:
        return [self._parse(F.lit(term)) for term in condition.terms]


class Range(Filter):
    """Matches numbers within the term's inclusive bounds. Numeric strings count as numbers."""

    def cell(self) -> Column:
        return as_number(*self._source(self.definition.target))

    def matches(self, cell: Column, term: Column) -> Column:
        low, high = term["low"], term["high"]
        return (
            cell.isNotNull()
            & (low.isNull() | (cell >= low))
            & (high.isNull() | (cell <= high))
        )

    def logged_terms(self) -> Column:
        return F.array(self._term(F.col("low"), F.col("high")))

    def predicate(self, condition: Condition) -> Column:
        predicates = [
            self.matches(
                self.cell(), self._term(F.lit(condition.low), F.lit(condition.high))
            )
        ]
        # Logically redundant, but unlike the comparison on doubles these enable file skipping.
        value, data_type = self._source(self.definition.target)
        if (
            low := _conservative_bound(condition.low, -math.inf, data_type)
        ) is not None:
            predicates.append(value >= low)
        if (
            high := _conservative_bound(condition.high, math.inf, data_type)
        ) is not None:
            predicates.append(value <= high)
        return all_of(predicates)

    @staticmethod
    def _term(low: Column, high: Column) -> Column:
        return record(
            low=normalize_bound(low.cast("double")),
            high=normalize_bound(high.cast("double")),
        )


_FILTER_CLASSES = {
    "select_list": Equals,
    "select": Equals,
    "select_in": Equals,
    "list_contains": Contains,
    "range": Range,
    "location": Location,
}


def bind_filter(definition: FilterDef, schema: StructType) -> Filter:
    """Create the filter for a definition, bound to the given dataset schema."""
    if (definition.filter_type, definition.match_type) == ("select", "prefix"):
        return Prefix(definition, schema)
    if definition.filter_type not in _FILTER_CLASSES:
        raise ConfigError(f"filter {definition.id!r} has an unknown type")
    return _FILTER_CLASSES[definition.filter_type](definition, schema)


def explode_prefixes(df: DataFrame, col_name: str, terms_df: DataFrame) -> DataFrame:
    """Explode ``col_name`` into prefixes, as ``term``, one per term length in ``terms_df``."""
    term_lengths = terms_df.agg(F.collect_set(F.length("term"))).scalar()
    return (
        df.withColumn("_lengths", term_lengths)
        .withColumn("_length", F.explode("_lengths"))
        .filter(F.col("_length") <= F.length(column(col_name)))
        .withColumn("term", F.left(column(col_name), "_length"))
        .drop("_length", "_lengths")
    )


def _conservative_bound(
    bound: float | None, direction: float, data_type: DataType
) -> Column | None:
    """Convert ``bound`` to a literal of a numeric ``data_type``, or return None if not possible.

    The literal never excludes a value that satisfies ``bound`` when cast to double.
    """
    if bound is None or not abs(bound) < 1e38 or not isinstance(data_type, NumericType):
        return None
    if isinstance(data_type, FloatType | DoubleType):
        return F.lit(bound).cast(data_type)
    if isinstance(data_type, DecimalType):
        scale = data_type.scale
        limit = 10**data_type.precision
    else:
        scale, limit, data_type = 0, 2**63, LongType()
    unscaled = int(Fraction(math.nextafter(bound, direction)) * 10**scale)
    return (
        F.lit(Decimal(f"{unscaled}e-{scale}")).cast(data_type)
        if abs(unscaled) < limit
        else None
    )
