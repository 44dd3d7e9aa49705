"""Evaluate all logged searches on one filter as a batch.

Rows are pre-aggregated by value and terms are deduplicated before the join, so neither frequent
values nor frequent terms cause join fan-out.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.browse.filters import explode_prefixes
from facetry.frames import alias_columns
from facetry.functions.locations import parse_location
from facetry.functions.text import as_number, column
from facetry.operators.facets import facet_value_as_string
from facetry.operators.intervals import Span, count_overlaps, overlap_join
from facetry.operators.ordering import top_per_group
from facetry.operators.ranges import count_in_ranges, normalize_bound
from facetry.operators.sizing import prefilter
from facetry.operators.skew import skew_join
from facetry.sources.scratch import materialize

SUGGESTION_COUNT = 10


def explode_request_terms(conditions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row of ``request_id``, ``extra_cols`` and ``term`` per non-null logged term."""
    terms_df = conditions.select(
        "request_id", *extra_cols, F.explode("terms").alias("term")
    )
    return terms_df.filter(F.col("term").isNotNull())


def distinct_terms(conditions: DataFrame) -> DataFrame:
    """Return the distinct non-null terms of the logged conditions in a ``term`` column."""
    return explode_request_terms(conditions).select("term").distinct()


def count_requests_per_term(conditions: DataFrame) -> DataFrame:
    """Count distinct requests per term, returning ``(term, request_count)``."""
    terms_df = explode_request_terms(conditions)
    return terms_df.groupBy("term").agg(
        F.count_distinct("request_id").alias("request_count")
    )


def count_equal(
    df: DataFrame, col_name: str, terms_df: DataFrame, **count_exprs: Column
) -> DataFrame:
    """Add counts of the rows where ``col_name`` equals the term to a distinct ``terms_df``."""
    return _count_per_term(
        df.withColumn("term", facet_value_as_string(df, col_name)),
        terms_df,
        count_exprs,
    )


def count_containing(
    df: DataFrame, col_name: str, terms_df: DataFrame, **count_exprs: Column
) -> DataFrame:
    """Add counts of rows whose ``col_name`` array contains the term to a distinct ``terms_df``."""
    elements = F.explode(F.array_distinct(column(col_name).cast("array<string>")))
    return _count_per_term(df.withColumn("term", elements), terms_df, count_exprs)


def _count_per_term(
    df: DataFrame, terms_df: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    counts_df = df.groupBy("term").agg(*alias_columns(**count_exprs))
    return terms_df.join(counts_df, "term", "left").fillna(0, list(count_exprs))


def _find_completions(df: DataFrame, col_name: str, terms_df: DataFrame) -> DataFrame:
    value_counts_df = df.groupBy(
        facet_value_as_string(df, col_name).alias("value")
    ).agg(F.count("*").alias("row_count"))
    return prefilter(
        explode_prefixes(value_counts_df, "value", terms_df), terms_df, ["term"]
    )


def count_prefixed(df: DataFrame, col_name: str, terms_df: DataFrame) -> DataFrame:
    """Add ``row_count``, ``value_count`` and ``first_value`` for each term's prefix matches."""
    terms_df = materialize(terms_df)
    counts_df = (
        _find_completions(df, col_name, terms_df)
        .groupBy("term")
        .agg(
            *alias_columns(row_count=F.sum("row_count"), value_count=F.count("*")),
            F.min("value")
        )
        .toDF("term", "row_count", "value_count", "first_value")
    )
    return terms_df.join(counts_df, "term", "left").fillna(
        0, ["row_count", "value_count"]
    )


def suggest(
    df: DataFrame, col_name: str, terms_df: DataFrame, limit: int = SUGGESTION_COUNT
) -> DataFrame:
    """Return ``(term, suggestion_rank, value, row_count)`` for each prefix's top completions.

    Completions are ranked by frequency.
    """
    terms_df = materialize(terms_df)
    sort_exprs = [F.desc("row_count"), "value"]
    top_df = top_per_group(
        _find_completions(df, col_name, terms_df),
        ["term"],
        sort_exprs,
        limit,
        "suggestion_rank",
    )
    return top_df.join(terms_df, "term", "left_semi").select(
        "term", "suggestion_rank", "value", "row_count"
    )


def lookup_by_terms(df: DataFrame, col_name: str, terms_df: DataFrame) -> DataFrame:
    """Left join ``terms_df`` to the rows of ``df`` where ``col_name`` equals ``term``.

    Unmatched terms are retained, with ``found`` set to false and nulls in the joined columns.
    """
    other_cols = [column(name) for name in df.columns if name != col_name]
    keyed_df = df.select(
        facet_value_as_string(df, col_name).alias("term"),
        F.lit(True).alias("found"),
        *other_cols
    )
    joined_df = skew_join(terms_df, keyed_df, ["term"], "left")
    return joined_df.withColumn("found", F.col("found").isNotNull())


def count_ranges(df: DataFrame, col_name: str, conditions: DataFrame) -> DataFrame:
    """Return ``(low, high, request_count, row_count)`` per distinct logged range on a column."""
    ranges_df = conditions.groupBy(
        *alias_columns(
            low=normalize_bound(F.col("low")), high=normalize_bound(F.col("high"))
        )
    ).agg(F.count_distinct("request_id").alias("request_count"))
    numeric_value = as_number(column(col_name), df.schema[col_name].dataType)
    value_counts_df = df.groupBy(numeric_value.alias("value")).agg(
        F.count("*").alias("row_count")
    )
    return count_in_ranges(value_counts_df, ranges_df)


def parse_valid_locations(terms_df: DataFrame, pattern: str | None = None) -> DataFrame:
    """Parse terms once and return ``(term, region, start, end, strand)`` for valid locations."""
    parsed_df = terms_df.select(
        "term", parse_location(F.col("term"), pattern).alias("place")
    )
    return (
        materialize(parsed_df)
        .filter(F.col("place").isNotNull())
        .select("term", "place.*")
    )


def count_overlapping_features(
    features_df: DataFrame, terms_df: DataFrame, **predicates: Column
) -> DataFrame:
    """Count the overlapping features that satisfy each predicate, per valid location term.

    ``features_df`` must have ``region``, ``start``, ``end`` and ``strand`` columns, and
    ``terms_df`` must be distinct.
    """
    weights = {
        name: F.when(predicate, 1).otherwise(0)
        for name, predicate in predicates.items()
    }
    counts_df = count_overlaps(
        features_df.withColumns(weights), parse_valid_locations(terms_df), list(weights)
    )
    return counts_df.select("term", *weights)


def fetch_overlapping_features(
    features_df: DataFrame, terms_df: DataFrame
) -> DataFrame:
    """Return ``term`` and the feature columns for every feature that overlaps a location term.

    ``features_df`` must have ``region``, ``start``, ``end`` and ``strand`` columns.
    """
    locations_df = parse_valid_locations(terms_df).toDF(
        "term", "region", "_start", "_end", "_strand"
    )
    overlaps_df = overlap_join(
        features_df, Span(), locations_df, Span("_start", "_end")
    )
    strand_matches = F.col("_strand").isNull() | (F.col("_strand") == F.col("strand"))
    return overlaps_df.filter(strand_matches).select(
        "term", *map(column, features_df.columns)
    )
