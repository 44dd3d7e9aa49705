"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.frames import alias_columns, record, union_named
from facetry.functions.text import column
from facetry.operators.facets import unpivot_facets

# Each HyperLogLog (HLL) sketch has 2**14 registers, which gives a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count.

    Returns ``(column_name, filled_count, estimate)``.
    """
    summaries = [
        record(
            column_name=F.lit(name),
            filled_count=F.count(column(name)),
            estimate=F.hll_sketch_estimate(_distinct_sketch(column(name))),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def estimate_entities(
    tables: Mapping[str, DataFrame], columns: Sequence[str], entity_column: str
) -> DataFrame:
    """Estimate the distinct entity count for each facet value, per table and across all tables.

    Returns ``(facet, value, scope, row_count, estimate)``, ignoring rows with a null entity. The
    ``all`` scope merges the per-table sketches instead of rescanning the data.
    """
    unpivoted_df = union_named(
        {
            name: unpivot_facets(df, columns, column(entity_column).alias("entity"))
            for name, df in tables.items()
        },
        "table",
    )
    table_sketches = (
        unpivoted_df.filter(F.col("entity").isNotNull())
        .groupBy("facet", "value", "table")
        .agg(
            *alias_columns(
                row_count=F.count("*"), sketch=_distinct_sketch(F.col("entity"))
            )
        )
    )
    return (
        table_sketches.withColumn("scope", F.explode(F.array("table", F.lit("all"))))
        .groupBy("facet", "value", "scope")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return ``(facet, value, filled_count, estimate)`` for each column's heavy hitters.

    Includes every value whose frequency among non-null rows is at least ``min_support``, and none
    below half of that. The sketch has enough counters to bound the frequency error by
    ``min_support / 10`` for any row order, so the cutoff is set midway between the two thresholds.
    """
    top_k = F.lit(int(2 / min_support))
    max_items_tracked = F.lit(int(40 / min_support))
    top_values = (
        unpivot_facets(df, columns)
        .groupBy("facet")
        .agg(
            F.count("*").alias("filled_count"),
            F.call_function(
                "approx_top_k", F.col("value"), top_k, max_items_tracked
            ).alias("top"),
        )
    )
    return (
        top_values.select(
            "facet", "filled_count", F.inline("top").alias("value", "estimate")
        )
        .filter(F.col("estimate") >= F.col("filled_count") * (0.75 * min_support))
        .select("facet", "value", "filled_count", "estimate")
    )


def estimate_quantiles(values: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return ``(measure, percent, value_count, estimate)`` from ``unpivot_measures`` output."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = values.groupBy("measure").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("estimates"),
    )
    exploded_estimates = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "estimates")
    ).alias("percent", "estimate")
    return quantiles_df.select("measure", "value_count", exploded_estimates).select(
        "measure", "percent", "value_count", "estimate"
    )
