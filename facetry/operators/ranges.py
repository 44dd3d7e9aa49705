"""Numeric range operators: slider bounds, histograms and batched range counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.frames import (
    collect_metadata,
    explode_variants,
    literal_frame,
    alias_columns,
    union_all,
)
from facetry.functions.text import as_number, column
from facetry.operators.ordering import OrderedRows

HISTOGRAM_BUCKETS = 20


def compute_numeric_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, number_count, unreadable_count, data_min, data_max)`` in one scan.

    Numeric strings count as numbers. Non-null values that fail to parse count as unreadable.
    """
    numbers = [as_number(column(name), df.schema[name].dataType) for name in columns]
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(number).alias("number_count"),
            (F.count(column(name)) - F.count(number)).alias("unreadable_count"),
            F.min(number).alias("data_min"),
            F.max(number).alias("data_max"),
        )
        for name, number in zip(columns, numbers, strict=True)
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def unpivot_measures(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Unpivot integer measures into ``(measure, value)`` rows, dropping nulls."""
    cells = explode_variants(
        [
            {"measure": F.lit(name), "value": measures[name].cast("bigint")}
            for name in measures
        ]
    )
    return df.select(cells).filter(F.col("value").isNotNull())


def compute_histogram(values: DataFrame, buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Compute an equal-width histogram per measure from the output of ``unpivot_measures``.

    Returns ``(measure, bucket, row_count, min_value, max_value)``, including empty buckets. One
    scan finds each measure's bounds and a second assigns buckets. Only the per-bucket aggregates
    are shuffled.
    """
    spark = values.sparkSession
    min_max_df = values.groupBy("measure").agg(F.min("value"), F.max("value"))
    bounds = collect_metadata(min_max_df, "the list of measures")
    fits_bigint = all((high - low + 1) * buckets < 2**63 for _, low, high in bounds)
    numeric_type = "bigint" if fits_bigint else "decimal(20,0)"
    value, low, high = (
        F.col(name).cast(numeric_type) for name in ("value", "low", "high")
    )
    bucket = F.call_function("div", (value - low) * buckets, high - low + 1).cast("int")

    bounds_df = literal_frame(spark, bounds, "measure string, low bigint, high bigint")
    bucketed_df = values.join(F.broadcast(bounds_df), "measure").select(
        "measure", bucket.alias("bucket"), "value"
    )
    all_buckets = bounds_df.select(
        "measure", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket")
    )
    return (
        union_all([bucketed_df, all_buckets])
        .groupBy("measure", "bucket")
        .agg(
            *alias_columns(
                row_count=F.count("value"),
                min_value=F.min("value"),
                max_value=F.max("value"),
            )
        )
    )


def normalize_bound(bound: Column) -> Column:
    """Convert a NaN range bound to null. Both mean that the range is unbounded on that side."""
    return F.when(~F.isnan(bound), bound)


def compute_endpoint_sums(
    intervals: DataFrame,
    windows: DataFrame,
    group_columns: Sequence[str],
    weight_columns: Sequence[str],
) -> DataFrame:
    """Return two rows per window that sum to the total weight of the intervals it overlaps.

    One row has the weight of the group's intervals that start at or before the window's end. The
    other has the negated weight of those that end before the window's start. The caller must
    handle reversed intervals.

    Both inputs must have ``group_columns`` and non-null ``start`` and ``end``. This is a sweep
    line: endpoints are sorted once and each window reads running sums, which avoids a range join
    and makes the cost independent of window width.
    """
    open_event = F.lit(0)
    query_event = F.lit(1)
    close_event = F.lit(2)
    start = F.col("start")
    end = F.col("end")
    step = F.col("step")
    interval_events = intervals.select(
        *group_columns,
        *weight_columns,
        explode_variants(
            [
                {"position": start, "step": open_event},
                {"position": end, "step": close_event},
            ]
        ),
    )
    window_events = windows.select(
        *group_columns,
        query_event.alias("step"),
        F.struct(*windows.columns).alias("window"),
        explode_variants(
            [
                {"position": start, "at_end": F.lit(False)},
                {"position": end, "at_end": F.lit(True)},
            ]
        ),
    )
    sorted_events = OrderedRows.by(
        union_all([interval_events, window_events]), ["position", "step"], group_columns
    )
    running_sums = sorted_events.running_sum(
        **{
            f"opened_{name}": F.when(step == open_event, F.col(name))
            for name in weight_columns
        },
        **{
            f"closed_{name}": F.when(step == close_event, F.col(name))
            for name in weight_columns
        },
    )
    signed_sums = {
        name: F.when(F.col("at_end"), F.col(f"opened_{name}")).otherwise(
            -F.col(f"closed_{name}")
        )
        for name in weight_columns
    }
    return running_sums.rows.filter(step == query_event).select(
        "window.*", *alias_columns(**signed_sums)
    )


def count_in_ranges(
    counts: DataFrame, ranges: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_count``, the number of rows from ``low`` to ``high`` inclusive, to each range.

    ``ranges`` must be distinct, and ``counts`` has a ``row_count`` per numeric ``value``. A null
    bound means unbounded, and a reversed range is empty. With ``group_columns``, each range only
    counts rows in its own group.
    """
    value = F.col("value").cast("double")
    points = counts.filter(value.isNotNull()).withColumns(
        {"start": value, "end": value}
    )
    windows = ranges.withColumns(
        {
            "start": F.coalesce("low", F.lit(float("-inf"))),
            "end": F.coalesce("high", F.lit(float("inf"))),
        }
    )
    return (
        compute_endpoint_sums(points, windows, group_columns, ["row_count"])
        .groupBy(ranges.columns)
        .agg(F.greatest(F.sum("row_count"), F.lit(0)).alias("row_count"))
    )
