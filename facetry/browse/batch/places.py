"""Evaluate searches anchored on a location filter, with any number of conditions and locations.

A row overlaps a location if ``row.start <= location.end`` and ``row.end >= location.start``. Any
AND of ORs over locations therefore reduces to a non-decreasing step function from a row's start to
its minimum required end. Each step is the difference of two windows, so a search becomes a few
*signed windows* per location, whose counts can be summed without comparing locations pairwise.

By default, matching rows are fetched with an overlap join. If the join would produce too many
pairs, they are counted with running sums instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.browse.batch.slots import FilterSlot, masked_cells
from facetry.frames import explode_variants, alias_columns, record
from facetry.functions.text import digest
from facetry.operators.intervals import (
    Span,
    count_overlaps,
    overlap_join,
    overlap_join_if_cheap,
)
from facetry.operators.skew import lookup_join, skew_join
from facetry.sources.scratch import materialize

_WINDOW = Span("first", "last")


def count_location_matches(
    cells: DataFrame,
    slot: FilterSlot,
    kept: Sequence[FilterSlot],
    passthrough_cols: Sequence[str],
    searches: DataFrame,
) -> DataFrame:
    """Return ``search``, ``shape``, the ``kept`` and passthrough columns, and a signed ``count``.

    ``searches`` has one row per ``search``, with its ``shape`` and its conditions in ``places``.
    Passthrough columns make every row distinct, so the overlap join is always used if any are given.
    """
    output_cols = [*[kept_slot.cell for kept_slot in kept], *passthrough_cols]
    rows = cells.select(*output_cols, f"{slot.cell}.*").dropna(
        subset=["region", "start", "end"]
    )
    windows = materialize(signed_windows(searches))

    def to_signed_counts(pairs: DataFrame) -> DataFrame:
        strand_matches = F.isnull("side") | (F.col("side") == F.col("strand"))
        return pairs.filter(strand_matches).select(
            "search", "shape", *output_cols, F.col("sign").alias("count")
        )

    join_fn = overlap_join if passthrough_cols else overlap_join_if_cheap
    if (pairs := join_fn(rows, Span(), windows, _WINDOW)) is not None:
        return to_signed_counts(pairs)
    wide_counts, narrow_windows = _sum_wide_windows(rows, kept, windows)
    return wide_counts.union(
        to_signed_counts(overlap_join(rows, Span(), narrow_windows, _WINDOW))
    )


def signed_windows(searches: DataFrame) -> DataFrame:
    """Return ``(search, shape, region, first, last, side, sign)``, where ``side`` is a strand.

    The signs of the windows that a row overlaps sum to 1 if it meets all conditions, otherwise 0.
    """
    partition_cols = ["search", "shape", "region", "conditions"]
    terms = searches.select(
        "search",
        "shape",
        F.size("places").alias("conditions"),
        F.posexplode("places").alias("condition", "terms"),
    ).select("search", "shape", "conditions", "condition", F.inline("terms"))
    # Shuffle once for all steps below. Each group is bounded by the size of its source row.
    terms = terms.repartition("search", "region")

    # Unstranded terms apply to all strands. For each explicit strand, subtract their contribution,
    # then add it back combined with that strand's own terms.
    strands = F.collect_set("strand").over(Window.partitionBy(*partition_cols))
    strand_signs = F.concat(
        F.array(record(side=F.lit(None).cast("string"), sign=F.lit(1))),
        F.transform("strands", lambda strand: record(side=strand, sign=F.lit(-1))),
        F.transform("strands", lambda strand: record(side=strand, sign=F.lit(1))),
    )
    signed_terms = (
        terms.withColumn("strands", strands)
        .select("*", F.inline(strand_signs))
        .filter("strand IS NULL OR (strand = side AND sign = 1)")
    )
    steps = _build_overlap_steps(signed_terms, [*partition_cols, "side", "sign"])
    sign = F.col("sign")
    bounds = [
        {"last": F.col("until"), "signed": sign},
        {"last": F.col("after"), "signed": -sign},
    ]
    return (
        steps.select(*partition_cols, "side", "first", explode_variants(bounds))
        .groupBy("search", "shape", "region", "first", "last", "side")
        .agg(F.sum("signed").alias("sign"))
        .filter("last IS NOT NULL AND sign != 0")
    )


def _build_overlap_steps(terms: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Build the step function: a row with ``after < start <= until`` needs ``end >= first``."""
    condition_window = Window.partitionBy(*partition_cols, "condition").orderBy(
        F.desc("end")
    )
    endpoints = (
        terms.groupBy(*partition_cols, "condition", "end")
        .agg(F.min("start").alias("start"))
        .withColumns(
            {
                "least": F.min("start").over(condition_window),
                "before": F.lead("end").over(condition_window),
            }
        )
        .withColumn(
            "final", F.when(F.row_number().over(condition_window) == 1, F.col("end"))
        )
    )
    # A condition's minimum required end rises after each endpoint. Past the last, no row matches.
    thresholds = [
        {"after": F.col("before"), "demand": F.col("least")},
        {"after": F.col("final"), "demand": F.lit(None).cast("bigint")},
    ]
    breakpoints = (
        endpoints.select(*partition_cols, explode_variants(thresholds))
        .dropna("all", subset=["after", "demand"])
        .groupBy(*partition_cols, "after")
        .agg(
            *alias_columns(
                demand=F.max("demand"),
                demanding=F.count("demand"),
                changing=F.count("*"),
            )
        )
    )
    expected_count = F.when(F.isnull("after"), F.col("conditions")).otherwise(
        F.col("changing")
    )
    running_window = Window.partitionBy(*partition_cols).orderBy("after")
    return breakpoints.select(
        *partition_cols,
        "after",
        *alias_columns(
            until=F.lead("after").over(running_window),
            first=F.max("demand").over(running_window),
            is_open=F.bool_and(F.col("demanding") == expected_count).over(
                running_window
            ),
        ),
    ).filter("is_open")


def _sum_wide_windows(
    rows: DataFrame, kept: Sequence[FilterSlot], windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return counts for wide windows (more rows than their region has lanes) and the other windows.

    A *lane* groups a region's rows by the filter columns in a shape. A wide window gets one total
    per lane, so the cost of a window is the smaller of its row count and its lane count.
    """
    filter_cols = [slot.cell for slot in kept]
    join_keys = ["region", "shape"]
    rows = rows.withColumn("count", F.lit(1))
    window_to_interval = {"first": "start", "last": "end", "side": "strand"}
    window_counts = count_overlaps(
        rows, windows.withColumnsRenamed(window_to_interval), ["count"]
    )
    features = (
        lookup_join(rows, windows.select(*join_keys).distinct(), ["region"])
        .select(*join_keys, *masked_cells(kept), "start", "end", "strand", "count")
        .withColumn("lane", digest(*map(F.col, [*join_keys, *filter_cols])))
    )
    lanes = materialize(features.select(*join_keys, *filter_cols, "lane").distinct())
    lane_counts = lanes.groupBy(join_keys).agg(F.count("*").alias("lanes"))
    window_counts = lookup_join(
        materialize(window_counts.filter("count > 0")), lane_counts, join_keys
    )

    lane_as_region = {"region": F.col("lane")}
    wide_windows = skew_join(
        lanes, window_counts.filter("count > lanes").drop("count", "lanes"), join_keys
    )
    wide_windows = materialize(wide_windows.withColumns(lane_as_region).drop("lane"))
    totals = count_overlaps(
        features.withColumns(lane_as_region), wide_windows, ["count"]
    )
    signed_count = (F.col("count") * F.col("sign")).alias("count")
    interval_to_window = {new: old for old, new in window_to_interval.items()}
    narrow_windows = window_counts.filter("count <= lanes").withColumnsRenamed(
        interval_to_window
    )
    return totals.select(
        "search", "shape", *filter_cols, signed_count
    ), narrow_windows.select(windows.columns)
