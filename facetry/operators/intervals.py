"""Join, count and merge overlapping closed intervals within named regions.

Two intervals overlap if each starts at or before the other's end. The same predicate applies to
reversed intervals (start > end), and an interval with a null field overlaps nothing.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.frames import alias_columns, union_all
from facetry.functions.text import column
from facetry.operators.ordering import OrderedRows
from facetry.operators.ranges import compute_endpoint_sums
from facetry.operators.sizing import prefilter
from facetry.operators.skew import join_if_cheap, skew_join
from facetry.session import run_concurrently
from facetry.sources.scratch import materialize

# The join bins intervals into grids whose cells are 2**shift positions wide. Each grid's cells are
# MAX_CELLS times as wide as the previous grid's, and the coarsest can hold any bigint interval.
GRID_SHIFTS = range(14, 64, 6)
MAX_CELLS = 2**GRID_SHIFTS.step


class Span(NamedTuple):
    """The names of the integer columns that hold an interval's inclusive start and end."""

    start: str = "start"
    end: str = "end"

    def low(self) -> Column:
        """Return the smaller endpoint."""
        return F.least(column(self.start), column(self.end)).cast("bigint")

    def high(self) -> Column:
        """Return the larger endpoint."""
        return F.greatest(column(self.start), column(self.end)).cast("bigint")

    def is_forward(self) -> Column:
        """Return whether the interval starts at or before its end."""
        return column(self.start) <= column(self.end)


# Feature column aliases that avoid name collisions in joins with windows.
_FEATURE_NAMES = {"start": "_start", "end": "_end", "strand": "_strand"}
_FEATURE_SPAN = Span("_start", "_end")


def overlap_join(
    left: DataFrame,
    left_span: Span,
    right: DataFrame,
    right_span: Span,
    keys: Sequence[str] = ("region",),
) -> DataFrame:
    """Return each overlapping pair with equal ``keys`` once. Non-key column names must differ.

    If all key groups are small, this is a plain join and filter. Otherwise each interval is
    assigned to the finest grid on which it covers at most ``MAX_CELLS`` cells, and a pair is
    matched on the longer interval's grid, in the cell where the overlap starts. The resulting
    equi-join scales with the number of overlaps for any mix of lengths, and distributes a skewed
    region across its cells. Precomputed bin columns are not used.
    """
    return _join_overlapping(left, left_span, right, right_span, keys, skew_join)


def overlap_join_if_cheap(
    left: DataFrame, left_span: Span, right: DataFrame, right_span: Span
) -> DataFrame | None:
    """Return the ``overlap_join`` by region, or None if the join fan-out would be too high."""
    return _join_overlapping(
        left, left_span, right, right_span, ["region"], join_if_cheap
    )


def _join_overlapping(
    left: DataFrame,
    left_span: Span,
    right: DataFrame,
    right_span: Span,
    keys: Sequence[str],
    join_cells: Callable[[DataFrame, DataFrame, list[str]], DataFrame | None],
) -> DataFrame | None:
    """Return the overlapping pairs, or None if ``join_cells`` returns None."""
    left = left.dropna(subset=[*keys, *left_span])
    right = right.dropna(subset=[*keys, *right_span])
    starts_by_right_end = column(left_span.start) <= column(right_span.end)
    overlaps = starts_by_right_end & (column(left_span.end) >= column(right_span.start))
    if (pairs := join_if_cheap(left, right, keys)) is not None:
        return pairs.filter(overlaps)

    left = left.withColumn("_own_level", _own_level(left_span, side=1))
    right = right.withColumn("_own_level", _own_level(right_span, side=0))
    row_levels = left.select("_own_level").union(right.select("_own_level"))
    used_levels = row_levels.agg(F.collect_set("_own_level")).first()[0]
    pairs = join_cells(
        _explode_grid_cells(
            left, left_span, [level for level in used_levels if level % 2 == 0]
        ),
        _explode_grid_cells(
            right, right_span, [level for level in used_levels if level % 2 == 1]
        ),
        [*keys, "_level", "_cell"],
    )
    if pairs is None:
        return None
    is_first_cell = F.col("_cell") == _grid_cell_index(
        F.greatest(left_span.low(), right_span.low())
    )
    return pairs.filter(overlaps & is_first_cell).drop("_level", "_cell")


def _own_level(span: Span, side: int) -> Column:
    """Encode an interval's grid and join side as the level ``2 * shift + side``.

    The side bit makes rows promoted to a coarser grid match only its native rows, not each other.
    """
    low, high = span.low(), span.high()
    levels = [
        F.when(
            F.shiftright(high, shift) - F.shiftright(low, shift) < MAX_CELLS,
            2 * shift + side,
        )
        for shift in GRID_SHIFTS
    ]
    return F.coalesce(*levels)


def _grid_cell_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.shiftright("_level", 1))


def _explode_grid_cells(
    rows: DataFrame, span: Span, other_levels: list[int]
) -> DataFrame:
    """Explode to one row per covered cell, at each level where the row can join the other side."""
    own_level = F.col("_own_level")
    join_levels = F.array(
        *[F.greatest(own_level, F.lit(level)) for level in sorted(other_levels)]
    )
    return (
        rows.withColumn(
            "_level", F.explode(F.array_distinct(join_levels.cast("array<int>")))
        )
        .withColumn(
            "_cell",
            F.explode(
                F.sequence(_grid_cell_index(span.low()), _grid_cell_index(span.high()))
            ),
        )
        .drop("_own_level")
    )


def count_overlaps(
    features: DataFrame, windows: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Sum the weights of the overlapping features for each of the distinct ``windows``.

    Both inputs have ``region``, ``start``, ``end`` and ``strand``; a window with a null strand
    matches any strand. ``windows`` is read several times. If there are few overlaps, they are
    joined and aggregated. Otherwise the totals come from running sums, so that a whole chromosome
    costs the same as a single position.
    """
    valid_features = features.select(
        "region", "start", "end", "strand", *weights
    ).dropna(subset=["region", "start", "end"])
    renamed_features = valid_features.withColumnsRenamed(_FEATURE_NAMES)
    pairs = overlap_join_if_cheap(renamed_features, _FEATURE_SPAN, windows, Span())
    if pairs is not None:
        parts = [pairs.filter(_strand_matches())]
    else:
        candidates = materialize(
            prefilter(valid_features, windows, ["region"])
            .groupBy("region", "start", "end", "strand")
            .agg(*[F.sum(name).alias(name) for name in weights])
        )
        parts = run_concurrently(
            features.sparkSession,
            lambda: _sweep_by_strand(
                candidates, windows.filter(Span().is_forward()), weights
            ),
            lambda: _find_sweep_corrections(
                candidates.withColumnsRenamed(_FEATURE_NAMES), windows
            ),
        )
    return (
        union_all([windows, *parts])
        .groupBy(*windows.columns)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in weights])
    )


def _strand_matches() -> Column:
    return F.col("strand").isNull() | (F.col("strand") == F.col("_strand"))


def _sweep_by_strand(
    features: DataFrame, windows: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Run one sweep per strand, plus one over all features for windows with a null strand."""
    strand_keys = F.array_distinct(F.array("strand", F.lit(None)))
    return compute_endpoint_sums(
        features.withColumn("_side", F.explode(strand_keys)),
        windows.withColumn("_side", F.col("strand")),
        ["region", "_side"],
        weights,
    )


def _find_sweep_corrections(features: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the window-feature pairs that the sweep over forward windows undercounts.

    A reversed window matches the features that cover it. A reversed feature that encloses a
    forward window was subtracted without having been added. In both cases the window's start
    lies within the feature, so a point lookup on that position is enough.
    """
    span = _FEATURE_SPAN
    intervals = features.withColumns(
        {"_low": span.low(), "_high": span.high(), "_covers": span.is_forward()}
    )
    points = windows.withColumn("_covers", ~Span().is_forward())
    keys = ["region", "_covers"]
    intervals = prefilter(intervals, points, keys)
    pairs = overlap_join(
        intervals, Span("_low", "_high"), points, Span("start", "start"), keys
    )
    covers = F.col("_start") <= F.col("end")
    encloses = (F.col("_end") < F.col("start")) & (F.col("end") < F.col("_start"))
    return pairs.filter(
        F.when(F.col("_covers"), covers).otherwise(encloses) & _strand_matches()
    )


def merge_overlaps(
    rows: DataFrame,
    span: Span,
    measures: Mapping[str, Column],
    region_col: str = "region",
) -> DataFrame:
    """Merge forward intervals that overlap, directly or transitively, into loci.

    Returns the region, ``locus_start``, ``locus_end`` and the aggregated measures. An interval
    begins a new locus if it starts after all preceding intervals end. Regions are sorted across
    range partitions, so they can be of any size.
    """
    start, end = column(span.start), column(span.end)
    valid = rows.filter(column(region_col).isNotNull() & span.is_forward())
    is_locus_start = F.col("_reach").isNull() | (start > F.col("_reach"))
    return (
        OrderedRows.by(valid, [start], [region_col])
        .previous_max(_reach=end)
        .running_max(locus_start=F.when(is_locus_start, start))
        .rows.groupBy(region_col, "locus_start")
        .agg(*alias_columns(locus_end=F.max(end), **measures))
    )
