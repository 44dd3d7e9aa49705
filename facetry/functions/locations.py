"""Parse user-entered genomic locations and compute hierarchical coordinate bins.

Coordinates are 1-based and inclusive. The binning scheme follows Kent et al., "The Human
Genome Browser at UCSC" (Genome Research, 2002), with their extension to longer sequences.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetry.errors import ConfigError
from facetry.frames import any_of, record
from facetry.functions.text import null_if_empty

# region:start-end with an optional strand, such as chr1:100-900:+
LOCATION_PATTERN = (
    r"(?P<region>[^:]+):(?P<start>[0-9]+)-(?P<end>[0-9]+):?(?P<strand>[+-])?"
)

# Maps each bin family to the maximum position it covers and the first bin number of each
# level, keyed by the level's shift. A bin at that level is 2**shift positions wide.
BIN_FAMILIES = {
    "standard": (2**29, {17: 585, 20: 73, 23: 9, 26: 1, 29: 0}),
    "extended": (2**32, {17: 9362, 20: 5266, 23: 4754, 26: 4690, 29: 4682, 32: 4681}),
}

_NAMED_GROUP = re.compile(r"\(\?P?<(\w+)>")


def _group_numbers(pattern: str) -> dict[str, int]:
    try:
        group_numbers = dict(
            re.compile(_NAMED_GROUP.sub(r"(?P<\1>", pattern)).groupindex
        )
    except re.error as error:
        raise ConfigError(
            f"location pattern {pattern!r} is invalid: {error}"
        ) from error
    if not {"region", "start", "end"} <= group_numbers.keys():
        raise ConfigError(
            f"location pattern {pattern!r} must name groups region, start and end"
        )
    return group_numbers


def parse_location(text: Column, pattern: str | None = None) -> Column:
    """Parse ``text`` into ``(region, start, end, strand)``, or null if it is not a valid location.

    The pattern needs a named group for each field (strand is optional) and must match at the
    start of the text. Coordinates that overflow a bigint make the location invalid.
    """
    pattern = pattern or LOCATION_PATTERN
    anchored_pattern = rf"\A(?:{_NAMED_GROUP.sub('(', pattern)})"
    groups = {
        name: F.regexp_extract(text, anchored_pattern, group_number)
        for name, group_number in _group_numbers(pattern).items()
    }
    start = groups["start"].try_cast("bigint")
    end = groups["end"].try_cast("bigint")
    strand = null_if_empty(groups.get("strand", F.lit("")))
    return F.when(
        start.isNotNull() & end.isNotNull(),
        record(region=groups["region"], start=start, end=end, strand=strand),
    )


def feature_bin(start: Column, end: Column) -> Column:
    """Return the smallest bin that fully contains a feature.

    Returns null if the coordinates are invalid or out of range.
    """
    first_pos = start.cast("bigint") - 1
    last_pos = end.cast("bigint") - 1
    containing_bins = [
        F.when(
            (end <= max_pos)
            & (F.shiftright(first_pos, shift) == F.shiftright(last_pos, shift)),
            F.shiftright(first_pos, shift) + offset,
        )
        for max_pos, levels in BIN_FAMILIES.values()
        for shift, offset in levels.items()
    ]
    return F.when((start >= 1) & (start <= end), F.coalesce(*containing_bins)).cast(
        "int"
    )


def _bin_ranges(start: Column, end: Column) -> Iterator[Column]:
    """Yield the bin range a location overlaps at each level, or null if outside that family."""
    first_pos = F.greatest(start.cast("bigint"), F.lit(1)) - 1
    for family, (max_pos, levels) in BIN_FAMILIES.items():
        last_pos = F.least(end.cast("bigint"), F.lit(max_pos)) - 1
        in_range = start.isNotNull() & end.isNotNull() & (first_pos <= last_pos)
        for shift, offset in levels.items():
            bins = record(
                family=F.lit(family),
                shift=F.lit(shift),
                first_bin=(F.shiftright(first_pos, shift) + offset).cast("int"),
                last_bin=(F.shiftright(last_pos, shift) + offset).cast("int"),
            )
            yield F.when(in_range, bins)


def candidate_bin_ranges(start: Column, end: Column) -> Column:
    """Return the bin ranges that may contain features overlapping a location.

    Returns one ``(family, shift, first_bin, last_bin)`` per level. Both families are needed, as a
    feature may start within the range of the standard bins and end beyond it.
    """
    return F.array_compact(F.array(*_bin_ranges(start, end)))


def in_candidate_bins(stored_bin: Column, start: Column, end: Column) -> Column:
    """Check whether a bin is a candidate for a location. The endpoints may be in either order."""
    ranges = _bin_ranges(F.least(start, end), F.greatest(start, end))
    return any_of(
        stored_bin.between(bins["first_bin"], bins["last_bin"]) for bins in ranges
    )
