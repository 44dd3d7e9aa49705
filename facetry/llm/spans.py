"""Spans to remove from a chunk's documents, expressed as word or byte offsets."""

import numpy as np
import pyarrow as pa

from facetry.llm.arrays import sizes_to_offsets, list_array

SPAN_LIST_SCHEMA = "array<struct<start: bigint, end: bigint>>"


class MergedSpans:
    """Overlapping or adjacent intervals merged per document. Intervals must not cross ``bounds``."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray):
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        doc_indices = np.searchsorted(bounds, starts, "right") - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        self._starts = starts[is_span_start]
        self._ends = max_ends[np.roll(is_span_start, -1)]
        self._origins = bounds[doc_indices[is_span_start]]
        self._span_bounds = np.searchsorted(
            doc_indices[is_span_start], np.arange(len(bounds))
        )
        self._total = bounds[-1]

    def sizes(self) -> np.ndarray:
        """Return the number of words or bytes removed from each document."""
        return np.diff(sizes_to_offsets(self._ends - self._starts)[self._span_bounds])

    def kept(self) -> np.ndarray:
        """Return a boolean mask of the chunk's words or bytes that fall outside all spans."""
        boundaries = np.column_stack([self._starts, self._ends]).ravel()
        segment_sizes = np.diff(boundaries, prepend=0, append=self._total)
        return np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)

    def lists(self) -> pa.Array:
        """Return each document's spans as ``SPAN_LIST_SCHEMA`` (document-relative, end exclusive)."""
        relative_offsets = [self._starts - self._origins, self._ends - self._origins]
        return list_array(
            pa.StructArray.from_arrays(relative_offsets, ["start", "end"]),
            self._span_bounds,
        )
