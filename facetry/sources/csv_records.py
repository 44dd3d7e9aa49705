"""Read raw records in parallel from CSV files of any size, preserving their exact text.

Files are split on line feeds like plain text. A task cannot know whether its block starts inside
a quoted field, so it speculatively finds each line's record start for both quote states. The
actual state is then resolved from one summary row per block. Only multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.frames import alias_columns, record
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

# Matches a line that ends inside quotes. A quote only opens a field at the field's start.
_UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*)?,)*"(?:[^"]|"")*$'
)

# Sentinel start line number for a record that continues from an earlier block.
_STARTED_IN_EARLIER_BLOCK = -1

_PARSE_STATE_SCHEMA = "struct<began: bigint, is_open: boolean>"
_LINES_SCHEMA = f"""
    file string, block bigint, is_split boolean, text string, number bigint, is_first boolean,
    outside {_PARSE_STATE_SCHEMA}, inside {_PARSE_STATE_SCHEMA}
"""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, is_header, text)`` per record under ``path``, without trailing LF or CRLF.

    Empty lines are skipped, and each file's first record is its header. Files are read eagerly.
    """
    metadata = F.col("_metadata")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *alias_columns(
            file=metadata["file_path"],
            block=metadata["file_block_start"],
            is_split=metadata["file_block_length"] < metadata["file_size"],
            text=F.col("value"),
        )
    )
    lines = materialize(lines.mapInArrow(_parse_both_quote_states, _LINES_SCHEMA))
    last_lines = (
        lines.filter("is_split")
        .groupBy("file", "block")
        .agg(*[F.max_by(name, "number").alias(name) for name in ("outside", "inside")])
    )
    continuations = last_lines.groupBy("file").applyInArrow(
        _find_continuation_blocks,
        "file string, block bigint, origin struct<block: bigint, number: bigint>",
    )
    state = F.when(F.isnull("origin"), F.col("outside")).otherwise(F.col("inside"))
    local_origin = record(block=F.col("block"), number=state["began"])
    tagged = lookup_join(
        lines, materialize(continuations), ["file", "block"], "left"
    ).withColumns(
        {
            "is_whole": (state["began"] == F.col("number")) & ~state["is_open"],
            "origin": F.when(
                state["began"] == _STARTED_IN_EARLIER_BLOCK, F.col("origin")
            ).otherwise(local_origin),
        }
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "number", "text")))
    multiline = (
        tagged.filter("NOT is_whole")
        .groupBy("file", "origin")
        .agg(F.bool_or("is_first"), F.array_join(sorted_lines["text"], "\n"))
    )
    single_line = tagged.filter("is_whole").select(
        "file", F.col("is_first").alias("is_header"), "text"
    )
    records = single_line.union(multiline.drop("origin"))
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records.filter(~text.isin("", "\r")).withColumn("text", stripped_text)


class _BlockParser:
    """Tracks the parse state across a block's lines, given an assumed initial quote state."""

    def __init__(self, is_open: bool):
        self._is_open = is_open
        self._began = _STARTED_IN_EARLIER_BLOCK

    def advance(
        self, line_nums: np.ndarray, opens: np.ndarray, stays_open: np.ndarray
    ) -> pa.Array:
        """Consume the next lines and return each one's record start and ending quote state.

        ``opens`` and ``stays_open`` flag the lines that end inside quotes when they start outside
        and inside quotes, respectively. Where the two agree, the line resets the state to that
        value. Every other line either preserves or toggles the state.
        """
        is_reset = np.concatenate([[True], opens == stays_open])
        open_flags = np.concatenate([[self._is_open], opens])
        toggle_parity = np.logical_xor.accumulate(open_flags & ~is_reset)
        last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
        is_open = open_flags[last_reset] ^ toggle_parity ^ toggle_parity[last_reset]
        record_starts = np.maximum.accumulate(
            np.where(is_open[:-1], self._began, line_nums)
        )
        self._is_open, self._began = is_open[-1], record_starts[-1]
        return pa.StructArray.from_arrays(
            [record_starts, is_open[1:]], ["began", "is_open"]
        )


def _parse_both_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_block = None
    for batch in filter(len, batches):
        texts, blocks = batch["text"].cast(pa.binary()), batch["block"].to_numpy()
        opens, stays_open = (
            np.asarray(pc.match_substring_regex(lines, _UNCLOSED_QUOTE_PATTERN))
            for lines in (texts, pc.binary_join_element_wise(b'"', texts, b""))
        )
        is_nonempty = ~np.asarray(pc.is_in(texts, pa.array([b"", b"\r"])))
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        block_boundaries = np.flatnonzero(np.diff(file_ids) | np.diff(blocks)) + 1
        line_nums = np.arange(len(batch))
        is_first = np.zeros(len(batch), bool)
        outside, inside = [], []
        for start, stop in pairwise([0, *block_boundaries, len(batch)]):
            span = slice(start, stop)
            block = (batch["file"][start].as_py(), blocks[start])
            if block != current_block:
                current_block = block
                line_count = 0
                needs_header = blocks[start] == 0
                parsers = _BlockParser(is_open=False), _BlockParser(is_open=True)
            line_nums[span] += line_count - start
            line_count += stop - start
            if needs_header and is_nonempty[span].any():
                is_first[start + is_nonempty[span].argmax()], needs_header = True, False
            for parser, states in zip(parsers, (outside, inside), strict=True):
                states.append(
                    parser.advance(line_nums[span], opens[span], stays_open[span])
                )
        new_columns = [
            line_nums,
            is_first,
            pa.concat_arrays(outside),
            pa.concat_arrays(inside),
        ]
        names = [*batch.schema.names, "number", "is_first", "outside", "inside"]
        yield pa.record_batch([*batch.columns, *new_columns], names)


def _find_continuation_blocks(last_lines: pa.Table) -> pa.Table:
    """Return the blocks of one file that start mid-record, with that record's start position."""
    origin, continuations = None, []
    for last_line in last_lines.sort_by("block").to_pylist():
        if origin:
            continuations.append(last_line | {"origin": origin})
        state = last_line["inside" if origin else "outside"]
        if not state["is_open"]:
            origin = None
        elif state["began"] != _STARTED_IN_EARLIER_BLOCK:
            origin = {"block": last_line["block"], "number": state["began"]}
    origin_type = pa.struct({"block": pa.int64(), "number": pa.int64()})
    fields = {"file": pa.string(), "block": pa.int64(), "origin": origin_type}
    return pa.Table.from_pylist(continuations, pa.schema(fields))
