"""Corpus-wide lookups for operators that have a key for every line, word or byte.

Documents are shuffled once into *chunks* of a few megabytes, and keys are hash-partitioned into
*shards*. A chunk emits each distinct key once, however many of its documents contain it, and
receives responses only for the relevant keys. All records sent from one chunk to one shard, or
back, are packed into a single row called a *shuffle block*, because the overhead of one row per
record would exceed the payload.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from facetry.functions.text import column
from facetry.llm.arrays import binary_array, sizes_to_offsets, flatten_bytes, find_runs
from facetry.llm.columns import text_or_empty

CHUNK_BYTES = 4 << 20
SHUFFLE_BLOCK_SCHEMA = "target int, source int, records binary"

# To keep all cores busy on small inputs, groups can shrink to this fraction of the target size.
_MIN_GROUP_FRACTION = 1 / 64
_GROUPS_PER_CORE = 2


def choose_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of hash groups needed for each to hold about ``group_size`` or less.

    The count is no higher than the data size or parallelism requires, because there can be one
    shuffle block per pair of groups.
    """
    parallelism = _GROUPS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_size / group_size),
        min(parallelism, int(total_size / (group_size * _MIN_GROUP_FRACTION))),
    )


def pack_records(
    source: int, targets: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.Table:
    """Pack records built from ``fields`` into shuffle blocks, routing each by ``targets``."""
    order = np.argsort(targets, kind="stable")
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values[order]
    starts, sizes = find_runs(targets[order])
    return pa.table(
        {
            "target": targets[order[starts]].astype(np.int32),
            "source": np.full(len(starts), source, np.int32),
            "records": binary_array(
                records.view(np.uint8), sizes_to_offsets(sizes) * dtype.itemsize
            ),
        }
    )


def unpack_records(blocks: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in the shuffle blocks and the source of each record."""
    data, offsets = flatten_bytes(blocks["records"])
    sources = blocks["source"].to_numpy().astype(np.uint64)
    return data.view(dtype), np.repeat(sources, np.diff(offsets) // dtype.itemsize)


def apply_per_shard(
    blocks: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = SHUFFLE_BLOCK_SCHEMA,
) -> DataFrame:
    """Group by target shard and apply ``func`` to each shard's number and rows."""
    return blocks.groupBy("target").applyInArrow(
        lambda key, shard_blocks: func(key[0].as_py(), shard_blocks), schema
    )


class Chunk(NamedTuple):
    """One chunk's documents, sorted by id (nulls last) and text for a stable order across passes."""

    number: int
    ids: pa.ChunkedArray
    texts: pa.ChunkedArray


class ChunkedDocuments:
    """Documents hash-partitioned into chunks by id and text, for multiple passes over each chunk.

    Passes within one query reuse the same shuffle. Duplicate texts are spread across chunks unless
    their ids are also equal. A document is never split, so a chunk may exceed its target size.
    """

    def __init__(
        self, docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int
    ):
        total_bytes = docs.agg(
            F.sum(F.octet_length(text_or_empty(text_column)) + 16)
        ).first()[0]
        self.count = choose_group_count(
            docs.sparkSession, total_bytes or 0, chunk_bytes
        )
        self._aliases = {name: f"_{index}" for index, name in enumerate(docs.columns)}
        self._order = [self._aliases[id_column], self._aliases[text_column]]
        chunk_id = F.pmod(F.xxhash64(*self._order), F.lit(self.count)).cast("int")
        self._rows = docs.toDF(*self._aliases.values()).withColumn("_chunk", chunk_id)

    def ask(self, func: Callable[[Chunk], pa.Table]) -> DataFrame:
        """Apply ``func`` to each chunk and return the shuffle blocks it produces."""
        sort_columns = self._order
        return self._rows.groupBy("_chunk").applyInArrow(
            lambda key, rows: func(_build_sorted_chunk(key, rows, sort_columns)[0]),
            SHUFFLE_BLOCK_SCHEMA,
        )

    def follow_up(
        self,
        responses: DataFrame,
        func: Callable[[Chunk, pa.Table], pa.Table],
        schema: str = SHUFFLE_BLOCK_SCHEMA,
    ) -> DataFrame:
        """Cogroup each chunk with the shuffle blocks that target it and apply ``func``."""
        sort_columns = self._order
        return self._beside(responses).applyInArrow(
            lambda key, rows, blocks: func(
                _build_sorted_chunk(key, rows, sort_columns)[0], blocks
            ),
            schema,
        )

    def annotate(
        self,
        responses: DataFrame,
        compute_columns: Callable[[Chunk, pa.Table], Sequence],
        fields: str,
    ) -> DataFrame:
        """Add the ``fields`` columns to the documents, using the arrays from ``compute_columns``."""
        sort_columns = self._order
        added_schema = StructType.fromDDL(fields)
        schema = StructType(self._rows.schema.toNullable().fields + added_schema.fields)
        arrow_schema = to_arrow_schema(schema)

        def append_columns(key, rows, blocks):
            chunk, rows = _build_sorted_chunk(key, rows, sort_columns)
            return pa.table(
                [*rows.columns, *compute_columns(chunk, blocks)], schema=arrow_schema
            )

        passthrough_columns = [
            column(alias).alias(name)
            for name, alias in self._aliases.items()
            if name.lower() not in added_schema.names
        ]
        return (
            self._beside(responses)
            .applyInArrow(append_columns, schema)
            .select(*passthrough_columns, *added_schema.names)
        )

    def _beside(self, responses: DataFrame):
        return self._rows.groupBy("_chunk").cogroup(responses.groupBy("target"))


def _build_sorted_chunk(
    key: tuple, rows: pa.Table, sort_columns: list[str]
) -> tuple[Chunk, pa.Table]:
    rows = rows.sort_by([(name, "ascending") for name in sort_columns])
    return Chunk(key[0].as_py(), *rows.select(sort_columns).columns), rows
