"""Shared helpers for near-duplicate search: bounded-size bucket tiles and connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.frames import alias_columns
from facetry.llm.arrays import sizes_to_offsets, find_runs
from facetry.operators.components import find_component_roots
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

_TILE_KEY = ["bucket", "low_block", "high_block"]


def in_tiles(df: DataFrame, block_size: int) -> DataFrame:
    """Partition and sort rows with ``bucket`` and ``node`` so each task reads whole tiles in order.

    Each bucket is split by node hash into blocks of about ``block_size`` rows. A tile is one block
    or a pair of blocks, so any two rows in a bucket share a tile and tile size does not grow with
    bucket size. Adds the row's ``block`` and the tile's ``low_block`` and ``high_block``.
    """
    block_counts = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_block_counts = lookup_join(
        df, materialize(block_counts.filter("blocks > 1")), ["bucket"], "left"
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_pairs = with_block_counts.select(
        *df.columns,
        F.pmod(F.xxhash64("node"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    tiles = block_pairs.select(
        *df.columns,
        "block",
        *alias_columns(
            low_block=F.least("block", "other"), high_block=F.greatest("block", "other")
        ),
    )
    # Set the partition count explicitly, since tiles take far more compute than their size suggests.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(num_partitions, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY
    )


def align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch ``in_tiles`` output on tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts, _ = find_runs(*(batch[name].to_numpy() for name in _TILE_KEY))
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        pending = [batch[starts[-1] :]]
    for batch in pending:
        yield batch, sizes_to_offsets([len(batch)])


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each component's minimum ``node`` and ``smallest_id`` as ``root`` and ``component_id``."""
    roots = find_component_roots(edges)
    nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("parent", "node")
    )
    nodes_with_roots = materialize(nodes_with_roots.drop("parent"))
    components = (
        nodes_with_roots.groupBy("root")
        .agg(*alias_columns(component_id=F.min("smallest_id"), size=F.count("*")))
        .filter("size > 1")
    )
    labeled_nodes = lookup_join(
        nodes_with_roots, materialize(components.drop("size")), ["root"], "left"
    )
    return labeled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "smallest_id")
    )
