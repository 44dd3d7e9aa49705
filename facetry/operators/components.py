"""Connected components of records linked, directly or transitively, by shared identifiers."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.frames import explode_variants, alias_columns
from facetry.functions.text import column
from facetry.operators.facets import unpivot_facets
from facetry.operators.sizing import rebalance
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

# Safety limit, far above what any graph should need. Fails the job rather than looping forever.
MAX_ITERATIONS = 200


def find_linked_groups(
    rows: DataFrame, member_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group the members that share a non-empty value in any of the ``link_cols`` columns.

    Returns the member, ``group_id`` (the smallest member of its group) and ``group_size``. Members
    that share a value are linked to the smallest of them rather than pairwise, so a value shared
    by n members produces n edges.
    """
    valid = rows.filter(column(member_col).isNotNull())
    node_values = unpivot_facets(
        valid, link_cols, column(member_col).alias("node")
    ).filter(F.col("value") != "")
    node_values = materialize(node_values.distinct())
    shared_values = (
        node_values.groupBy("facet", "value")
        .agg(*alias_columns(parent=F.min("node"), holder_count=F.count("*")))
        .filter(F.col("holder_count") > 1)
    )
    edges = lookup_join(node_values, shared_values, ["facet", "value"]).select(
        "node", "parent"
    )
    roots = find_component_roots(edges)
    sizes = roots.groupBy(F.col("parent").alias("group_id")).agg(
        F.count("*").alias("others")
    )

    # Members and roots have one row per node, so this join has no hot key.
    members = (
        valid.select(column(member_col).alias("node"))
        .distinct()
        .join(roots, "node", "left")
    )
    grouped = members.select("node", F.coalesce("parent", "node").alias("group_id"))
    return lookup_join(grouped, sizes, ["group_id"], "left").select(
        F.col("node").alias(member_col),
        "group_id",
        (F.zeroifnull("others") + 1).alias("group_size"),
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)``, mapping each non-root node to the smallest node of its component.

    ``edges`` has two columns. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which never add edges and converge
    in a number of iterations polylogarithmic in the node count. Each iteration also finds the
    components within each partition. This only speeds up convergence; the result does not depend
    on the partitioning.
    """
    src, dst = edges.columns
    edges = edges.filter(column(src) != column(dst)).select(
        *alias_columns(node=F.greatest(src, dst), parent=F.least(src, dst))
    )
    for _ in range(MAX_ITERATIONS):
        edges = materialize(_find_local_components(edges))
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))
    raise RuntimeError(f"the components have not settled after {MAX_ITERATIONS} passes")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge at its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node, and all its other parents, at its smallest parent."""
    min_parents = _get_min_parents(edges)
    others = lookup_join(edges, min_parents, ["node"]).filter(
        F.col("parent") != F.col("smallest")
    )
    return (
        min_parents.union(others.select("parent", "smallest"))
        .toDF("node", "parent")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    roles = edges.select(
        explode_variants(
            [
                {"id": F.col("node"), "is_child": F.lit(True)},
                {"id": F.col("parent"), "is_child": F.lit(False)},
            ]
        )
    )
    is_unresolved = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        roles.groupBy("id")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def union_trees(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Add edges (a 2 x n array) to a flat union-find forest and return each node's root.

    The root is the smallest node of its component.
    """
    roots = roots.copy()
    # Attach the larger root of each edge to the smaller one, then apply path compression.
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        edge_roots = roots[endpoints]
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Within each partition, point every node at the smallest node it is connected to.

    Rebalancing co-locates a node's edges, but splits oversized partitions.
    """

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ids = pc.unique(
            pa.chunked_array(table["node"].chunks + table["parent"].chunks)
        ).sort()
        endpoints = np.stack(
            [pc.index_in(col, ids).to_numpy() for col in table.columns]
        )
        indices = np.arange(len(ids))
        roots = union_trees(indices, endpoints)
        is_child = roots != indices
        stars = pa.table(
            {"node": ids.take(indices[is_child]), "parent": ids.take(roots[is_child])}
        )
        yield from stars.to_batches()

    return rebalance(edges, "node").mapInArrow(find_partition_roots, edges.schema)
