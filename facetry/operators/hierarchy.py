"""Traverse parent-child hierarchies, which may be deep or contain missing parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.frames import alias_columns
from facetry.functions.text import column
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

# Number of times each iteration extends an unfinished path with the previous iteration's paths.
HOPS_PER_ITERATION = 3


def build_lineages(nodes: DataFrame) -> DataFrame:
    """Build each node's ancestor path from ``(id, parent, name)`` rows with unique ids.

    Returns ``id``, ``path`` (the node's id, then its ancestors', nearest first), ``ancestor_names``
    (farthest first, without nulls) and ``status``: ``rooted`` if the path ends at a null or
    self-referencing parent, ``broken`` at a missing parent, or ``cyclic`` if it revisits a node.
    Paths are self-joined (pointer jumping), so the iteration count is logarithmic in the depth.
    """
    node, parent = F.col("id"), F.col("parent")
    paths = nodes.select(
        node,
        F.array(node).alias("path"),
        F.array("name").alias("names"),
        F.when(parent != node, parent).alias("next"),
        F.when(parent.isNull() | (parent == node), "rooted").alias("status"),
    )
    while not paths.filter(F.col("status").isNull()).isEmpty():
        extensions = paths.toDF(
            "next", "more_path", "more_names", "more_next", "more_status"
        )
        for _ in range(HOPS_PER_ITERATION):
            paths = _extend_paths(paths, extensions)
        paths = materialize(paths)
    ancestors = F.slice("names", 2, F.size("names") - 1)
    return paths.select(
        "id",
        "path",
        F.reverse(F.array_compact(ancestors)).alias("ancestor_names"),
        "status",
    )


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each unfinished path with the path that starts at its ``next`` node.

    Once a path revisits a node, all later nodes are duplicates too, so deduplicating truncates
    it exactly where the cycle closes.
    """
    joined = lookup_join(paths, extensions, ["next"], "left").withColumn(
        "longer", F.array_union("path", "more_path")
    )
    has_cycle = F.array_size("longer") < F.array_size("path") + F.array_size(
        "more_path"
    )
    names = F.slice(F.concat("names", "more_names"), 1, F.array_size("longer"))
    status = F.when(F.col("more_path").isNull(), "broken").when(has_cycle, "cyclic")
    return joined.select(
        "id",
        F.coalesce("longer", "path").alias("path"),
        F.coalesce(names, "names").alias("names"),
        F.when(~has_cycle, F.col("more_next")).alias("next"),
        F.coalesce("status", status, "more_status").alias("status"),
    )


def subtree_counts(
    paths: DataFrame, rows: DataFrame, node_col: str, entity_col: str
) -> DataFrame:
    """Return ``(id, direct_rows, subtree_rows, subtree_entities)`` for each subtree that has rows.

    ``paths`` is the result of ``build_lineages``. Rows are pre-aggregated by node and entity, and
    only those counts are rolled up to the ancestors.
    """
    counts = rows.groupBy(
        *alias_columns(id=column(node_col), entity=column(entity_col))
    ).count()
    ancestor_counts = lookup_join(counts, paths.select("id", "path"), ["id"]).select(
        F.posexplode("path").alias("distance", "id"), "entity", "count"
    )
    per_entity = ancestor_counts.groupBy("id", "entity").agg(
        F.sum(F.when(F.col("distance") == 0, F.col("count")).otherwise(0)).alias(
            "direct_rows"
        ),
        F.sum("count").alias("subtree_rows"),
    )
    return per_entity.groupBy("id").agg(
        F.sum("direct_rows").alias("direct_rows"),
        F.sum("subtree_rows").alias("subtree_rows"),
        F.count("entity").alias("subtree_entities"),
    )
