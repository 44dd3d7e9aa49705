"""Jobs that support filtering and browsing elements by clade."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.operators.hierarchy import build_lineages, subtree_counts
from facetry.operators.skew import lookup_join
from facetry.plans import portal
from facetry.sources.tables import table_path, write_dataset


def _build_taxon_lineages(taxa: DataFrame) -> DataFrame:
    return build_lineages(
        taxa.select("taxon_id", "parent_id", "taxon_name").toDF("id", "parent", "name")
    )


def taxon_lineages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write elements enriched with their taxon's ancestors and return each taxon's lineage."""
    taxa, elements = portal.read_tables(spark, data_dir, "taxa", "genotypes").values()
    lineages = _build_taxon_lineages(taxa).select(
        F.col("id").alias("taxon_id"),
        (F.size("path") - 1).alias("depth"),
        F.col("ancestor_names").alias("taxonomy_ancestor"),
        "status",
    )
    ancestors = lineages.select("taxon_id", "taxonomy_ancestor")
    path = table_path(portal.resolve_output_dir(spark, out_dir), "genotypes")
    write_dataset(lookup_join(elements, ancestors, ["taxon_id"], "left"), path)
    counts = elements.groupBy("taxon_id").agg(F.count("*").alias("element_rows"))
    return lineages.join(counts, "taxon_id", "left").fillna(0, "element_rows")


def taxon_subtree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count elements and samples for each taxon and its descendants, for a hierarchical facet."""
    taxa, elements = portal.read_tables(spark, data_dir, "taxa", "genotypes").values()
    count_columns = ["direct_rows", "subtree_rows", "subtree_samples"]
    counts = subtree_counts(
        _build_taxon_lineages(taxa), elements, "taxon_id", "biosample_id"
    )
    return (
        taxa.select("taxon_id", "taxon_name")
        .join(counts.toDF("taxon_id", *count_columns), "taxon_id", "left")
        .fillna(0, count_columns)
    )
