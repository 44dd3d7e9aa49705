"""Jobs that run data quality checks on source tables before release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.frames import any_of, union_named
from facetry.operators import quality
from facetry.plans import portal
from facetry.release.gate import run_quality_gate
from facetry.release.tables import Database
from facetry.sources import files


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    duplicates_by_table = {
        name: quality.find_duplicate_keys(df, portal.SOURCE_KEYS[name])
        for name, df in portal.read_tables(spark, data_dir).items()
    }
    return union_named(duplicates_by_table, "table_name")


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample, taxon and test foreign keys with no match in the referenced table."""
    tests, elements, taxa, changes = portal.read_tables(
        spark, data_dir, "phenotypes", "genotypes", "taxa", "phenotype_changes"
    ).values()
    checks = {
        "element_sample": (
            elements.select("biosample_id"),
            tests.select("biosample_id"),
        ),
        "test_sample": (tests.select("biosample_id"), elements.select("biosample_id")),
        "element_taxon": (elements.select("taxon_id"), taxa.select("taxon_id")),
        "taxon_parent": (taxa.select("parent_id"), taxa.select("taxon_id")),
        "deleted_test": (
            changes.filter("is_delete").select("test_id"),
            tests.select("test_id"),
        ),
    }
    orphans_by_check = {
        name: quality.find_orphans(*key_dfs) for name, key_dfs in checks.items()
    }
    return union_named(orphans_by_check, "check_name")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every source column to help choose filters."""
    tables = portal.read_tables(spark, data_dir)
    return union_named(
        {name: quality.profile_table(df) for name, df in tables.items()}, "table_name"
    )


def gate_genotype_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Publish genotype rows that pass all quality rules and return quarantined rows with reasons."""
    elements, taxa = portal.read_tables(spark, data_dir, "genotypes", "taxa").values()
    annotated = quality.add_membership_flag(
        elements, "taxon_id", taxa.select("taxon_id"), "_known_taxon"
    )
    annotated = quality.add_membership_flag(
        annotated, "id", quality.find_duplicate_values(elements, "id"), "_repeated_id"
    )
    rules = {
        "duplicate_id": F.col("_repeated_id"),
        "missing_location": any_of(
            map(F.isnull, ["region", "region_start", "region_end"])
        ),
        "missing_sample": F.isnull("biosample_id"),
        "reversed_location": F.col("region_start") > F.col("region_end"),
        "unknown_taxon": F.isnotnull("taxon_id") & ~F.col("_known_taxon"),
    }
    target_dir = portal.resolve_output_dir(spark, out_dir)
    result = run_quality_gate(
        elements, annotated, rules, files.join(target_dir, "genotype")
    )
    Database(spark, portal.resolve_release_name(release), target_dir).publish(
        {"genotype": result.accepted_path}, {"genotype": result.accepted.schema}
    )
    return result.quarantined.select("id", "biosample_id", "reasons")
