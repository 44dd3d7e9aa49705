"""Jobs that apply the susceptibility test change feed between releases."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.operators import facets
from facetry.operators.changes import diff_by_key
from facetry.plans import portal
from facetry.plans.portal import TEST_CHANGE_FEED
from facetry.release.changing_table import MergeOnReadTable
from facetry.sources import files
from facetry.sources.scratch import materialize
from facetry.sources.tables import read_table
from facetry.sources.versions import VersionStore

LAST_RELEASE_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)

# Facets whose values can be updated by the change feed.
MUTABLE_FACETS = ("antibiotic_name", "resistance_phenotype", "measurement_units")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phenotype_changes")


def apply_phenotype_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all changes into the tests table and return each row with the change that wrote it."""
    table_dir = files.join(portal.resolve_output_dir(spark, out_dir), "tests")
    table = MergeOnReadTable(spark, table_dir, TEST_CHANGE_FEED)
    table.create(portal.read_mutable_tests(spark, data_dir))
    table.record(_read_changes(spark, data_dir))
    table.compact()
    return table.read().drop("changed_at")


def release_diff(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_RELEASE_CUTOFF
) -> DataFrame:
    """Return the tests inserted, deleted or updated since ``cutoff``."""
    changes = _read_changes(spark, data_dir)
    # Skip tests with no change records, since they are identical in both releases.
    affected_tests = materialize(
        TEST_CHANGE_FEED.touched(portal.read_mutable_tests(spark, data_dir), changes)
    )
    old_snapshot, new_snapshot = (
        TEST_CHANGE_FEED.live(
            TEST_CHANGE_FEED.merge(affected_tests, change_set)
        ).select(affected_tests.columns)
        for change_set in (changes.filter(F.col("changed_at") < cutoff), changes)
    )
    return diff_by_key(old_snapshot, new_snapshot, TEST_CHANGE_FEED.key)


def refresh_filter_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored facet counts from the changed tests and return the diff."""
    tests = portal.read_mutable_tests(spark, data_dir)
    changes = _read_changes(spark, data_dir)
    store = VersionStore(
        spark, files.join(portal.resolve_output_dir(spark, out_dir), "facet_counts")
    )
    old_counts = store.read([store.commit(facets.count_values(tests, MUTABLE_FACETS))])
    new_counts = facets.update_counts(
        old_counts,
        MUTABLE_FACETS,
        removed=TEST_CHANGE_FEED.touched(tests, changes),
        added=TEST_CHANGE_FEED.live(TEST_CHANGE_FEED.winners(changes)),
    )
    return facets.compare_counts(old_counts, store.read([store.commit(new_counts)]))
