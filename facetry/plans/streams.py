"""Streaming jobs that incrementally process files from an inbox directory.

Each job processes the files added since its last run with the same ``out_dir`` and returns the
current state of its output table. Input files are read with the matching source table's schema.
"""

from pyspark.sql import DataFrame, SparkSession

from facetry.plans import portal
from facetry.release.changing_table import MergeOnReadTable
from facetry.sources.tables import read_table
from facetry.streaming.datasets import AppendOnlyDataset, merge_change_stream
from facetry.streaming.facets import StreamingFacets
from facetry.streaming.requests import FilterUsage, LocationFeatureCounts
from facetry.streaming.runner import read_parquet_stream


def _read_input_stream(
    spark: SparkSession, data_dir: str, inbox: str, table: str
) -> DataFrame:
    return read_parquet_stream(spark, inbox, read_table(spark, data_dir, table).schema)


def append_elements(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Add link columns to incoming elements and append each to the dataset exactly once."""
    dataset = AppendOnlyDataset(spark, out_dir)
    elements = _read_input_stream(spark, data_dir, inbox, "genotypes")
    dataset.start(elements, portal.ELEMENT_COMPUTED_COLUMNS).awaitTermination()
    return dataset.read()


def count_test_facets(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Maintain running facet value counts over all ingested phenotype tests."""
    facets = StreamingFacets(spark, out_dir)
    tests = _read_input_stream(spark, data_dir, inbox, "phenotypes")
    facets.start(tests, portal.TEST_FACETS).awaitTermination()
    return facets.read()


def correct_tests(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Merge incoming updates and deletes into the stored tests, handling out-of-order changes."""
    table = MergeOnReadTable(spark, out_dir, portal.TEST_CHANGE_FEED)
    table.create(portal.read_mutable_tests(spark, data_dir))
    merge_change_stream(
        table, _read_input_stream(spark, data_dir, inbox, "phenotype_changes")
    ).awaitTermination()
    return table.read()


def answer_locations(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Count genes overlapping each requested location, deduplicating repeated requests."""
    location_counts = LocationFeatureCounts(spark, out_dir)
    genes = portal.as_features(read_table(spark, data_dir, "genes"))
    requests = _read_input_stream(spark, data_dir, inbox, "filter_requests")
    location_counts.start(
        portal.get_view_conditions(requests, "genes", "location"), genes
    ).awaitTermination()
    return location_counts.read()


def count_filter_usage(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str
) -> DataFrame:
    """Count incoming requests per filter and hour, routing late events to a separate output."""
    usage = FilterUsage(spark, out_dir)
    for query in usage.start(
        _read_input_stream(spark, data_dir, inbox, "filter_requests")
    ):
        query.awaitTermination()
    return usage.read()
