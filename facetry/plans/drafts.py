"""Jobs that validate all draft configurations (saved but not yet accepted)."""

import logging

from pyspark.sql import DataFrame, SparkSession

from facetry.config import audits, shapes
from facetry.config.drafts import flatten_filters, unreadable_drafts
from facetry.operators.sizing import repartition_small_input
from facetry.plans import portal
from facetry.sources.tables import read_table, table_path, write_dataset

log = logging.getLogger(__name__)


def _read_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "config_drafts"))


def _get_source_columns(spark: SparkSession, data_dir: str) -> audits.Sources:
    tables = portal.read_tables(spark, data_dir)
    return {table_path("", name): df.columns for name, df in tables.items()}


def validate_config_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema of each draft's two documents and report the location of every error."""
    return shapes.check_shapes(_read_drafts(spark, data_dir))


def flatten_config_drafts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten each draft's view filters into ranked rows and write a report of unreadable drafts."""
    drafts = _read_drafts(spark, data_dir)
    report_path = table_path(
        portal.resolve_output_dir(spark, out_dir), "unreadable_drafts"
    )
    if unreadable_count := write_dataset(
        unreadable_drafts(drafts), report_path
    ).count():
        log.warning(
            "%d drafts cannot be read; they are listed in %s",
            unreadable_count,
            report_path,
        )
    return flatten_filters(drafts)


def audit_filter_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filter definitions whose attributes are invalid for their filter type."""
    return shapes.find_filter_shape_problems(_read_drafts(spark, data_dir))


def audit_config_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, unknown or unused filters, groups, datasets and paths."""
    paths = [table_path("", name) for name in portal.SOURCE_KEYS]
    return audits.find_broken_references(_read_drafts(spark, data_dir), paths)


def audit_config_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed, queried and computed columns that do not match the source table schemas."""
    return audits.find_column_problems(
        _read_drafts(spark, data_dir), _get_source_columns(spark, data_dir)
    )


def audit_column_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overrides for unknown views or columns, and links with missing settings."""
    return audits.find_override_problems(
        _read_drafts(spark, data_dir), _get_source_columns(spark, data_dir)
    )


def audit_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions in the catalog that each draft would produce."""
    return audits.find_key_collisions(_read_drafts(spark, data_dir))
