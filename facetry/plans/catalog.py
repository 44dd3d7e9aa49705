"""Jobs that build parts of the catalog from the validated configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.config.model import Configuration
from facetry.frames import alias_columns
from facetry.plans import portal
from facetry.release.build import write_catalog
from facetry.release.catalog import CATALOG_VIEWS, Catalog
from facetry.release.datasets import open_datasets
from facetry.release.documents import build_view_documents, write_documents
from facetry.release.filter_values import (
    pick_list_sizes,
    pick_list_values,
    slider_bounds,
)
from facetry.release.store import ReleaseStore
from facetry.sources.tables import table_path, write_dataset

_DOCUMENT_OUTLINE_SCHEMA = """
    id string,
    filters array<struct<
        group_id string,
        filters array<struct<filter_id string, value_count bigint>>
    >>,
    columns array<struct<name string>>
"""


def _load_catalog(
    spark: SparkSession, data_dir: str, with_datasets: bool = False
) -> Catalog:
    config = Configuration.from_tables(spark, data_dir)
    return Catalog(config, open_datasets(config) if with_datasets else {})


def _write_table(catalog: Catalog, table_name: str, out_dir: str | None) -> DataFrame:
    return catalog.write(
        portal.resolve_output_dir(catalog.config.spark, out_dir), [table_name]
    )[table_name]


def catalog_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the view and release tables, and return each numbered view with release metadata."""
    output_root = portal.resolve_output_dir(spark, out_dir)
    views_df, release_df = (
        _load_catalog(spark, data_dir).write(output_root, ["view", "release"]).values()
    )
    return views_df.withColumns(
        {name: release_df.select(name).scalar() for name in release_df.columns}
    )


def catalog_filter_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each view's filter groups, the panels in which its filters are displayed."""
    return _write_table(_load_catalog(spark, data_dir), "view_filter_group", out_dir)


def catalog_filters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each view's filters, resolved against the shared filter definitions."""
    return _write_table(_load_catalog(spark, data_dir), "view_filter", out_dir)


def catalog_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each view's columns in display order, with their labels and link settings."""
    return _write_table(
        _load_catalog(spark, data_dir, with_datasets=True), "view_column", out_dir
    )


def precompute_filter_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pick list values and return them with their configured view and filter IDs."""
    catalog = _load_catalog(spark, data_dir, with_datasets=True)
    filter_ids = catalog.filters.select(
        "view_filter_id", F.col("view").alias("view_id"), "filter_id"
    )
    path = table_path(portal.resolve_output_dir(spark, out_dir), "view_filter_value")
    return (
        write_dataset(catalog.table("view_filter_value"), path)
        .join(F.broadcast(filter_ids), "view_filter_id")
        .select(
            "view_id", "filter_id", F.col("rank").alias("value_rank"), "value", "label"
        )
    )


def facet_cardinality_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each view's pick lists by cardinality as empty, usable or too long."""
    config = Configuration.from_tables(spark, data_dir)
    return pick_list_sizes(config, pick_list_values(config, open_datasets(config)))


def range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range slider's configured bounds, falling back to the data's min and max."""
    config = Configuration.from_tables(spark, data_dir)
    return slider_bounds(config, open_datasets(config))


def _publish_view(catalog: Catalog, view_name: str, out_dir: str | None) -> DataFrame:
    spark = catalog.config.spark
    store = ReleaseStore(spark, portal.resolve_output_dir(spark, out_dir))
    build = store.begin(portal.resolve_release_name(None))
    tables, _ = CATALOG_VIEWS[view_name]
    write_catalog(build, catalog, tables)
    return store.publish(build).database.table(view_name)


def read_filter_config(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the views, groups and filters, and return the joined relation a backend queries."""
    return _publish_view(_load_catalog(spark, data_dir), "filter_config", out_dir)


def read_column_config(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the views and their columns, and return the joined relation a backend queries."""
    return _publish_view(
        _load_catalog(spark, data_dir, with_datasets=True), "column_config", out_dir
    )


def write_view_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each view's JSON document and return it with a summary of its contents."""
    catalog = _load_catalog(spark, data_dir, with_datasets=True)
    documents = build_view_documents(catalog, catalog.values)
    written_df = write_documents(
        documents, portal.resolve_output_dir(spark, out_dir), "view"
    )
    view = F.col("view")
    filters = F.flatten(view["filters"]["filters"])
    value_count = F.aggregate(
        F.array_compact(filters["value_count"]),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return written_df.withColumn(
        "view", F.from_json("document", _DOCUMENT_OUTLINE_SCHEMA)
    ).select(
        *alias_columns(
            view_id=view["id"],
            group_ids=view["filters"]["group_id"],
            filter_ids=filters["filter_id"],
            column_names=view["columns"]["name"],
            value_count=value_count,
        ),
        "document",
    )
