"""The release job: build and publish tables from a configuration and its sources."""

import hashlib
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.config.loading import validate
from facetry.config.model import Configuration, DatasetDef
from facetry.frames import alias_columns, union_all
from facetry.operators.facets import MAX_PICK_LIST_VALUES
from facetry.release.catalog import CATALOG_TABLES, Catalog
from facetry.release.datasets import open_datasets
from facetry.release.documents import (
    build_dataset_documents,
    build_view_documents,
    write_documents,
)
from facetry.release.filter_values import pick_list_values
from facetry.release.store import Build, Release, ReleaseStore
from facetry.release.tables import check_dataset_names
from facetry.session import map_concurrently, run_concurrently
from facetry.sources import files
from facetry.sources.scratch import temporary_scratch
from facetry.sources.tables import fingerprint_files

log = logging.getLogger(__name__)


def publish_release(
    store: ReleaseStore,
    name: str,
    config: Configuration,
    force: bool = False,
    sources: Mapping[str, DataFrame] | None = None,
    warning_limit: int = MAX_PICK_LIST_VALUES,
) -> Release:
    """Validate ``config``, write its datasets, catalog and documents, and publish them together.

    Nothing is written if the configuration is invalid. An interrupted run can be resumed under
    the same name, reusing completed datasets whose inputs are unchanged.
    ``sources`` maps dataset names to source DataFrames already loaded by the caller. A pick list
    that is empty or longer than ``warning_limit`` logs a warning but is still published in full.
    """
    with temporary_scratch(config.spark):
        planned_datasets = plan_datasets(config, sources)
        build = store.begin(name, force)
        log.info("writing %d datasets to %s", len(planned_datasets), build.folder)
        datasets, resolved_dfs = run_concurrently(
            config.spark,
            lambda: write_datasets(build, config, planned_datasets),
            Catalog(config, planned_datasets).resolved,
        )

        log.info("writing the catalog and the documents")
        catalog = Catalog(config, datasets, warning_limit)
        catalog.take_over(resolved_dfs)

        def write_view_metadata() -> None:
            values_df = write_catalog(build, catalog)["view_filter_value"]
            write_documents(
                build_view_documents(catalog, values_df), build.folder, "view"
            )

        def write_dataset_metadata() -> None:
            write_documents(
                build_dataset_documents(config, datasets), build.folder, "dataset"
            )

        run_concurrently(config.spark, write_view_metadata, write_dataset_metadata)
    release = store.publish(build)
    log.info(
        "published %d tables in the database %s",
        len(release.tables),
        release.database.name,
    )
    return release


def plan_datasets(
    config: Configuration, sources: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Return a lazy DataFrame per dataset after running all checks that need no data scan."""
    check_dataset_names(config.datasets)
    datasets = open_datasets(config, sources=sources)
    validate(config, datasets)
    # Building the pick list plans makes Spark resolve their label expressions.
    pick_list_values(config, datasets)
    return datasets


def fingerprint(spark: SparkSession, definition: DatasetDef) -> str:
    """Return a hash that changes whenever a dataset's definition or input files change."""
    paths = [path for path in (definition.path, definition.filter) if path is not None]
    return hashlib.sha256(
        repr((definition, fingerprint_files(spark, paths))).encode()
    ).hexdigest()


def write_datasets(
    build: Build, config: Configuration, datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the datasets concurrently and return the written DataFrames by name."""

    def write(name: str) -> DataFrame:
        input_fingerprint = fingerprint(config.spark, config.datasets[name])
        return build.add_dataset(name, datasets[name], input_fingerprint)

    return map_concurrently(config.spark, write, datasets)


def write_catalog(
    build: Build, catalog: Catalog, table_names: Sequence[str] = tuple(CATALOG_TABLES)
) -> dict[str, DataFrame]:
    """Write and validate the given catalog tables and register them with the build."""
    catalog_dir = files.join(build.folder, "catalog")
    tables = catalog.write(catalog_dir, table_names)
    return {
        name: build.include("catalog", name, df, catalog_dir)
        for name, df in tables.items()
    }


def summarize_release(release: Release) -> DataFrame:
    """Return ``(kind, table_name, row_count, column_count)`` for each published table.

    ``column_count`` is null for tables that are not datasets.
    """
    summary_dfs = []
    for name, table in release.tables.items():
        df = release.database.table(name)
        column_count = len(df.columns) if table.kind == "dataset" else None
        summary_dfs.append(
            df.agg(
                *alias_columns(
                    kind=F.lit(table.kind),
                    table_name=F.lit(name),
                    row_count=F.count("*"),
                ),
                F.lit(column_count).cast("int").alias("column_count"),
            )
        )
    return union_all(summary_dfs)
