"""Jobs that transform source tables into datasets and publish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.config.model import Configuration, DatasetDef
from facetry.frames import union_named
from facetry.operators.quality import count_non_nulls
from facetry.plans import portal
from facetry.release.build import publish_release, summarize_release
from facetry.release.datasets import (
    describe_columns,
    find_unmatched_entries,
    open_dataset,
    open_datasets,
)
from facetry.release.documents import build_dataset_documents, write_documents
from facetry.release.store import ReleaseStore
from facetry.release.tables import Database, check_dataset_names, find_datasets
from facetry.session import map_concurrently
from facetry.sources.tables import table_path, write_dataset

# Maps each value list to the (table, column) it filters.
LIST_TARGETS = {
    "sample_panel": ("genotypes", "biosample_id"),
    "gene_watchlist": ("genes", "id"),
}

# The element export has two columns named symbol, each with hundreds of distinct values.
SYMBOL_COLUMNS = {"symbol": "Gene symbol", "symbol_1": "Element symbol"}
SYMBOL_WARNING_LIMIT = 500


def build_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Publish the full configured release and return the size of each published table."""
    store = ReleaseStore(spark, portal.resolve_output_dir(spark, out_dir))
    config = Configuration.from_tables(spark, data_dir)
    return summarize_release(
        publish_release(store, portal.resolve_release_name(release), config, force)
    )


def release_element_export(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Publish an element CSV export with symbol pick lists and return the published table."""
    view = {
        "id": "elements",
        "url_name": "elements",
        "name": "Elements",
        "source": "element",
    }
    view |= {"filters": [{"filter_id": name} for name in SYMBOL_COLUMNS], "columns": []}
    filters = [
        {"id": name, "label": label, "type": "select_list"}
        for name, label in SYMBOL_COLUMNS.items()
    ]
    computed_column = {
        "name": "gen_symbol",
        "command": f"concat_ws('|', {', '.join(SYMBOL_COLUMNS)})",
    }
    config = Configuration.from_documents(
        spark,
        {"filters": filters, "views": [view | {"include_remaining_columns": True}]},
        [{"name": "element", "path": csv_path, "create_columns": [computed_column]}],
    )
    store = ReleaseStore(spark, portal.resolve_output_dir(spark, out_dir))
    release_name = portal.resolve_release_name(release)
    published = publish_release(
        store, release_name, config, warning_limit=SYMBOL_WARNING_LIMIT
    )
    return published.database.table("element")


def _transform_dataset(
    spark: SparkSession, definition: DatasetDef, out_dir: str | None
) -> DataFrame:
    path = table_path(portal.resolve_output_dir(spark, out_dir), definition.name)
    return write_dataset(open_dataset(spark, definition), path)


def transform_phenotypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the phenotype dataset with a formatted measurement and an antibiotic ontology link."""
    source_path = table_path(data_dir, "phenotypes")
    return _transform_dataset(
        spark,
        DatasetDef("phenotype", source_path, portal.TEST_COMPUTED_COLUMNS),
        out_dir,
    )


def transform_genotypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the genotype dataset with antibiotic ontology, evidence and assembly file links."""
    source_path = table_path(data_dir, "genotypes")
    return _transform_dataset(
        spark,
        DatasetDef("genotype", source_path, portal.ELEMENT_COMPUTED_COLUMNS),
        out_dir,
    )


def transform_configured_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, name: str = "gene"
) -> DataFrame:
    """Write the named dataset using its configured source and computed columns."""
    return _transform_dataset(
        spark, Configuration.from_tables(spark, data_dir).datasets[name], out_dir
    )


def keep_sample_panel(
    spark: SparkSession, data_dir: str, list_path: str, out_dir: str | None = None
) -> DataFrame:
    """Write the genotype dataset filtered to the sample IDs in a text file (one per line)."""
    table, column = LIST_TARGETS["sample_panel"]
    source_path = table_path(data_dir, table)
    definition = DatasetDef(
        "genotype", source_path, filter=list_path, filter_column=column
    )
    return _transform_dataset(spark, definition, out_dir)


def value_list_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find value list entries that match no rows and suggest spelling corrections."""
    tables = portal.read_tables(spark, data_dir, "value_lists", "genotypes", "genes")
    unmatched_by_list = {
        name: find_unmatched_entries(
            tables[table],
            column,
            tables["value_lists"].filter(F.col("list_name") == name),
        )
        for name, (table, column) in LIST_TARGETS.items()
    }
    return union_named(unmatched_by_list, "list_name")


def describe_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each dataset's metadata document and return its columns with their default labels."""
    config = Configuration.from_tables(spark, data_dir)
    datasets = open_datasets(config)
    target_dir = portal.resolve_output_dir(spark, out_dir)
    write_documents(build_dataset_documents(config, datasets), target_dir, "dataset")
    return describe_columns(config, datasets)


def publish_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Write all datasets to a directory, publish its contents and count non-nulls per column."""
    datasets = open_datasets(Configuration.from_tables(spark, data_dir))
    check_dataset_names(datasets)
    target_dir = portal.resolve_output_dir(spark, out_dir)
    map_concurrently(
        spark,
        lambda name: write_dataset(datasets[name], table_path(target_dir, name)),
        datasets,
    )
    dataset_paths = find_datasets(spark, target_dir)
    database = Database(spark, portal.resolve_release_name(release), target_dir)
    database.publish(dataset_paths)
    return union_named(
        {name: count_non_nulls(database.table(name)) for name in dataset_paths},
        "table_name",
    )
