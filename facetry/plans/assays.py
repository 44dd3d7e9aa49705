"""Jobs that ingest assay results delivered by laboratories as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.config.model import Configuration
from facetry.operators.sizing import repartition_small_input
from facetry.plans import portal
from facetry.release.build import publish_release
from facetry.release.datasets import add_columns
from facetry.release.store import ReleaseStore
from facetry.sources import files
from facetry.sources.deliveries import audit_contents, read_delivery
from facetry.sources.tables import read_table, table_path, write_dataset

HEADER = ("id", "class", "start", "stop", "measurement", "unit", "note")
COMPUTED_COLUMNS = (("gen_measurement", "trim(concat_ws('', measurement, ' ', unit))"),)

VIEW_ID = "assays"
VIEW_CONFIG = {
    "filters": [
        {
            "id": "id",
            "label": "Assay",
            "type": "select_list",
            "filter_labels": "lower(id)",
        },
        {
            "id": "class",
            "label": "Class",
            "type": "select_list",
            "filter_labels": "class",
        },
    ],
    "views": [
        {
            "id": VIEW_ID,
            "url_name": VIEW_ID,
            "name": "Assay results",
            "source": "assay",
            "include_remaining_columns": True,
            "filters": [{"filter_id": "id"}, {"filter_id": "class"}],
            "columns": [{"name": "id"}, {"name": "class"}, {"name": "gen_measurement"}],
        }
    ],
}


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header and records, and flag duplicate deliveries."""
    return audit_contents(
        repartition_small_input(read_table(spark, data_dir, "csv_files")), HEADER
    )


def _load_valid_records(
    spark: SparkSession, csv_dir: str, output_root: str, name: str
) -> DataFrame:
    delivery = read_delivery(spark, csv_dir, HEADER)
    write_dataset(
        delivery.rejects, table_path(files.join(output_root, "rejected"), name)
    )
    return delivery.records


def load_assays(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid CSV records with their source ``file``, and write rejected records separately."""
    output_root = portal.resolve_output_dir(spark, out_dir)
    valid_df = _load_valid_records(spark, csv_dir, output_root, "assay")
    return write_dataset(
        add_columns(valid_df, COMPUTED_COLUMNS), table_path(output_root, "assay")
    )


def release_assays(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Publish valid CSV records as a single-view release and return its pick list values."""
    output_root = portal.resolve_output_dir(spark, out_dir)
    release_name = portal.resolve_release_name(release)
    sources = {
        "assay": _load_valid_records(spark, csv_dir, output_root, release_name).drop(
            "file"
        )
    }
    column_specs = [
        {"name": column, "command": expression}
        for column, expression in COMPUTED_COLUMNS
    ]
    datasets = [{"name": "assay", "path": csv_dir, "create_columns": column_specs}]
    config = Configuration.from_documents(spark, VIEW_CONFIG, datasets)
    database = publish_release(
        ReleaseStore(spark, output_root), release_name, config, sources=sources
    ).database
    filter_ids = database.table("view_filter").select(
        "view_filter_id", F.substr("id", F.lit(len(VIEW_ID) + 2)).alias("filter_id")
    )
    return (
        database.table("view_filter_value")
        .join(F.broadcast(filter_ids), "view_filter_id")
        .select("filter_id", "value", "label", F.col("rank").alias("value_rank"))
    )
