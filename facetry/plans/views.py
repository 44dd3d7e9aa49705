"""Jobs that serve a view: filtered queries, pagination, CSV exports and link rendering."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.browse.export import export_csv, read_export
from facetry.browse.filters import Condition, bind_filter
from facetry.browse.links import count_link_cells
from facetry.browse.view import SortKey, View
from facetry.config.model import Configuration, FilterDef
from facetry.functions.links import array_links, fill_url, labelled_link
from facetry.functions.locations import feature_bin
from facetry.functions.text import column
from facetry.operators.ordering import sort_balanced
from facetry.plans import portal
from facetry.sources import files
from facetry.sources.tables import read_table, table_path, write_dataset

# Example request covering every gene filter type except the ID list.
EXAMPLE_GENE_REQUEST = (
    Condition("species_search", ["Harvodon regnalis"]),
    Condition("accession_search", ["GNM_0000"]),
    Condition("taxonomy_ancestor", ["Faunalia"]),
    Condition("biotype", ["protein_coding", "lncRNA"]),
    Condition("transcript_count", low=1, high=20),
    Condition("location", ["chr1:100000000-900000000:+"]),
)

_LINK_KEY = ("view_id", "column_name", "cell")


def _load_view(spark: SparkSession, data_dir: str, view_id: str) -> View:
    return View.from_config(Configuration.from_tables(spark, data_dir), view_id)


def gene_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``EXAMPLE_GENE_REQUEST`` against the gene view and return its visible columns."""
    return _load_view(spark, data_dir, "genes").query(EXAMPLE_GENE_REQUEST)


def binned_location_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    location: str = "chr1:400000000-700000000",
) -> DataFrame:
    """Write the genes sorted by recomputed bin, then query a location using those bins.

    The bin predicate is pushed down to Parquet, skipping files and row groups that cannot match.
    """
    view = _load_view(spark, data_dir, "genes")
    query_columns = view.definitions["location"].query_columns
    region, start, end = (
        column(query_columns[role]) for role in ("region", "start", "end")
    )
    binned_df = view.rows.withColumn(query_columns["bin"], feature_bin(start, end))
    genes_df = write_dataset(
        sort_balanced(binned_df, [region, column(query_columns["bin"]), start]),
        table_path(portal.resolve_output_dir(spark, out_dir), "gene"),
    )
    return replace(view, rows=genes_df, trust_bins=True).query(
        [Condition("location", [location])]
    )


def render_view_rows(
    spark: SparkSession, data_dir: str, view_id: str = "genes"
) -> DataFrame:
    """Return all rows of a view as displayed in the browser, with link URLs resolved."""
    view = _load_view(spark, data_dir, view_id)
    return view.with_links(view.query())


def text_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tests whose measurement, stored as a string, is numerically between 0.5 and 16."""
    tests_df = read_table(spark, data_dir, "phenotypes")
    range_filter = bind_filter(FilterDef("measurement", "range"), tests_df.schema)
    filtered_df = tests_df.filter(
        range_filter.predicate(Condition("measurement", low=0.5, high=16))
    )
    output_columns = ["test_id", "antibiotic_name", "measurement", "measurement_units"]
    return filtered_df.select(*output_columns, range_filter.cell().alias("amount"))


def sorted_view_page(
    spark: SparkSession, data_dir: str, page_number: int = 3
) -> DataFrame:
    """Return one page of tests with a resistant phenotype, latest collection year first."""
    return _load_view(spark, data_dir, "phenotypes").page(
        [Condition("resistance_phenotype", ["resistant"])],
        sort=[SortKey("collection_year", descending=True)],
        number=page_number,
        columns=[
            "collection_year",
            "test_id",
            "biosample_id",
            "species",
            "antibiotic_name",
            "country",
        ],
    )


def export_view_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the surveillance view for 2010 to 2024 as CSV and read the files back in order."""
    view = _load_view(spark, data_dir, "surveillance")
    path = files.join(portal.resolve_output_dir(spark, out_dir), f"{view.id}.csv")
    export_csv(view, [Condition("years", low=2010, high=2024)], path)
    return read_export(view, path)


def _load_link_cells(spark: SparkSession, data_dir: str, link_type: str) -> DataFrame:
    return count_link_cells(Configuration.from_tables(spark, data_dir), link_type)


def render_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL for each distinct value of a link column."""
    href = fill_url(F.col("url"), F.col("cell")).alias("href")
    return _load_link_cells(spark, data_dir, "link").select(
        *_LINK_KEY, href, "row_count"
    )


def render_array_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct value of an array-link column and build a URL per element."""
    links = F.inline(array_links(F.col("url"), F.col("cell"), F.col("delimiter")))
    return _load_link_cells(spark, data_dir, "array-link").select(
        *_LINK_KEY, links, "row_count"
    )


def render_labelled_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct value of a labelled-link column and flag whether it is a valid link."""
    cells_df = _load_link_cells(spark, data_dir, "labelled-link")
    links_df = cells_df.withColumn("link", labelled_link(F.col("cell")))
    return links_df.select(*_LINK_KEY, "link.*", "row_count")
