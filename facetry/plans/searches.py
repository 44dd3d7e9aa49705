"""Batch jobs that evaluate or validate all logged user requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.browse import request_log, searches
from facetry.browse.batch.counts import count_requests
from facetry.browse.filters import bind_filter
from facetry.browse.view import View
from facetry.config.model import Configuration, FilterDef
from facetry.frames import union_named
from facetry.plans import portal
from facetry.release.datasets import open_datasets
from facetry.session import map_concurrently
from facetry.sources.tables import read_table

# Filters in effect when the requests were logged, independent of the current configuration.
GENE_FILTERS = (
    FilterDef("id", "select_in"),
    FilterDef("species_search", "select", query_columns={"column": "species"}),
    FilterDef(
        "accession_search",
        "select",
        match_type="prefix",
        query_columns={"column": "genome_accession"},
    ),
    FilterDef("biotype", "select_list"),
    FilterDef("taxonomy_ancestor", "list_contains"),
    FilterDef("transcript_count", "range"),
    FilterDef(
        "location",
        "location",
        query_columns={
            "region": "region",
            "start": "region_start",
            "end": "region_end",
            "strand": "strand",
        },
    ),
)
TEST_FILTERS = tuple(
    FilterDef(name, "select_list") for name in portal.TEST_FACET_COLUMNS
)
SURVEILLANCE_FILTERS = (
    FilterDef(
        "country_code", "select_list", query_columns={"column": "iso_country_code"}
    ),
    FilterDef("geographical_subregion", "select_list"),
    FilterDef("antibiotic_name", "select_list"),
    FilterDef("years", "range", query_columns={"column": "collection_year"}),
    FilterDef("measurement", "range"),
)

PAGED_VIEWS = ("element_map", "gene_review")


def _read_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genes")


def select_exact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, genes and genomes for each searched species."""
    return searches.count_equal(
        _read_genes(spark, data_dir),
        "species",
        searches.count_requests_per_term(
            portal.read_gene_searches(spark, data_dir, "species_search")
        ),
        row_count=F.count("*"),
        genome_count=F.count_distinct("genome_accession"),
    )


def select_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genes and genomes matching each searched accession prefix."""
    terms = searches.distinct_terms(
        portal.read_gene_searches(spark, data_dir, "accession_search")
    )
    counts = searches.count_prefixed(
        _read_genes(spark, data_dir), "genome_accession", terms
    )
    return counts.toDF("prefix", "row_count", "genome_count", "first_accession")


def prefix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return autocomplete suggestions for each searched accession prefix, ranked by gene count."""
    terms = searches.distinct_terms(
        portal.read_gene_searches(spark, data_dir, "accession_search")
    )
    suggestions = searches.suggest(
        _read_genes(spark, data_dir), "genome_accession", terms
    )
    return suggestions.toDF(
        "prefix", "suggestion_rank", "genome_accession", "row_count"
    )


def select_in_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the genes for each requested ID list and flag unknown IDs."""
    genes = _read_genes(spark, data_dir).select(
        "id", "species", "genome_accession", "biotype"
    )
    requested_ids = searches.explode_request_terms(
        portal.read_gene_searches(spark, data_dir, "id")
    ).distinct()
    return searches.lookup_by_terms(genes, "id", requested_ids)


def list_contains_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genes and species in each searched clade."""
    return searches.count_containing(
        _read_genes(spark, data_dir),
        "taxonomy_ancestor",
        searches.distinct_terms(
            portal.read_gene_searches(spark, data_dir, "taxonomy_ancestor")
        ),
        row_count=F.count("*"),
        species_count=F.count_distinct("species"),
    )


def range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and genes for each searched transcript count range."""
    conditions = portal.read_gene_searches(spark, data_dir, "transcript_count")
    return searches.count_ranges(
        _read_genes(spark, data_dir), "transcript_count", conditions
    )


def gene_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genes matching all conditions of each logged request."""
    genes = _read_genes(spark, data_dir)
    filters = [bind_filter(definition, genes.schema) for definition in GENE_FILTERS]
    counts = count_requests(genes, filters, portal.read_gene_searches(spark, data_dir))
    return counts.drop("filter_count")


def phenotype_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phenotype tests matching each logged facet selection."""
    tests, requests = portal.read_tables(
        spark, data_dir, "phenotypes", "filter_requests"
    ).values()
    filters = [bind_filter(definition, tests.schema) for definition in TEST_FILTERS]
    counts = count_requests(
        tests, filters, portal.get_view_conditions(requests, "phenotypes")
    )
    return counts.withColumnRenamed("filter_count", "facet_count")


def element_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count elements matching each logged request, using the view's current filter definitions."""
    view = View.from_config(Configuration.from_tables(spark, data_dir), "genotypes")
    conditions = portal.get_view_conditions(
        read_table(spark, data_dir, "filter_requests"), view.id
    )
    return view.count_requests(conditions).drop("filter_count")


def surveillance_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tests matching each surveillance request's pick list, year and measurement filters."""
    tests, requests = portal.read_tables(
        spark, data_dir, "phenotypes", "view_requests"
    ).values()
    filters = [
        bind_filter(definition, tests.schema) for definition in SURVEILLANCE_FILTERS
    ]
    counts = count_requests(
        tests, filters, portal.get_view_conditions(requests, "surveillance")
    )
    return counts.drop("filter_count")


def serve_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of IDs for each logged element map or gene review request."""
    config = Configuration.from_tables(spark, data_dir)
    requests = read_table(spark, data_dir, "view_requests")

    def get_first_pages(view_id: str) -> DataFrame:
        view = View.from_config(config, view_id)
        return view.first_pages(portal.get_view_conditions(requests, view_id), "id")

    return union_named(map_concurrently(spark, get_first_pages, PAGED_VIEWS), "view_id")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged requests that are invalid for the configured views."""
    requests = read_table(spark, data_dir, "filter_requests")
    return request_log.find_request_problems(
        requests, Configuration.from_tables(spark, data_dir)
    )


def check_sort_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested sort order is allowed by its view."""
    config = Configuration.from_tables(spark, data_dir)
    requests = read_table(spark, data_dir, "filter_requests")
    return request_log.classify_sort_requests(requests, config, open_datasets(config))
