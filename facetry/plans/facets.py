"""Jobs that compute exact or approximate facet counts and range slider statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.frames import alias_columns, union_named
from facetry.functions.arrays import split_and_trim
from facetry.operators import facets, ranges, sketches
from facetry.plans import portal
from facetry.sources.tables import read_table

# Resistant isolates of two genera over five years.
EXAMPLE_SELECTION = {
    "genus": ["Velmobacter", "Tessuvococcus"],
    "resistance_phenotype": ["resistant"],
    "collection_year": [str(year) for year in range(2018, 2023)],
}

# Facet columns whose values are entered manually upstream.
FREE_TEXT_COLUMNS = (
    "antibiotic_name",
    "species",
    "genus",
    "resistance_phenotype",
    "country",
)

SLIDER_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def phenotype_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phenotype facet values with their display rank, row count and sample count."""
    facet_counts = facets.aggregate_facet_values(
        read_table(spark, data_dir, "phenotypes"),
        portal.TEST_FACETS,
        keep=["biosample_id"],
        row_count=F.count("*"),
        sample_count=F.count_distinct("biosample_id"),
    )
    return facets.rank_values(facet_counts).select(
        "facet", "value", "label", "value_rank", "row_count", "sample_count"
    )


def facet_drilldown_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drill-down counts for each facet value given ``EXAMPLE_SELECTION``."""
    tests = read_table(spark, data_dir, "phenotypes")
    return facets.drilldown_counts(tests, portal.TEST_FACET_COLUMNS, EXAMPLE_SELECTION)


def facet_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pick list values that differ only in case or surrounding whitespace."""
    return facets.find_label_collisions(
        read_table(spark, data_dir, "phenotypes"), FREE_TEXT_COLUMNS
    )


def list_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct genes per clade and per publication."""
    array_columns = {
        "taxonomy_ancestor": F.col("taxonomy_ancestor"),
        "publications": split_and_trim(F.col("publications"), ";"),
    }
    return facets.count_array_elements(
        read_table(spark, data_dir, "genes"),
        array_columns,
        keep=["id"],
        row_count=F.count("*"),
        gene_count=F.count_distinct("id"),
    )


def shared_facet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each shared facet value appears in phenotypes, genotypes or both."""
    tables = portal.read_tables(spark, data_dir, "phenotypes", "genotypes")
    phenotype_count = F.col("rows.phenotypes")
    genotype_count = F.col("rows.genotypes")
    found_in = (
        F.when(phenotype_count == 0, "genotypes")
        .when(genotype_count == 0, "phenotypes")
        .otherwise("both")
    )
    return facets.compare_facets(
        tables, portal.SHARED_FACET_COLUMNS, "biosample_id"
    ).select(
        "facet",
        "value",
        *alias_columns(
            phenotype_rows=phenotype_count,
            genotype_rows=genotype_count,
            found_in=found_in,
        ),
        F.col("shared").alias("shared_samples"),
    )


def top_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top values of each high-cardinality genotype facet, plus a remainder bucket."""
    return facets.get_top_values(
        read_table(spark, data_dir, "genotypes"), portal.HIGH_CARDINALITY_FACET_COLUMNS
    )


def range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram displayed behind each range slider."""
    return ranges.compute_histogram(portal.read_slider_values(spark, data_dir))


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles to use as slider stops, so outliers do not distort the scale."""
    return sketches.estimate_quantiles(
        portal.read_slider_values(spark, data_dir), SLIDER_PERCENTS
    )


def approx_facet_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every string column to identify pick list candidates."""
    estimates = {
        name: sketches.estimate_distinct(
            df, [c for c, dtype in df.dtypes if dtype == "string"]
        )
        for name, df in portal.read_tables(spark, data_dir).items()
    }
    return union_named(estimates, "table_name").withColumn(
        "status", facets.pick_list_status(F.col("estimate"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with an estimated frequency of at least 1% in high-cardinality genotype facets."""
    elements = read_table(spark, data_dir, "genotypes")
    return sketches.estimate_frequent_values(
        elements, portal.HIGH_CARDINALITY_FACET_COLUMNS
    )


def approx_facet_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct samples per shared facet value in phenotypes, genotypes and both."""
    tables = portal.read_tables(spark, data_dir, "phenotypes", "genotypes")
    estimates = sketches.estimate_entities(
        tables, portal.SHARED_FACET_COLUMNS, "biosample_id"
    )
    return estimates.withColumnRenamed("estimate", "sample_estimate")
