"""Portal table metadata and helpers shared across jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.operators.changes import ChangeFeed
from facetry.operators.facets import Facet
from facetry.operators.ranges import unpivot_measures
from facetry.session import map_concurrently
from facetry.sources import files
from facetry.sources.scratch import scratch_path
from facetry.sources.tables import read_table

# Maps each source table to its expected primary key.
SOURCE_KEYS = {"phenotypes": "test_id", "genotypes": "id", "genes": "id"}

TEST_FACETS = (
    Facet("antibiotic_name", label="lower(antibiotic_name)"),
    Facet("species", label="trim(species)"),
    Facet("genus"),
    Facet("resistance_phenotype"),
    Facet("isolation_source_category"),
    Facet("laboratory_typing_method"),
    Facet("collection_year"),
    Facet("geographical_subregion"),
    Facet("country"),
)
TEST_FACET_COLUMNS = tuple(facet.name for facet in TEST_FACETS)

# Facets shared by phenotypes and genotypes, and the high-cardinality genotype facets.
SHARED_FACET_COLUMNS = ("antibiotic_name", "species", "genus")
HIGH_CARDINALITY_FACET_COLUMNS = (
    "amr_element_symbol",
    "organism",
    "biosample_id",
    "assembly_id",
)

_DRUG_LINK = (
    "gen_antibiotic_ontology",
    "concat_ws('|', antibiotic_ontology, antibiotic_ontology_link)",
)
EVIDENCE_LINK = (
    "gen_evidence_accession",
    "concat_ws('|', evidence_accession, evidence_link)",
)

TEST_COMPUTED_COLUMNS = (
    (
        "gen_measurement",
        "trim(concat_ws('', measurement_sign, ' ', measurement, ' ', measurement_units))",
    ),
    _DRUG_LINK,
)

# Assembly files are nested under three directories named after substrings of the assembly ID.
# All IDs except ERZ have a separator as the fourth character, which the substring offsets skip.
ELEMENT_COMPUTED_COLUMNS = (
    _DRUG_LINK,
    EVIDENCE_LINK,
    (
        "gen_annotation_link",
        """
        'Annotation|https://files.example.org/genomes/' || concat_ws(
            '/',
            left(assembly_id, 3),
            substring(assembly_id, if(startswith(assembly_id, 'ERZ'), 4, 5), 3),
            substring(assembly_id, if(startswith(assembly_id, 'ERZ'), 7, 8), 3),
            assembly_id
        )
        """,
    ),
)

MEASUREMENT_COLUMNS = ("measurement_sign", "measurement", "measurement_units")

# The change feed for phenotype tests and the columns it can update.
TEST_CHANGE_FEED = ChangeFeed(key="test_id")
MUTABLE_COLUMNS = (
    "biosample_id",
    "antibiotic_name",
    "resistance_phenotype",
    *MEASUREMENT_COLUMNS,
)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path."""
    return out_dir or scratch_path(spark, "output")


def resolve_release_name(release: str | None) -> str:
    """Return ``release`` if set, otherwise generate a unique release name."""
    return release or f"release_{files.unique_suffix()}"


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables, defaulting to the three source tables."""
    return map_concurrently(
        spark, partial(read_table, spark, data_dir), names or SOURCE_KEYS
    )


def read_mutable_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the phenotype test IDs and the columns the change feed can update."""
    return read_table(spark, data_dir, "phenotypes").select("test_id", *MUTABLE_COLUMNS)


def get_view_conditions(
    requests: DataFrame, view_id: str, filter_id: str | None = None
) -> DataFrame:
    """Return the logged request conditions for a view, optionally restricted to one filter."""
    view_conditions = requests.filter(F.col("view_id") == view_id)
    return (
        view_conditions
        if filter_id is None
        else view_conditions.filter(F.col("filter_id") == filter_id)
    )


def read_gene_searches(
    spark: SparkSession, data_dir: str, filter_id: str | None = None
) -> DataFrame:
    """Read the logged request conditions for the gene view."""
    return get_view_conditions(
        read_table(spark, data_dir, "filter_requests"), "genes", filter_id
    )


def as_features(df: DataFrame) -> DataFrame:
    """Rename gene or element coordinate columns to the names the interval operators expect."""
    return df.withColumnsRenamed({"region_start": "start", "region_end": "end"})


def read_slider_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(measure, value)`` rows for the three integer measures that have a range slider."""
    tables = read_tables(spark, data_dir, "genes", "phenotypes")
    gene_measures = {
        "transcript_count": F.col("transcript_count"),
        "length": F.col("region_end") - F.col("region_start") + 1,
    }
    phenotype_measures = {"collection_year": F.col("collection_year")}
    return unpivot_measures(tables["genes"], gene_measures).union(
        unpivot_measures(tables["phenotypes"], phenotype_measures)
    )
