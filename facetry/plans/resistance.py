"""Jobs that join phenotype tests to detected elements and identify linked samples."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.operators.components import find_linked_groups
from facetry.operators.facets import aggregate_facet_values
from facetry.plans import portal
from facetry.release.datasets import add_columns
from facetry.release.store import ReleaseStore
from facetry.resistance import outcomes
from facetry.resistance.model import ResistanceModel, build_cases_with_evidence
from facetry.resistance.outcomes import CASE_KEY, DRUG, SAMPLE
from facetry.sources.scratch import materialize
from facetry.sources.tables import read_table, table_path, write_dataset

log = logging.getLogger(__name__)

# Test and element columns included in the combined dataset.
_TEST_COLUMNS = (
    "test_id",
    "biosample_id",
    "species",
    "antibiotic_name",
    "resistance_phenotype",
    "collection_year",
    "country",
)
_ELEMENT_COLUMNS = (
    "id",
    "assembly_id",
    "amr_element_symbol",
    "region",
    "region_start",
    "region_end",
    "strand",
)

# Samples with these ID suffixes are held out from training for model evaluation.
HOLDOUT_ID_SUFFIXES = ("3", "7")


def _read_tests_and_elements(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(portal.read_tables(spark, data_dir, "phenotypes", "genotypes").values())


def build_combined_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Join tests to elements on sample and drug, and publish the combined dataset."""
    tests, elements = _read_tests_and_elements(spark, data_dir)
    joined = outcomes.join_tests_to_elements(
        tests.select(
            *_TEST_COLUMNS,
            DRUG,
            "antibiotic_ontology_link",
            *portal.MEASUREMENT_COLUMNS
        ),
        elements.select(
            *_ELEMENT_COLUMNS, *CASE_KEY, "evidence_accession", "evidence_link"
        ),
    )
    computed_columns = dict([*portal.TEST_COMPUTED_COLUMNS, portal.EVIDENCE_LINK])
    combined = add_columns(joined, computed_columns.items()).select(
        *_TEST_COLUMNS, *_ELEMENT_COLUMNS, *computed_columns
    )

    store = ReleaseStore(spark, portal.resolve_output_dir(spark, out_dir))
    build = store.begin(portal.resolve_release_name(release))
    build.add_dataset("combined", combined)
    return store.publish(build).database.table("combined")


def combined_view_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combined dataset's rows and tests per facet value without materializing it."""
    tests, elements = _read_tests_and_elements(spark, data_dir)
    tests = tests.select("test_id", *CASE_KEY, *portal.TEST_FACET_COLUMNS)
    facet_counts = aggregate_facet_values(
        outcomes.count_matching_elements(tests, elements),
        portal.TEST_FACETS,
        keep=["test_id", "partners"],
        row_count=F.sum("partners"),
        test_count=F.count_distinct("test_id"),
    )
    return facet_counts.drop("label_key", "value_key")


def resistance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate resistance rates by species and drug, grouped by their pick list labels."""
    labels = {"species": F.trim("species"), "antibiotic": F.lower("antibiotic_name")}
    return outcomes.cross_tabulate(
        read_table(spark, data_dir, "phenotypes").withColumns(labels)
    )


def genotype_phenotype_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-drug concordance between detected elements and laboratory outcomes."""
    return outcomes.compute_concordance(
        outcomes.find_cases(*_read_tests_and_elements(spark, data_dir))
    )


def predict_resistance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict resistance for the holdout samples and write model and baseline error metrics."""
    cases = materialize(
        build_cases_with_evidence(*_read_tests_and_elements(spark, data_dir))
    )
    is_holdout = F.right(SAMPLE, F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    model = ResistanceModel(cases.filter(~is_holdout))
    holdout_cases = cases.filter(is_holdout)
    report_path = table_path(
        portal.resolve_output_dir(spark, out_dir), "held_out_errors"
    )
    metrics = write_dataset(model.errors(holdout_cases), report_path).first()
    log.info("%d held-out cases: mean squared error %s, baseline %s", *metrics)
    return model.predict(holdout_cases).select(*CASE_KEY, "resistant", "probability")


def linked_sample_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate samples linked by a shared assembly or read set."""
    tests = read_table(spark, data_dir, "phenotypes")
    return find_linked_groups(tests, SAMPLE, ["assembly_id", "sra_accession"])
