"""Join susceptibility tests to detected elements and aggregate laboratory outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.frames import alias_columns
from facetry.operators.skew import lookup_join, skew_join

SAMPLE = "biosample_id"
DRUG = "antibiotic_ontology"
OUTCOME = "resistance_phenotype"
CASE_KEY = [SAMPLE, DRUG]


def join_tests_to_elements(tests: DataFrame, elements: DataFrame) -> DataFrame:
    """Inner join tests to elements on sample and drug. Non-key column names must not overlap."""
    return skew_join(
        tests.dropna(subset=CASE_KEY), elements.dropna(subset=CASE_KEY), CASE_KEY
    )


def count_matching_elements(tests: DataFrame, elements: DataFrame) -> DataFrame:
    """Return each test that has matching elements once, with the match count in ``partners``."""
    element_counts = elements.groupBy(CASE_KEY).agg(F.count("*").alias("partners"))
    return lookup_join(tests.dropna(subset=CASE_KEY), element_counts, CASE_KEY)


def find_cases(tests: DataFrame, elements: DataFrame) -> DataFrame:
    """Return ``resistant`` and ``detected`` flags per sequenced sample and drug.

    Only cases whose tests report resistant or susceptible, but not both, are included. A case is
    detected if any of the sample's elements is annotated with the drug.
    """
    is_resistant = F.col(OUTCOME) == "resistant"
    outcomes = (
        tests.filter(F.col(OUTCOME).isin("resistant", "susceptible"))
        .dropna(subset=CASE_KEY)
        .groupBy(CASE_KEY)
        .agg(
            *alias_columns(
                resistant=F.bool_and(is_resistant), ever=F.bool_or(is_resistant)
            )
        )
        .filter(F.col("resistant") == F.col("ever"))
        .drop("ever")
    )
    detections = (
        elements.select(CASE_KEY).distinct().withColumn("detected", F.lit(True))
    )
    cases = outcomes.join(detections, CASE_KEY, "left").fillna(False, "detected")
    # No skew handling is needed: after aggregation, each sample has at most one row per drug.
    return cases.join(detections.select(SAMPLE).distinct(), SAMPLE, "left_semi")


def compute_concordance(cases: DataFrame) -> DataFrame:
    """Compute the confusion matrix, sensitivity and specificity of detection for each drug."""
    resistant = F.col("resistant")
    detected = F.col("detected")
    true_pos = F.count_if(resistant & detected)
    true_neg = F.count_if(~resistant & ~detected)
    return cases.groupBy(DRUG).agg(
        *alias_columns(
            resistant_detected=true_pos,
            resistant_undetected=F.count_if(resistant & ~detected),
            susceptible_detected=F.count_if(~resistant & detected),
            susceptible_undetected=true_neg,
            sensitivity=F.try_divide(true_pos, F.count_if(resistant)),
            specificity=F.try_divide(true_neg, F.count_if(~resistant)),
        )
    )


def cross_tabulate(tests: DataFrame) -> DataFrame:
    """Count tests, samples and outcomes by ``species`` and ``antibiotic``, with all subtotals."""
    resistant_count = F.count_if(F.col(OUTCOME) == "resistant")
    susceptible_count = F.count_if(F.col(OUTCOME) == "susceptible")
    # Indexed by the grouping id, whose bits mark the columns that are rolled up.
    level = F.lit(["pair", "species", "antibiotic", "total"])[
        F.grouping_id().cast("int")
    ]
    summary = (
        tests.dropna(subset=["species", "antibiotic"])
        .cube("species", "antibiotic")
        .agg(
            *alias_columns(
                level=level,
                tests=F.count("*"),
                samples=F.count_distinct(SAMPLE),
                resistant=resistant_count,
                susceptible=susceptible_count,
                resistant_share=F.try_divide(
                    resistant_count, resistant_count + susceptible_count
                ),
            )
        )
    )
    return summary.select(
        "level", *[name for name in summary.columns if name != "level"]
    )
