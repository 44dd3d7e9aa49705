"""Predict a sample's resistance to a drug from the elements detected in its assemblies.

An element is annotated with one drug but tends to confer resistance to the whole drug class. The
model is therefore a table of resistance rates keyed by drug and two evidence flags: an element
detected for the drug itself, and one for its class. It is fitted from counts in one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.frames import alias_columns
from facetry.operators.skew import lookup_join
from facetry.resistance.outcomes import CASE_KEY, DRUG, SAMPLE, find_cases
from facetry.sources.scratch import materialize

DRUG_CLASS = "drug_class"
EVIDENCE_COLUMNS = ["detected", "class_detected"]

# Weight of the prior, in cases, when smoothing a drug's rate towards the rate across all drugs.
PRIOR_CASES = 50

# Fallback probability when there are no matching training cases.
EVEN_ODDS = 0.5


def build_cases_with_evidence(tests: DataFrame, elements: DataFrame) -> DataFrame:
    """Return the result of ``find_cases`` with a ``class_detected`` column added.

    Each drug is assigned the class that its elements are annotated with in the most samples.
    """
    detections = materialize(elements.select(*CASE_KEY, DRUG_CLASS).distinct())
    class_counts = (
        detections.dropna(subset=[DRUG, DRUG_CLASS]).groupBy(DRUG, DRUG_CLASS).count()
    )
    drug_classes = class_counts.groupBy(DRUG).agg(
        F.max_by(DRUG_CLASS, F.struct("count", DRUG_CLASS)).alias(DRUG_CLASS)
    )
    flags = (
        detections.select(SAMPLE, DRUG_CLASS)
        .distinct()
        .withColumn("class_detected", F.lit(True))
    )
    return (
        lookup_join(
            find_cases(tests, detections), materialize(drug_classes), [DRUG], "left"
        )
        .join(flags, [SAMPLE, DRUG_CLASS], "left")
        .fillna(False, "class_detected")
        .drop(DRUG_CLASS)
    )


class ResistanceModel:
    """Resistance rates fitted on training cases from ``build_cases_with_evidence``."""

    def __init__(self, training_cases: DataFrame):
        self._counts = materialize(
            training_cases.groupBy(DRUG, *EVIDENCE_COLUMNS).agg(
                *alias_columns(
                    cases=F.count("*"), resistant_cases=F.count_if("resistant")
                )
            )
        )

    def _with_counts(
        self, cases: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        totals = F.struct(
            *alias_columns(cases=F.sum("cases"), resistant=F.sum("resistant_cases"))
        )
        return lookup_join(
            cases, self._counts.groupBy(*keys).agg(totals.alias(name)), keys, "left"
        )

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of resistance. The input labels are not used."""
        joined = self._with_counts(cases, EVIDENCE_COLUMNS, "all")
        joined = self._with_counts(joined, [DRUG, *EVIDENCE_COLUMNS], "own")
        prior = F.coalesce(
            F.col("all.resistant") / F.col("all.cases"), F.lit(EVEN_ODDS)
        )
        smoothed = (F.col("own.resistant") + PRIOR_CASES * prior) / (
            F.col("own.cases") + PRIOR_CASES
        )
        return joined.select(
            *cases.columns, F.coalesce(smoothed, prior).alias("probability")
        )

    def errors(self, cases: DataFrame) -> DataFrame:
        """Return the number of ``cases`` and the mean squared errors of ``model`` and ``baseline``.

        The baseline uses only the drug and whether an element for that specific drug was detected.
        """
        scored = self._with_counts(self.predict(cases), [DRUG, "detected"], "plain")
        baseline = F.coalesce(
            F.col("plain.resistant") / F.col("plain.cases"), F.lit(EVEN_ODDS)
        )
        label = F.col("resistant").cast("int")
        return scored.agg(
            F.count("*").alias("cases"),
            F.avg((F.col("probability") - label) ** 2).alias("model"),
            F.avg((baseline - label) ** 2).alias("baseline"),
        )
