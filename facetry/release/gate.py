"""A data quality gate that quarantines invalid rows so that only valid rows are released."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.errors import ConstraintError
from facetry.functions.arrays import true_condition_names
from facetry.functions.text import column
from facetry.session import run_concurrently
from facetry.sources import files
from facetry.sources.tables import DATASET_CODEC

PASSED_MARKER = "_PASSED"


@dataclass(frozen=True)
class QualityGateResult:
    """Quality gate outputs. Quarantined rows have all source columns plus ``reasons``."""

    accepted: DataFrame
    quarantined: DataFrame
    accepted_path: str


def run_quality_gate(
    source_df: DataFrame,
    annotated_df: DataFrame,
    rules: Mapping[str, Column],
    out_dir: str,
) -> QualityGateResult:
    """Split ``source_df`` into accepted and quarantined partitions under ``out_dir`` in one pass.

    ``annotated_df`` is ``source_df`` plus any columns the rules need. A row violates a rule when
    its condition is true. The success marker is written only if the combined row count of the
    written outputs matches the source.
    """
    spark = source_df.sparkSession
    reasons = true_condition_names(**dict(sorted(rules.items())))
    checked_df = annotated_df.select(
        *map(column, source_df.columns), reasons.alias("reasons")
    )
    status = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
    checked_df.withColumn("gate_verdict", status).write.parquet(
        out_dir, partitionBy="gate_verdict", compression=DATASET_CODEC
    )

    def get_partition_path(name: str) -> str:
        return files.join(out_dir, f"gate_verdict={name}")

    def read_partition(name: str, schema_df: DataFrame) -> DataFrame:
        files.make_folder(spark, get_partition_path(name))
        return spark.read.schema(schema_df.schema).parquet(get_partition_path(name))

    accepted_df = read_partition("accepted", source_df)
    quarantined_df = read_partition("quarantined", checked_df)
    total, accepted_count, quarantined_count = run_concurrently(
        spark, source_df.count, accepted_df.count, quarantined_df.count
    )
    if accepted_count + quarantined_count != total:
        raise ConstraintError(
            f"{accepted_count} accepted and {quarantined_count} quarantined rows do not make {total}"
        )
    files.write_text(
        spark,
        files.join(out_dir, PASSED_MARKER),
        f"accepted {accepted_count} of {total} rows\n",
    )
    return QualityGateResult(
        accepted_df, quarantined_df, get_partition_path("accepted")
    )
