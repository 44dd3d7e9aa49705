"""Validate third-party CSV deliveries and load the valid records as strings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.frames import alias_columns
from facetry.functions.csv_text import csv_field_count, csv_fields, split_csv_records
from facetry.operators.sizing import rebalance
from facetry.operators.skew import lookup_join
from facetry.sources.csv_records import read_records
from facetry.sources.scratch import materialize


@dataclass(frozen=True)
class Delivery:
    """The valid and rejected records from a folder of CSV files.

    ``records`` has ``file`` and one string column per header field. ``rejects`` has ``file``,
    ``problem`` and ``text``. The problem is ``header`` for every record of a file with an invalid
    header, including the header itself, or ``field_count`` for the wrong number of fields.
    """

    records: DataFrame
    rejects: DataFrame


def _is_header(text: Column, header: Sequence[str]) -> Column:
    return csv_fields(text).eqNullSafe(F.lit(list(header)))


def _drop_header(records: Column) -> Column:
    return F.slice(records, 2, F.size(records))


def read_delivery(spark: SparkSession, path: str, header: Sequence[str]) -> Delivery:
    """Read the files at ``path`` once, compressed or not, and split valid records from rejects."""
    records = read_records(spark, path)
    fields = F.col("fields")
    matches_header = _is_header(F.col("text"), header)
    bad_files = materialize(
        records.filter(F.col("is_header") & ~matches_header).select("file")
    )
    flagged = lookup_join(
        records, bad_files.withColumn("refused", F.lit(True)), ["file"], "left"
    )
    # Rebalance to spread large compressed files across partitions and to coalesce small files.
    parsed = rebalance(flagged.filter("refused OR NOT is_header")).withColumn(
        "fields", F.when(F.isnull("refused"), csv_fields(F.col("text")))
    )
    problem = F.when(fields.isNull(), "header").when(
        F.size(fields) != len(header), "field_count"
    )
    validated = materialize(
        parsed.select(
            "file",
            problem.alias("problem"),
            F.when(problem.isNull(), fields).alias("fields"),
            F.when(problem.isNotNull(), F.col("text")).alias("text"),
        )
    )
    is_valid = F.col("problem").isNull()
    columns = [fields[position].alias(name) for position, name in enumerate(header)]
    return Delivery(
        records=validated.filter(is_valid).select("file", *columns),
        rejects=validated.filter(~is_valid).select("file", "problem", "text"),
    )


def audit_contents(contents: DataFrame, header: Sequence[str]) -> DataFrame:
    """Validate files given as ``(file_id, content)`` and detect duplicates before loading.

    Returns ``(file_id, header_ok, good_records, bad_records, copy_of)``. Records are counted only
    if the header is valid. For duplicates, ``copy_of`` is the lowest file ID with the same
    content. Contents are compared by SHA-256 digest and are never shuffled.
    """
    records = F.col("records")
    header_ok = F.col("header_ok")
    parsed = contents.select(
        "file_id",
        F.unhex(F.sha2("content", 256)).alias("digest"),
        split_csv_records(F.col("content")).alias("records"),
    ).withColumn("header_ok", _is_header(F.get(records, 0), header))
    valid = F.filter(
        _drop_header(records), lambda text: csv_field_count(text) == len(header)
    )
    file_stats = materialize(
        parsed.withColumn(
            "good_records", F.when(header_ok, F.size(valid).cast("bigint"))
        )
        .withColumn("bad_records", F.size(records) - 1 - F.col("good_records"))
        .drop("records")
    )
    duplicate_groups = (
        file_stats.groupBy("digest")
        .agg(*alias_columns(original=F.min("file_id"), copies=F.count("*")))
        .filter(F.col("copies") > 1)
    )
    return lookup_join(file_stats, duplicate_groups, ["digest"], "left").select(
        "file_id",
        "header_ok",
        "good_records",
        "bad_records",
        F.nullif("original", "file_id").alias("copy_of"),
    )
