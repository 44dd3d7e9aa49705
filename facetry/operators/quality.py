"""Data quality checks for unique, foreign key and not-null constraints, which Spark does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from facetry.errors import ConstraintError
from facetry.frames import explode_variants, literal_frame, alias_columns, union_all
from facetry.functions.text import column, digest
from facetry.operators.facets import pick_list_status
from facetry.operators.sizing import prefilter
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

# Maximum number of findings listed in an error message.
MAX_REPORTED_FINDINGS = 20


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key_value, row_count, variant_count)`` for each key with more than one row.

    A ``variant_count`` of 1 means exact duplicates; higher values mean conflicting rows. Rows are
    compared by hash to keep the shuffle small regardless of the table's width.
    """
    duplicate_keys = materialize(find_duplicate_values(df, key).toDF(key))
    return (
        prefilter(df, duplicate_keys, [key])
        .groupBy(
            *alias_columns(key=column(key), content=digest(*map(column, df.columns)))
        )
        .count()
        .groupBy("key")
        .agg(*alias_columns(row_count=F.sum("count"), variant_count=F.count("*")))
        .filter(F.col("row_count") > 1)
        .select(
            F.col("key").cast("string").alias("key_value"), "row_count", "variant_count"
        )
    )


def find_orphans(foreign_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return ``(missing_value, row_count)`` for non-null foreign keys missing from ``parent_keys``.

    Both DataFrames have a single column and are reduced to one row per value before the join.
    """
    key_counts = foreign_keys.toDF("value").dropna().groupBy("value").count()
    return key_counts.join(
        parent_keys.toDF("value").distinct(), "value", "left_anti"
    ).select(
        *alias_columns(
            missing_value=F.col("value").cast("string"), row_count=F.col("count")
        )
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return ``(column_name, position, row_count, filled_count)`` for every column in one scan."""
    counts = F.array(*[F.count(column(name)) for name in df.columns])
    totals = df.agg(*alias_columns(row_count=F.count("*"), counts=counts))
    return totals.select(
        "row_count", F.posexplode("counts").alias("index", "filled_count")
    ).select(
        F.lit(df.columns)[F.col("index")].alias("column_name"),
        (F.col("index") + 1).alias("position"),
        "row_count",
        "filled_count",
    )


def _comparable_text(schema_field: StructField) -> Column:
    """Serialize a column to strings that are equal if and only if the original values are."""
    value = column(schema_field.name)
    if isinstance(schema_field.dataType, ArrayType | MapType | StructType):
        return F.to_json(value)
    return (
        F.base64(value)
        if isinstance(schema_field.dataType, BinaryType)
        else value.cast("string")
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and blank counts for every column in one scan.

    ``blank_count`` and ``max_length`` are set for string columns only. ``fits_pick_list`` is true
    if the column has values and its cardinality is low enough for a pick list.
    """
    cells = explode_variants(
        [
            {"index": F.lit(index), "value": _comparable_text(schema_field)}
            for index, schema_field in enumerate(df.schema)
        ]
    )
    value, count = F.col("value"), F.col("count")
    column_stats = (
        df.select(cells)
        .groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(F.trim(value) == "", count)).alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    column_metadata = literal_frame(
        df.sparkSession,
        [
            (index, name, dtype == "string")
            for index, (name, dtype) in enumerate(df.dtypes)
        ],
        "index int, column_name string, is_text boolean",
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        column_metadata.join(column_stats, "index", "left")
        .fillna(0, [*count_columns, "blank_count"])
        .select(
            "column_name",
            *count_columns,
            F.when(F.col("is_text"), F.col("blank_count")).alias("blank_count"),
            F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
            (pick_list_status(F.col("distinct_count")) == "ok").alias("fits_pick_list"),
        )
    )


def add_membership_flag(
    df: DataFrame, key: str, values: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true where ``key`` appears in ``values``.

    ``values`` must have a single column of distinct values.
    """
    lookup_df = materialize(values.toDF(key)).withColumn(flag_column, F.lit(True))
    return lookup_join(df, lookup_df, [key], "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def find_duplicate_values(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row."""
    counts = df.groupBy(column(key).alias("value")).count()
    return counts.filter(F.col("count") > 1).select("value")


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for one table.

    ``unique`` lists the column sets that must be unique. ``references`` maps each foreign key
    column to its parent table, where the referenced column has the same name. Only columns in
    ``optional`` are nullable.
    """

    unique: Sequence[Sequence[str]] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    optional: Sequence[str] = ()


def find_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> DataFrame:
    """Return ``(problem, subject, key_value, row_count)`` for every constraint violation.

    Each row emits check records for its unique keys, foreign keys, null required columns and
    referenced parent keys, so one aggregation evaluates all constraints. Foreign keys whose
    parent is not in ``tables`` are not checked.
    """
    checks = union_all(
        df.select(explode_variants(_build_constraint_checks(name, tables, constraints)))
        for name, df in tables.items()
    )
    key_counts = (
        checks.filter(F.col("key_value").isNotNull())
        .groupBy("problem", "subject", "key_value")
        .agg(
            *alias_columns(
                row_count=F.count_if(~F.col("offers")), offered=F.bool_or("offers")
            )
        )
    )
    max_allowed = F.when(F.col("problem") == "duplicate", 1).otherwise(0)
    return key_counts.filter(
        ~F.col("offered") & (F.col("row_count") > max_allowed)
    ).drop("offered")


def _build_constraint_checks(
    table: str, tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> list[dict[str, Column]]:
    def build_check(
        problem: str, subject: str, key: Column, is_parent: bool = False
    ) -> dict[str, Column]:
        labels = {
            "problem": F.lit(problem),
            "subject": F.lit(subject),
            "offers": F.lit(is_parent),
        }
        return labels | {"key_value": key}

    def serialize_key(*names: str) -> Column:
        return F.to_json(F.struct(*map(column, names)), {"ignoreNullFields": "false"})

    table_constraints = constraints[table]
    null_columns = [
        F.when(column(name).isNull(), name)
        for name in tables[table].columns
        if name not in table_constraints.optional
    ]
    checks = [
        build_check(
            "null", table, F.nullif(F.concat_ws(", ", *null_columns), F.lit(""))
        )
    ]
    checks += [
        build_check("duplicate", table, serialize_key(*names))
        for names in table_constraints.unique
    ]
    for child in tables:
        for name, parent in constraints[child].references.items():
            if table == child and parent in tables:
                checks.append(
                    build_check(
                        "orphan",
                        child,
                        F.when(column(name).isNotNull(), serialize_key(name)),
                    )
                )
            if table == parent:
                checks.append(
                    build_check("orphan", child, serialize_key(name), is_parent=True)
                )
    return checks


def format_findings(findings: DataFrame) -> str:
    """Format the first audit findings as indented lines, or return "" if there are none."""
    rows = (
        findings.orderBy(*findings.columns).limit(MAX_REPORTED_FINDINGS + 1).collect()
    )
    lines = [" ".join(str(cell) for cell in row if cell is not None) for row in rows]
    if len(lines) > MAX_REPORTED_FINDINGS:
        lines[-1] = "and more"
    return "".join(f"\n  {line}" for line in lines)


def enforce_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> None:
    """Raise ``ConstraintError`` if any table violates its constraints."""
    if report := format_findings(
        find_violations(tables, constraints).drop("row_count")
    ):
        raise ConstraintError(f"constraints are broken:{report}")
