"""Build datasets: read a source, optionally filter by a value list, and add computed columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.config.model import Configuration, DatasetDef, ViewDef
from facetry.errors import ConfigError
from facetry.frames import find_field, literal_frame, alias_columns
from facetry.functions.text import default_label
from facetry.operators.facets import facet_value_as_string
from facetry.operators.skew import lookup_join
from facetry.session import map_concurrently
from facetry.sources.tables import read_source, read_value_list


def add_columns(df: DataFrame, expressions: Iterable[tuple[str, str]]) -> DataFrame:
    """Add a column per (name, Spark SQL expression) pair. Each may reference earlier columns.

    Supports streaming DataFrames. Raises ``ConfigError`` on a case-insensitive name collision.
    """
    for name, expression in expressions:
        if existing := find_field(df.schema, name):
            raise ConfigError(
                f"the new column {name!r} clashes with the column {existing.name!r}"
            )
        try:
            df = df.withColumn(name, F.expr(expression))
        except AnalysisException as error:
            raise ConfigError(
                f"the command for {name!r} is invalid: {error}"
            ) from error
    return df


def parse_list_entries(value_list_df: DataFrame) -> DataFrame:
    """Return the trimmed ``entry`` column of a value list, dropping blank lines."""
    return value_list_df.select(F.trim("entry").alias("entry")).filter(
        F.col("entry") != ""
    )


def filter_by_value_list(
    df: DataFrame, filter_column: str, value_list_df: DataFrame
) -> DataFrame:
    """Return rows whose ``filter_column``, as a string, exactly matches a value list entry."""
    if filter_column not in df.columns:
        raise ConfigError(f"the dataset has no column {filter_column!r} to filter by")
    keyed_df = df.withColumn("_entry", facet_value_as_string(df, filter_column))
    entries_df = parse_list_entries(value_list_df).distinct().toDF("_entry")
    return lookup_join(keyed_df, entries_df, ["_entry"], "left_semi").drop("_entry")


def find_unmatched_entries(
    df: DataFrame, filter_column: str, value_list_df: DataFrame
) -> DataFrame:
    """Return ``(entry, line_count, case_match)`` for value list entries that match no row.

    ``case_match`` is the smallest value that matches the entry case-insensitively, if any.
    """
    values_df = df.select(
        facet_value_as_string(df, filter_column).alias("entry"),
        F.lit(False).alias("listed"),
    )
    counts_df = (
        values_df.union(
            parse_list_entries(value_list_df).withColumn("listed", F.lit(True))
        )
        .dropna()
        .groupBy("entry")
        .agg(
            *alias_columns(
                line_count=F.count_if("listed"), is_value=F.bool_or(~F.col("listed"))
            )
        )
        .withColumn("folded", F.lower("entry"))
    )
    case_matches_df = (
        counts_df.filter("is_value")
        .groupBy("folded")
        .agg(F.min("entry").alias("case_match"))
    )
    unmatched_df = counts_df.filter(~F.col("is_value")).join(
        case_matches_df, "folded", "left"
    )
    return unmatched_df.select("entry", "line_count", "case_match")


def open_dataset(
    spark: SparkSession, definition: DatasetDef, df: DataFrame | None = None
) -> DataFrame:
    """Return a lazy DataFrame for a dataset, validating its paths, format and expressions.

    Pass ``df`` to use already loaded source data instead of reading the configured path.
    """
    if df is None:
        df = read_source(spark, definition.path, definition.multiline)
    if (definition.filter is None) != (definition.filter_column is None):
        raise ConfigError(
            f"dataset {definition.name!r} needs both filter and filter_column"
        )
    if definition.filter is not None:
        value_list_df = read_value_list(spark, definition.filter)
        df = filter_by_value_list(df, definition.filter_column, value_list_df)
    return add_columns(df, definition.create_columns)


def open_datasets(
    config: Configuration,
    names: Sequence[str] | None = None,
    sources: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Return lazy DataFrames for the named datasets, or all configured datasets by default."""
    definitions = config.datasets
    if unknown := set(names or ()) - definitions.keys():
        raise ConfigError(f"no dataset is named {', '.join(sorted(unknown))}")
    return map_concurrently(
        config.spark,
        lambda name: open_dataset(
            config.spark, definitions[name], (sources or {}).get(name)
        ),
        definitions if names is None else dict.fromkeys(names),
    )


def require_columns(
    view: ViewDef, datasets: Mapping[str, DataFrame], names: Iterable[str]
) -> None:
    """Raise ``ConfigError`` unless the view's dataset has all given columns (case-sensitive)."""
    if view.source not in datasets:
        raise ConfigError(f"view {view.id!r} has the unknown source {view.source!r}")
    if missing := sorted(set(names) - set(datasets[view.source].columns)):
        raise ConfigError(
            f"view {view.id!r} names columns that its dataset lacks: {missing}"
        )


def describe_columns(
    config: Configuration, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(dataset, position, column_name, label, is_computed)`` from the dataset schemas."""
    schemas_df = literal_frame(
        config.spark,
        [(name, df.columns) for name, df in datasets.items()],
        "name string, columns array<string>",
    )
    columns_df = config.dataset_rows.join(schemas_df, "name").select(
        "name", "create_columns", F.posexplode("columns").alias("index", "column_name")
    )
    column_name = F.col("column_name")
    is_computed = F.array_contains("create_columns.name", column_name).eqNullSafe(True)
    return columns_df.select(
        *alias_columns(
            dataset=F.col("name"), position=F.col("index") + 1, column_name=column_name
        ),
        *alias_columns(label=default_label(column_name), is_computed=is_computed),
    )
