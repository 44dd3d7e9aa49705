"""Catalog metadata tables that describe a release's views, filters and columns to the browser."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.config.model import Configuration, entry_filter_ids
from facetry.frames import literal_frame, literal_lookup, alias_columns, record
from facetry.functions.arrays import first_where
from facetry.functions.text import default_label, null_if_empty
from facetry.operators.facets import MAX_PICK_LIST_VALUES
from facetry.operators.quality import Constraints, enforce_constraints
from facetry.release.datasets import require_columns
from facetry.release.filter_values import ranked_pick_lists, warn_about_sizes
from facetry.session import map_concurrently
from facetry.sources.tables import table_path, write_dataset

SCHEMA_VERSION = "v2"
RELEASE_LABEL_FORMAT = "yyyy-MM"

# Catalog tables and the constraints they must satisfy to be published.
CATALOG_TABLES = {
    "view": Constraints(unique=[["view_id"], ["id"], ["url_name"]]),
    "view_filter_group": Constraints(
        unique=[["view_filter_group_id"], ["view_id", "id"]],
        references={"view_id": "view"},
    ),
    "view_filter": Constraints(
        unique=[["view_filter_id"], ["id"]],
        references={"view_filter_group_id": "view_filter_group"},
        optional=["match_type", "min", "max", "regex"],
    ),
    "view_filter_value": Constraints(
        unique=[["view_filter_id", "value", "label"]],
        references={"view_filter_id": "view_filter"},
    ),
    "view_column": Constraints(
        unique=[["view_column_id"], ["view_id", "name"]],
        references={"view_id": "view"},
        optional=["url", "delimiter"],
    ),
    "release": Constraints(),
}

# Denormalized catalog views, as (required tables, SQL). Braces are table name placeholders.
CATALOG_VIEWS = {
    "filter_config": (
        ("view", "view_filter_group", "view_filter"),
        """
        SELECT view_id AS view_dbid, views.id AS view_id, url_name AS view_url_name,
               name AS view_name, source,
               panels.id AS group_id, panels.label AS group_label, panels.rank AS group_rank,
               filters.rank AS filter_rank, view_filter_id, filters.id AS filter_name,
               filters.label AS filter_label, filter_type, match_type, min, max,
               query_columns, regex
        FROM {view} AS views
        JOIN {view_filter_group} AS panels USING (view_id)
        JOIN {view_filter} AS filters USING (view_filter_group_id)
        ORDER BY view_filter_id
        """,
    ),
    "column_config": (
        ("view", "view_column"),
        """
        SELECT view_id, url_name AS view_url_name, views.name AS view_name, source,
               rank AS column_rank, enable_by_default, hidden, columns.name AS column_name,
               label AS column_label, type AS column_type, sortable, url, delimiter
        FROM {view} AS views
        JOIN {view_column} AS columns USING (view_id)
        ORDER BY view_id, column_rank
        """,
    ),
}


def _global_row_number(*order_by: str) -> Column:
    """Return a 1-based row number. Runs in a single partition, so use only on config rows."""
    return F.row_number().over(Window.orderBy(*order_by))


def resolve_view_columns(
    views_df: DataFrame, datasets: Mapping[str, DataFrame], *keep_columns: str
) -> DataFrame:
    """Return one row per view column: listed columns first, then optionally the remaining ones.

    Each row has ``keep_columns`` from ``views_df`` and the column's settings. Overrides take
    precedence over defaults.
    """
    columns_by_dataset = {name: df.columns for name, df in datasets.items()}
    available = literal_lookup(columns_by_dataset, "array<string>")[F.col("source")]
    listed = F.col("listed_columns.name")
    names = F.when(
        F.col("include_remaining_columns"),
        F.concat(listed, F.array_except(available, listed)),
    ).otherwise(listed)
    columns_df = views_df.select(
        *keep_columns,
        "listed_columns",
        "overrides",
        F.posexplode(names).alias("index", "column_name"),
    )
    name, index = F.col("column_name"), F.col("index")
    override = first_where(F.col("overrides"), "name", name)
    return columns_df.select(
        *keep_columns,
        *alias_columns(
            name=name,
            label=F.coalesce(null_if_empty(override["label"]), default_label(name)),
            type=F.coalesce(override["type"], F.lit("string")),
            sortable=F.coalesce(override["sortable"], F.lit(True)),
            url=override["url"],
            delimiter=override["delimiter"],
            hidden=F.coalesce(override["hidden"], F.lit(False)),
            rank=index + 1,
            enable_by_default=F.coalesce(
                F.get("listed_columns", index)["enabled"], F.lit(True)
            ),
        ),
    )


@dataclass(frozen=True)
class Catalog:
    """A configuration resolved against its datasets.

    Views, groups and filters need no datasets, columns need only their schemas, and only filter
    values scan data. A pick list with more than ``warning_limit`` values logs a warning.
    """

    config: Configuration
    datasets: Mapping[str, DataFrame] = field(default_factory=dict)
    warning_limit: int = MAX_PICK_LIST_VALUES

    def resolved(self) -> dict[str, DataFrame]:
        """Return ``views``, ``groups``, ``filters`` and ``columns``, materialized in memory."""
        spark = self.config.spark

        def materialize(name: str) -> DataFrame:
            df = getattr(self, name)
            return spark.createDataFrame(df.toArrow(), df.schema)

        return map_concurrently(
            spark, materialize, ["views", "groups", "filters", "columns"]
        )

    def take_over(self, resolved_dfs: Mapping[str, DataFrame]) -> None:
        """Reuse the ``resolved()`` output of a catalog whose datasets have the same columns."""
        vars(self).update(resolved_dfs)

    @cached_property
    def views(self) -> DataFrame:
        """The view definitions, with a sequential ``view_id``."""
        return self.config.view_rows.withColumn(
            "view_id", _global_row_number("list_pos")
        )

    @cached_property
    def groups(self) -> DataFrame:
        """The filter groups. A standalone filter forms its own group, and a single-filter group
        inherits that filter's label."""
        entry = F.col("entry")
        filter_ids = F.col("filter_ids")
        entries_df = self.views.select(
            "view_id",
            F.col("id").alias("view"),
            "source",
            F.posexplode("filters").alias("index", "entry"),
        ).withColumns(
            {
                "view_filter_group_id": _global_row_number("view_id", "index"),
                "filter_ids": entry_filter_ids(entry),
            }
        )
        labels_df = self.config.filter_rows.select("id", null_if_empty(F.col("label")))
        group_label = F.when(entry["group_id"].isNotNull(), entry["group_label"])
        return (
            entries_df.withColumn(
                "only", F.when(F.size(filter_ids) == 1, F.get(filter_ids, 0))
            )
            .join(labels_df.toDF("only", "only_label"), "only", "left")
            .select(
                "view_filter_group_id",
                "view_id",
                F.coalesce(entry["group_id"], entry["filter_id"]).alias("id"),
                F.coalesce("only_label", group_label, entry["filter_id"]).alias(
                    "label"
                ),
                (F.col("index") + 1).alias("rank"),
                "view",
                "source",
                "filter_ids",
            )
        )

    @cached_property
    def filters(self) -> DataFrame:
        """The filters of all groups, joined to their definitions. Every filter must be defined."""
        self.config.check_filter_ids()
        members_df = self.groups.select(
            "view_filter_group_id",
            "view",
            "source",
            F.posexplode("filter_ids").alias("index", "filter_id"),
        ).withColumn(
            "view_filter_id", _global_row_number("view_filter_group_id", "index")
        )
        definitions_df = self.config.filter_rows.withColumnRenamed("id", "filter_id")
        default_columns = record(column=F.col("filter_id"))
        return members_df.join(definitions_df, "filter_id", "left").select(
            "view_filter_id",
            "view_filter_group_id",
            F.concat_ws("_", "view", "filter_id").alias("id"),
            "label",
            "filter_type",
            "match_type",
            *alias_columns(
                rank=F.col("index") + 1, min=F.col("min_value"), max=F.col("max_value")
            ),
            F.coalesce(F.to_json("query_columns"), F.to_json(default_columns)).alias(
                "query_columns"
            ),
            "regex",
            "view",
            "source",
            "filter_id",
        )

    @cached_property
    def columns(self) -> DataFrame:
        """The columns of all views. Listed and overridden columns must exist in the dataset."""
        for view in self.config.views.values():
            require_columns(
                view, self.datasets, [*view.listed_columns, *view.overrides]
            )
        columns_df = resolve_view_columns(self.views, self.datasets, "view_id")
        return columns_df.select(
            _global_row_number("view_id", "rank").alias("view_column_id"), "*"
        )

    @cached_property
    def values(self) -> DataFrame:
        """The values of all pick lists. Logs a warning for each empty or oversized list."""
        pick_lists_df = ranked_pick_lists(self.config, self.datasets)
        warn_about_sizes(self.config, pick_lists_df, self.warning_limit)
        filters_df = self.filters.select("source", "filter_id", "view_filter_id")
        return pick_lists_df.join(
            F.broadcast(filters_df), ["source", "filter_id"]
        ).select("view_filter_id", "value", "label", F.col("value_rank").alias("rank"))

    @property
    def stamp(self) -> DataFrame:
        """A single row with the release label (current month) and the catalog schema version."""
        version_df = literal_frame(
            self.config.spark, [[SCHEMA_VERSION]], "schema_version string"
        )
        month = F.date_format(F.current_date(), RELEASE_LABEL_FORMAT)
        return version_df.select(month.alias("release_label"), "schema_version")

    def table(self, name: str) -> DataFrame:
        """Return the DataFrame for the named table in ``CATALOG_TABLES``."""
        match name:
            case "view":
                return self.views.select("view_id", "id", "url_name", "name", "source")
            case "view_filter_group":
                return self.groups.drop("view", "source", "filter_ids")
            case "view_filter":
                return self.filters.drop("view", "source", "filter_id")
            case "view_filter_value":
                return self.values.sortWithinPartitions("view_filter_id", "rank")
            case "view_column":
                return self.columns
            case "release":
                return self.stamp
        raise KeyError(f"the catalog has no table {name!r}")

    def write(
        self, out_dir: str, table_names: Sequence[str] = tuple(CATALOG_TABLES)
    ) -> dict[str, DataFrame]:
        """Write the given tables to ``out_dir``, enforce their constraints, and return them."""
        tables = map_concurrently(
            self.config.spark,
            lambda name: write_dataset(self.table(name), table_path(out_dir, name)),
            table_names,
        )
        enforce_constraints(tables, CATALOG_TABLES)
        return tables
