"""Semantic checks that a structurally valid configuration must pass before release.

Each audit takes a DataFrame of drafts and returns a DataFrame of violations. ``sources`` maps
each known source path to its column names.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.config.drafts import parse_drafts, with_config
from facetry.config.model import entry_filter_ids
from facetry.config.shapes import COLUMN_TYPES
from facetry.frames import literal_lookup, record
from facetry.functions.arrays import (
    first_where,
    missing_from,
    or_empty,
    repeats,
    true_condition_names,
)

Sources = Mapping[str, Sequence[str]]


def _filter_ids(view: Column) -> Column:
    """Return the ids of all filters referenced by a view, including those in groups."""
    return or_empty(F.flatten(F.transform(view["filters"], entry_filter_ids)))


def _explode_violations(
    rows: DataFrame, keep: Sequence[str], subject: str, **rules: Column
) -> DataFrame:
    """Explode each rule's array of violations into one row per distinct value."""
    results = F.array(
        *[record(rule=F.lit(rule), found=values) for rule, values in rules.items()]
    )
    return rows.select(*keep, F.inline(results)).select(
        *keep, "rule", F.explode(F.array_distinct("found")).alias(subject)
    )


def find_broken_references(drafts: DataFrame, paths: Collection[str]) -> DataFrame:
    """Return ``(draft_id, rule, subject)`` for duplicate, unknown or unused names.

    ``paths`` lists the existing source paths. A draft with an unparseable document is reported
    only as ``unreadable``.
    """
    config = F.col("config")
    datasets = F.col("datasets")
    views = F.col("config.views")
    defined_ids = F.col("config.filters.id")
    used_ids = F.flatten(F.transform(views, _filter_ids))
    rules = {
        "duplicate_filter": repeats(defined_ids),
        "unknown_filter": missing_from(used_ids, defined_ids),
        "unused_filter": missing_from(defined_ids, used_ids),
        "duplicate_group": F.flatten(
            F.transform(views, lambda view: repeats(view["filters"]["group_id"]))
        ),
        "unknown_source": missing_from(views["source"], datasets["name"]),
        "missing_path": missing_from(datasets["path"], F.lit(list(paths))),
    }
    is_parsed = config.isNotNull() & datasets.isNotNull()
    return _explode_violations(
        parse_drafts(drafts),
        ["draft_id"],
        "subject",
        unreadable=true_condition_names(
            config_text=config.isNull(), data_text=datasets.isNull()
        ),
        **{rule: F.when(is_parsed, violations) for rule, violations in rules.items()},
    )


def find_key_collisions(drafts: DataFrame) -> DataFrame:
    """Return ``(draft_id, catalog_key, view_rank, key_value, occurrences)`` for duplicate keys.

    ``view_rank`` is 0 for keys that must be unique across views. These include a filter's catalog
    id, which concatenates the view and filter ids, so ``(a, b_c)`` collides with ``(a_b, c)``.
    """

    def find_duplicates(key_name: str, view_rank: Column, values: Column) -> Column:
        return record(
            catalog_key=F.lit(key_name), view_rank=view_rank, values=repeats(values)
        )

    def build_catalog_ids(view: Column) -> Column:
        return F.transform(
            _filter_ids(view),
            lambda filter_id: F.concat(view["id"], F.lit("_"), filter_id),
        )

    def find_view_duplicates(view: Column, position: Column) -> Column:
        group_ids = F.transform(
            view["filters"],
            lambda entry: F.coalesce(entry["group_id"], entry["filter_id"]),
        )
        return F.array(
            find_duplicates("group_id", position + 1, group_ids),
            find_duplicates("column_name", position + 1, view["columns"]["name"]),
        )

    views = F.col("config.views")
    global_rank = F.lit(0)
    global_duplicates = F.array(
        find_duplicates("view_id", global_rank, views["id"]),
        find_duplicates("url_name", global_rank, views["url_name"]),
        find_duplicates(
            "filter_id", global_rank, F.flatten(F.transform(views, build_catalog_ids))
        ),
    )
    return (
        with_config(drafts)
        .select(
            "draft_id",
            F.inline(
                F.concat(
                    global_duplicates,
                    F.flatten(F.transform(views, find_view_duplicates)),
                )
            ),
        )
        .withColumn("key_value", F.explode("values"))
        .groupBy("draft_id", "catalog_key", "view_rank", "key_value")
        .agg((F.count("*") + 1).alias("occurrences"))
    )


class _ViewSchemas:
    """Looks up the columns available to a draft's views (null if a view's source is unknown)."""

    def __init__(self, sources: Sources):
        self._by_path = literal_lookup(sources, "array<string>")

    @staticmethod
    def _dataset(view: Column) -> Column:
        return first_where(F.col("datasets"), "name", view["source"])

    def stored(self, view: Column) -> Column:
        return self._by_path[self._dataset(view)["path"]]

    def created(self, view: Column) -> Column:
        return or_empty(self._dataset(view)["create_columns"]["name"])

    def available(self, view: Column) -> Column:
        return F.concat(self.stored(view), self.created(view))


def find_column_problems(drafts: DataFrame, sources: Sources) -> DataFrame:
    """Return ``(draft_id, view_id, rule, column_name)`` for missing or conflicting columns.

    Reports listed or queried columns that are missing from the view's dataset, and computed
    columns whose names collide with an earlier column (case-insensitively).
    """
    schemas = _ViewSchemas(sources)
    view = F.col("view")
    available = F.col("available")
    created = F.col("created")
    lowercase_names = F.col("folded")
    views_df = (
        parse_drafts(drafts)
        .select(
            "draft_id",
            "datasets",
            "config.filters",
            F.explode("config.views").alias("view"),
        )
        .withColumns(
            {"available": schemas.available(view), "created": schemas.created(view)}
        )
        .filter(available.isNotNull() & view["id"].isNotNull())
        .withColumns(
            {
                "view_id": view["id"],
                "folded": F.transform(available, lambda name: F.lower(name)),
            }
        )
    )

    def get_query_columns(filter_id: Column) -> Column:
        definition = first_where(F.col("filters"), "id", filter_id)
        return or_empty(F.map_values(definition["query_columns"]))

    def has_name_collision(name: Column, position: Column) -> Column:
        num_preceding = F.size(available) - F.size(created) + position
        return F.array_position(lowercase_names, F.lower(name)) <= num_preceding

    query_columns = F.flatten(F.transform(_filter_ids(view), get_query_columns))
    return _explode_violations(
        views_df,
        ["draft_id", "view_id"],
        "column_name",
        listed_missing=missing_from(view["columns"]["name"], available),
        query_missing=missing_from(query_columns, available),
        name_clash=F.filter(created, has_name_collision),
    ).distinct()


def find_override_problems(drafts: DataFrame, sources: Sources) -> DataFrame:
    """Return ``(draft_id, view_id, column_name, rule)`` for invalid column overrides."""
    schemas = _ViewSchemas(sources)
    matching_views = F.filter(
        or_empty(F.col("views")), lambda view: view["id"] == F.col("view_id")
    )
    overrides_df = (
        parse_drafts(drafts)
        .select(
            "*",
            "config.views",
            F.explode("config.columns").alias("view_id", "by_column"),
        )
        .select(
            "draft_id",
            "view_id",
            "by_column",
            F.transform(matching_views, schemas.available),
        )
        .toDF("draft_id", "view_id", "by_column", "schemas")
        .select("*", F.explode("by_column").alias("column_name", "override"))
    )
    column_type = F.col("override.type")

    def is_missing_required(attribute: str) -> Column:
        types = [
            name for name, required in COLUMN_TYPES.items() if attribute in required
        ]
        return column_type.isin(types) & F.col("override")[attribute].isNull()

    failed_rules = true_condition_names(
        unknown_view=F.size("schemas") == 0,
        unknown_column=F.exists(
            "schemas", lambda names: F.array_position(names, F.col("column_name")) == 0
        ),
        bad_type=~column_type.isin(list(COLUMN_TYPES)),
        url_missing=is_missing_required("url"),
        delimiter_missing=is_missing_required("delimiter"),
    )
    return overrides_df.select(
        "draft_id", "view_id", "column_name", F.explode(failed_rules).alias("rule")
    ).distinct()
