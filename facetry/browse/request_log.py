"""Validate logged requests against the view configuration."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.config.model import Configuration
from facetry.frames import literal_list, literal_lookup
from facetry.functions.arrays import or_empty
from facetry.functions.locations import parse_location
from facetry.operators.ranges import normalize_bound
from facetry.release.catalog import resolve_view_columns


def find_request_problems(conditions: DataFrame, config: Configuration) -> DataFrame:
    """Return ``(request_id, problem, filter_ids)`` for requests a backend could not serve as is.

    Only the first applicable problem is reported for each condition. Locations are parsed with
    their filter's own regex.
    """
    filter_types_by_view = {view_id: {} for view_id in config.views}
    for view, definition in config.offered_filters():
        filter_types_by_view[view.id][definition.id] = definition.filter_type
    filter_id = F.col("filter_id")
    view_filters = literal_lookup(filter_types_by_view, "map<string, string>")[
        F.col("view_id")
    ]
    filter_type = view_filters[filter_id]
    terms = F.array_compact(or_empty(F.col("terms")))

    is_reversed = normalize_bound(F.col("low")) > normalize_bound(F.col("high"))
    problem = (
        F.when(view_filters.isNull(), "unknown_view")
        .when(filter_id.isNull(), None)
        .when(filter_type.isNull(), "filter_not_offered")
        .when(filter_type == "range", F.when(is_reversed, "reversed_range"))
        .when(F.size(terms) == 0, "no_terms")
    )
    for definition in config.filters.values():
        if definition.filter_type == "location":
            has_invalid_term = F.exists(
                terms, lambda term: parse_location(term, definition.regex).isNull()
            )
            problem = problem.when(
                (filter_id == definition.id) & has_invalid_term, "bad_location"
            )
    return (
        conditions.select("request_id", "filter_id", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
        .groupBy("request_id", "problem")
        .agg(F.sort_array(F.collect_set("filter_id")).alias("filter_ids"))
    )


def classify_sort_requests(
    conditions: DataFrame, config: Configuration, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(view_id, sort_column, request_count, verdict)`` for each requested sort column."""
    sort_requests_df = (
        conditions.dropna(subset=["view_id", "sort_column"])
        .groupBy("view_id", "sort_column")
        .agg(F.count_distinct("request_id").alias("request_count"))
    )
    columns_df = resolve_view_columns(config.view_rows, datasets, "id").select(
        F.col("id").alias("view_id"),
        F.col("name").alias("sort_column"),
        "hidden",
        "sortable",
    )
    is_known_view = F.array_contains(
        literal_list(config.views, "string"), F.col("view_id")
    )
    verdict = (
        F.when(~is_known_view, "unknown_view")
        .when(F.col("hidden").isNull(), "unknown_column")
        .when(F.col("hidden"), "hidden")
        .when(~F.col("sortable"), "not_sortable")
        .otherwise("allowed")
    )
    return sort_requests_df.join(
        F.broadcast(columns_df), ["view_id", "sort_column"], "left"
    ).select(*sort_requests_df.columns, verdict.alias("verdict"))
