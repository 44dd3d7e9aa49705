"""Compute pick list values and range bounds for the configured filters.

Results are shared between views with the same dataset and filter, and each dataset is scanned
once for all its filters.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.config.model import Configuration
from facetry.errors import ConfigError
from facetry.frames import (
    collect_metadata,
    find_field,
    literal_frame,
    alias_columns,
    union_all,
)
from facetry.operators.facets import (
    MAX_PICK_LIST_VALUES,
    Facet,
    aggregate_facet_values,
    pick_list_status,
    rank_values,
)
from facetry.operators.ranges import compute_numeric_bounds
from facetry.release.datasets import require_columns

log = logging.getLogger(__name__)

# Placeholder for missing labels, since catalog labels are not nullable.
MISSING_LABEL = "None"

_VALUES_SCHEMA = """
    source string, filter_id string, value string, label string,
    label_key struct<label_string string>, value_key struct<value_string string>
"""
_BOUNDS_SCHEMA = """
    source string, column_name string, number_count bigint, unreadable_count bigint,
    data_min double, data_max double
"""


def _resolve_target_columns(
    config: Configuration, datasets: Mapping[str, DataFrame], filter_type: str
) -> dict[str, dict[str, str]]:
    """Return ``{dataset: {filter_id: target_column}}`` for filters of the given type.

    Columns named in ``query_columns`` must exist. A filter whose column is inferred from its ID
    is skipped if that column is missing.
    """
    targets = defaultdict(dict)
    for view, filter_def in config.offered_filters(filter_type):
        require_columns(view, datasets, filter_def.query_columns.values())
        if field := find_field(datasets[view.source].schema, filter_def.target):
            targets[view.source][filter_def.id] = field.name
    return dict(targets)


def pick_list_values(
    config: Configuration, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return distinct ``(source, filter_id, value, label)`` for all pick lists, with sort keys."""
    pick_list_dfs = [literal_frame(config.spark, [], _VALUES_SCHEMA)]
    for source, targets in _resolve_target_columns(
        config, datasets, "select_list"
    ).items():
        facets = [
            Facet(filter_id, config.filters[filter_id].filter_labels, target)
            for filter_id, target in targets.items()
        ]
        try:
            values_df = aggregate_facet_values(datasets[source], facets)
        except AnalysisException as error:
            raise ConfigError(
                f"a label over dataset {source!r} is invalid: {error}"
            ) from error
        values_df = values_df.withColumnRenamed("facet", "filter_id")
        pick_list_dfs.append(values_df.withColumn("source", F.lit(source)))
    return union_all(pick_list_dfs)


def ranked_pick_lists(
    config: Configuration, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(source, filter_id, value, label, value_rank)``, ranked in display order."""
    ranked_df = rank_values(pick_list_values(config, datasets), ["source", "filter_id"])
    return ranked_df.fillna({"label": MISSING_LABEL})


def pick_list_sizes(
    config: Configuration, values_df: DataFrame, limit: int = MAX_PICK_LIST_VALUES
) -> DataFrame:
    """Return ``(view_id, filter_id, source, value_count, status)`` for each view's pick lists.

    ``values_df`` has one row per ``source``, ``filter_id`` and entry. Empty lists are included
    with a count of zero.
    """
    filters_df = literal_frame(
        config.spark,
        [
            (view.id, filter_def.id, view.source)
            for view, filter_def in config.offered_filters("select_list")
        ],
        "view_id string, filter_id string, source string",
    )
    counts_df = values_df.groupBy("source", "filter_id").count()
    value_count = F.zeroifnull("count")
    status = pick_list_status(value_count, limit)
    return filters_df.join(counts_df, ["source", "filter_id"], "left").select(
        *filters_df.columns, *alias_columns(value_count=value_count, status=status)
    )


def warn_about_sizes(config: Configuration, values_df: DataFrame, limit: int) -> None:
    """Log a warning for each pick list that is empty or has more than ``limit`` values."""
    sizes_df = pick_list_sizes(config, values_df, limit)
    for row in collect_metadata(
        sizes_df.filter(F.col("status") != "ok"), "the list of pick lists"
    ):
        if row.status == "empty":
            log.warning("view %r: filter %r has no values", row.view_id, row.filter_id)
        else:
            log.warning(
                "view %r: filter %r has %d values, more than the %d that a pick list should show",
                row.view_id,
                row.filter_id,
                row.value_count,
                limit,
            )


def slider_bounds(
    config: Configuration, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the observed data bounds and effective slider bounds for each view's range filters.

    Configured bounds take precedence over observed ones in ``range_min`` and ``range_max``.
    """
    targets = _resolve_target_columns(config, datasets, "range")
    source_bounds_dfs = [
        compute_numeric_bounds(
            datasets[source], sorted(set(columns.values()))
        ).withColumn("source", F.lit(source))
        for source, columns in targets.items()
    ]
    filters_df = literal_frame(
        config.spark,
        [
            {
                "view_id": view.id,
                "filter_id": filter_def.id,
                "source": view.source,
                "column_name": targets.get(view.source, {}).get(filter_def.id),
                "min_value": filter_def.min_value,
                "max_value": filter_def.max_value,
            }
            for view, filter_def in config.offered_filters("range")
        ],
        "view_id string, filter_id string, source string, column_name string,"
        " min_value double, max_value double",
    )
    bounds_df = union_all(
        [literal_frame(config.spark, [], _BOUNDS_SCHEMA), *source_bounds_dfs]
    )
    count_columns = ["number_count", "unreadable_count"]
    return (
        filters_df.join(bounds_df, ["source", "column_name"], "left")
        .fillna(0, count_columns)
        .select(
            "view_id",
            "filter_id",
            *count_columns,
            "data_min",
            "data_max",
            F.coalesce("min_value", "data_min").alias("range_min"),
            F.coalesce("max_value", "data_max").alias("range_max"),
        )
    )
