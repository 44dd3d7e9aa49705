"""Count the matching rows for every request in a log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.browse.batch.anchors import count_anchored
from facetry.browse.batch.choices import Combinations
from facetry.browse.batch.selections import GroupedRequests
from facetry.browse.batch.slots import active_filter_mask
from facetry.browse.filters import Filter
from facetry.frames import union_all
from facetry.operators.skew import lookup_join
from facetry.session import run_concurrently


def count_requests(
    rows: DataFrame, filters: Sequence[Filter], conditions: DataFrame
) -> DataFrame:
    """Return ``(request_id, filter_count, row_count)`` for every request in ``conditions``.

    ``conditions`` has the columns ``request_id``, ``filter_id``, ``terms``, ``low`` and ``high``.
    Conditions on filters not listed in ``filters`` are ignored. ``filter_count`` is the number of
    active filters in the request.
    """
    return count_grouped_requests(rows, GroupedRequests.gather(filters, conditions))


def count_grouped_requests(rows: DataFrame, requests: GroupedRequests) -> DataFrame:
    """Like ``count_requests``, but for requests that are already grouped."""
    cells = requests.cells(rows)
    slots = requests.slots
    jobs = [lambda: _count_choices(cells, requests)]
    if not requests.whole.filter("NOT is_choice").isEmpty():
        jobs.append(
            lambda: count_anchored(cells, slots, requests.selections(is_choice=False))
        )
    selection_counts = union_all(run_concurrently(cells.sparkSession, *jobs))

    filter_count = F.size(active_filter_mask(slots)).alias("filter_count")
    request_selections = requests.whole.select("request_id", "selection", filter_count)
    request_counts = lookup_join(
        request_selections, selection_counts, ["selection"], "left"
    ).drop("selection")
    if requests.parts is not None:
        active_filters = F.array_distinct(
            F.flatten(F.collect_set(active_filter_mask(slots)))
        )
        split_requests = requests.parts.groupBy("request_id").agg(
            F.size(active_filters)
        )
        totals = requests.matches_of_parts(cells).groupBy("request_id").sum("count")
        request_counts = request_counts.union(
            split_requests.join(totals, "request_id", "left")
        )
    return request_counts.fillna(0, "row_count")


def _count_choices(cells: DataFrame, requests: GroupedRequests) -> DataFrame:
    selections = requests.selections(is_choice=True).withColumn("series", F.lit(0))
    combinations = Combinations(cells, requests.slots, selections)
    totals = combinations.look_up(
        combinations.keyed_rows().withColumns({"series": F.lit(0), "count": F.lit(1)}),
        lambda rows, group_cols: rows.groupBy(group_cols).agg(
            F.sum("count").alias("count")
        ),
    )
    return totals.withColumnRenamed("count", "row_count")
