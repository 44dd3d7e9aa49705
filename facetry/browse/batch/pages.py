"""Compute the first page of results for every request in a log, in its requested sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.browse.batch.anchors import count_matching_cells
from facetry.browse.batch.choices import Combinations
from facetry.browse.batch.counts import count_grouped_requests
from facetry.browse.batch.selections import GroupedRequests
from facetry.browse.filters import Filter
from facetry.frames import literal_list, record, union_all
from facetry.functions.text import column, digest
from facetry.operators.ordering import (
    select_top_k_candidates,
    sort_balanced,
    top_per_group,
)
from facetry.operators.sieve import apply_bloom_filter
from facetry.operators.skew import lookup_join
from facetry.session import run_concurrently
from facetry.sources.scratch import materialize


def first_pages(
    rows: DataFrame,
    filters: Sequence[Filter],
    conditions: DataFrame,
    sortable: Sequence[str],
    id_column: str,
    size: int,
) -> DataFrame:
    """Return ``(request_id, position, id, total_rows)`` for each request's first ``size`` rows.

    ``conditions`` has the schema described in ``count_requests``, plus ``sort_column``. Rows are
    sorted nulls last by the request's minimum ``sort_column`` if it is in ``sortable``, then by
    ``id_column``. A request with no matches yields one row with position 0 and a null id.

    Rollups keep only the top-k ranks, so a wide range or a frequent value costs no more than a
    rare one. Other selections fetch all their matches, and each task emits only its local top-k
    rows.
    """
    requests = GroupedRequests.gather(filters, conditions)
    sort = F.array_position(literal_list(sortable, "string"), F.min("sort_column"))
    request_sorts = conditions.groupBy("request_id").agg(
        F.zeroifnull(sort).alias("sort")
    )
    fallback_id = F.when(F.isnull("selection"), F.col("request_id"))
    page_key = digest(F.col("selection"), fallback_id, F.col("sort"))
    page_requests = materialize(
        request_sorts.join(requests.whole, "request_id", "left").withColumn(
            "page", page_key
        )
    )

    sort_keys = {
        f"by_{index}": column(name) for index, name in enumerate(sortable, start=1)
    }
    cells = requests.cells(rows, record(**sort_keys, id=column(id_column)).alias("row"))
    finder = _PageRowFinder(cells, requests, page_requests, len(sortable), size)
    counts, *pages = run_concurrently(
        rows.sparkSession,
        lambda: count_grouped_requests(rows, requests),
        finder.chosen,
        finder.fetched,
    )
    request_counts = page_requests.select("request_id", "page").join(
        counts, "request_id"
    )
    return lookup_join(request_counts, union_all(pages), ["page"], "left").select(
        "request_id",
        F.zeroifnull("position").alias("position"),
        "id",
        F.col("row_count").alias("total_rows"),
    )


def _order(sort_count: int) -> Column:
    """Build the sort key struct for ``row`` from its ``sort`` index; 0 sorts by id only."""
    sort_indices = range(1, sort_count + 1)
    row = F.col("row")
    sort_keys = {
        f"by_{n}": F.when(F.col("sort") == n, row[f"by_{n}"]) for n in sort_indices
    }
    is_null = F.array(F.lit(False), *[F.isnull(key) for key in sort_keys.values()])[
        F.col("sort")
    ]
    return record(
        is_null=is_null, **sort_keys, has_no_id=F.isnull(row["id"]), id=row["id"]
    )


def _compact_sort_key(sort: int) -> Column:
    """Build a smaller sort key that is equivalent to ``_order`` for a fixed sort index."""
    row = F.col("row")
    key = (
        {"is_null": F.isnull(row[f"by_{sort}"]), "by": row[f"by_{sort}"]}
        if sort
        else {}
    )
    return record(**key, has_no_id=F.isnull(row["id"]), id=row["id"])


class _PageRowFinder:
    """Finds the rows of each page and returns them as ``(page, position, id)``."""

    def __init__(
        self,
        cells: DataFrame,
        requests: GroupedRequests,
        page_requests: DataFrame,
        sort_count: int,
        size: int,
    ):
        self._cells = cells
        self._requests = requests
        self._asked = page_requests
        self._order, self._size = _order(sort_count), size

    def chosen(self) -> DataFrame:
        """Compute pages for selections that expand into combinations.

        Candidate rows are sorted once and then represented by their rank, so each rollup stores
        only a short list of ranks per key.
        """
        pages = self._asked.filter("is_choice").drop("request_id").distinct()
        active_sorts = (
            self._asked.filter("is_choice").agg(F.collect_set("sort")).first()[0]
        )
        selections = pages.withColumns(
            {"series": F.col("sort"), "selection": F.col("page")}
        )
        combinations = Combinations(self._cells, self._requests.slots, selections)
        sort_keys = {sort: _compact_sort_key(sort) for sort in sorted(active_sorts)}
        key, row_id = combinations.key, F.col("row.id")
        candidates = select_top_k_candidates(
            combinations.keyed_rows(), key, sort_keys, self._size, row_id, "sort"
        )
        ranked = self._ranked(candidates, key)
        rank_arrays = ranked.select(
            *key, F.col("sort").alias("series"), F.array("rank").alias("ranks")
        )
        top_ranks = materialize(combinations.look_up(rank_arrays, self._merge))

        page_ranks = top_ranks.select(
            "selection", F.posexplode("ranks").alias("index", "rank")
        )
        rank_count = page_ranks.agg(F.approx_count_distinct("rank")).first()[0]
        id_lookup = apply_bloom_filter(
            ranked.select("rank", "id"), page_ranks, F.xxhash64("rank"), rank_count
        )
        page_rows = lookup_join(page_ranks, id_lookup, ["rank"])
        return materialize(
            page_rows.selectExpr("selection AS page", "index + 1 AS position", "id")
        )

    def _ranked(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``key``, ``sort``, ``id`` and a unique ``rank`` that increases in sort order."""
        rows = rows.withColumn("order", self._order).select(*key, "sort", "order.*")
        ordered = sort_balanced(rows, rows.drop(*key).columns)
        rank = F.monotonically_increasing_id().alias("rank")
        return materialize(ordered.select(*key, "sort", "id", rank))

    def _merge(self, rows: DataFrame, group_cols: list[str]) -> DataFrame:
        """Keep each group's k lowest ``ranks``. Only the k lists with the lowest minima matter."""
        rows = rows.withColumn("least", F.get("ranks", 0))
        candidates = top_per_group(rows, group_cols, ["least"], self._size, "place")
        ranks = F.sort_array(F.flatten(F.collect_list("ranks")))
        return candidates.groupBy(group_cols).agg(
            F.slice(ranks, 1, self._size).alias("ranks")
        )

    def fetched(self) -> DataFrame:
        """Compute the remaining pages from all matches, capping duplicates at the page size."""
        requests = self._requests
        page_requests = self._asked
        matches = count_matching_cells(
            self._cells, requests.slots, requests.selections(is_choice=False)
        )
        matches = materialize(matches.select("selection", "row", "count"))
        pages = (
            page_requests.filter("NOT is_choice")
            .select("selection", "sort", "page")
            .distinct()
        )
        match_dfs = [lookup_join(matches, pages, ["selection"])]
        if requests.parts is not None:
            pages = page_requests.filter(F.isnull("selection")).select(
                "request_id", "sort", "page"
            )
            match_dfs.append(
                lookup_join(
                    requests.matches_of_parts(self._cells), pages, ["request_id"]
                )
            )
        repeat_count = F.least("count", F.lit(self._size)).cast("int")
        sort_keys = F.explode(F.array_repeat(self._order, repeat_count))
        rows = union_all(match_dfs).select("page", sort_keys.alias("order"))
        top_rows = top_per_group(rows, ["page"], ["order"], self._size, "position")
        return materialize(top_rows.select("page", "position", "order.id"))
