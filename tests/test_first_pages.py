import random

from pyspark.sql import functions as F

from facetry.browse.batch import pages
from facetry.browse.filters import bind_filter
from facetry.config.model import FilterDef
from facetry.operators.ordering import select_top_k_candidates
from tests.support import to_multiset, make_df

LOG_SCHEMA = (
    "request_id int, filter_id string, terms array<string>, low double, high double, "
    "sort_column string"
)


def test_first_pages_are_exact_without_full_sort(spark, monkeypatch):
    rng = random.Random(3)
    page_size = 3
    sorted_row_counts = []
    rows = [
        (
            f"r{n % 5000}" if n % 97 else None,
            rng.choice("ab"),
            rng.choice([None, *range(300)]),
        )
        for n in range(6000)
    ]
    rows += [("twin", "c", 7)] * 100
    ranges = [
        (None, None),
        (7.0, 7.0),
        (7.5, 120.0),
        (120.0, None),
        (None, 6.5),
        (200.0, 120.0),
    ]
    request_log, expected = [], []
    for n in range(60):
        (low, high), sort_column = rng.choice(ranges), rng.choice(
            [None, "kind", "length"]
        )
        kinds = rng.sample("abc", rng.randint(1, 3))
        request_log += [
            (n, "kind", kinds, None, None, sort_column),
            (n, "length", None, low, high, sort_column),
        ]
        matches = [r for r in rows if r[1] in kinds and r[2] is not None]
        matches = [r for r in matches if (low or 0) <= r[2] <= (high or 300)]
        matches.sort(
            key=lambda r: (
                {"kind": r[1], "length": r[2]}.get(sort_column, 0),
                not r[0],
                r[0],
            )
        )
        first_page = [
            (n, rank, r[0], len(matches))
            for rank, r in enumerate(matches[:page_size], start=1)
        ]
        expected += first_page or [(n, 0, None, 0)]

    def spy_top_per_group(input_df, *args, original=pages.top_per_group):
        sorted_row_counts.append(input_df.count())
        return original(input_df, *args)

    monkeypatch.setattr(pages, "top_per_group", spy_top_per_group)
    df = make_df(spark, "id string, kind string, length int", rows)
    definitions = FilterDef("kind", "select_list"), FilterDef("length", "range")
    filters = [bind_filter(definition, df.schema) for definition in definitions]
    actual_df = pages.first_pages(
        df,
        filters,
        make_df(spark, LOG_SCHEMA, request_log),
        ["kind", "length"],
        "id",
        page_size,
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    assert sum(sorted_row_counts) < len(rows)


def test_top_k_candidates_include_top_rows_per_group_and_sort_order(spark):
    df = spark.range(3020).withColumn("shelf", F.floor(F.col("id") / 1000))
    sort_orders = {1: F.col("id"), 2: -F.col("id")}
    candidates = to_multiset(
        select_top_k_candidates(
            df, ["shelf"], sort_orders, 5, F.col("id"), "way"
        ).select("way", "id")
    )
    for group in (range(1000), range(1000, 2000), range(2000, 3000), range(3000, 3020)):
        assert (
            [candidates[1, n] for n in group[:5]]
            == [candidates[2, n] for n in group[-5:]]
            == [1] * 5
        )
    assert candidates.total() < 300


def test_unfiltered_requests_return_first_page_of_all_rows(spark):
    df = spark.range(500).withColumn("length", -F.col("id"))
    requests_df = make_df(
        spark,
        LOG_SCHEMA,
        [(1, None, None, None, None, None), (2, *[None] * 4, "length")],
    )
    filters = [bind_filter(FilterDef("length", "range"), df.schema)]
    actual_df = pages.first_pages(df, filters, requests_df, ["length"], "id", 2)
    assert to_multiset(actual_df) == to_multiset(
        [(1, 1, 0, 500), (1, 2, 1, 500), (2, 1, 499, 500), (2, 2, 498, 500)]
    )
