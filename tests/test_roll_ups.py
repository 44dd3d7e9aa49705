from itertools import combinations

import pytest
from pyspark.sql import functions as F

from facetry.browse.batch import choices, counts, keys
from facetry.browse.filters import bind_filter
from facetry.config.model import FilterDef
from facetry.operators import sieve
from tests.support import make_df

LOG_SCHEMA = (
    "request_id int, filter_id string, terms array<string>, low double, high double"
)


def collect_request_counts(df, filter_types, log):
    filters = [
        bind_filter(FilterDef(name, filter_type), df.schema)
        for name, filter_type in filter_types.items()
    ]
    counts_df = counts.count_requests(
        df, filters, make_df(df.sparkSession, LOG_SCHEMA, log)
    )
    return dict(counts_df.select("request_id", "row_count").collect())


def assert_select_list_counts(spark):
    names = list("abcd")
    df = spark.range(2000).select(
        [F.pmod(F.hash("id", F.lit(n)), 9).alias(n) for n in names]
    )
    column_sets = [
        list(cols) for size in (1, 2, 3) for cols in combinations(names, size)
    ]
    log = [
        (n, name, ["1", "2"], None, None)
        for n, cols in enumerate(column_sets)
        for name in cols
    ]
    pandas_df = df.toPandas()
    expected = {
        n: pandas_df[cols].isin([1, 2]).all(axis=1).sum()
        for n, cols in enumerate(column_sets)
    }
    assert (
        collect_request_counts(df, dict.fromkeys(names, "select_list"), log) == expected
    )


def test_only_requested_combinations_reach_shuffle_join(
    spark, as_if_large, monkeypatch
):
    join_input_counts = []

    def spy_lookup_join(df, *args, join=choices.lookup_join):
        join_input_counts.append(df.count())
        return join(df, *args)

    monkeypatch.setattr(choices, "lookup_join", spy_lookup_join)
    assert_select_list_counts(spark)
    assert join_input_counts == [4 * 2 + 6 * 4 + 4 * 8]


def test_counts_are_exact_with_long_keys_many_values_and_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(keys, "_BITS_PER_WORD", 3)
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    monkeypatch.setattr(sieve, "CAPACITY", 1)
    assert_select_list_counts(spark)


@pytest.mark.parametrize(("words", "strays"), [(2000, 50), (100, 1500)])
def test_bloom_filter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, words, strays
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    filtered_df = sieve.apply_bloom_filter(
        spark.range(11_000), spark.range(1000), F.xxhash64("id"), 1000
    )
    ids = sorted(row.id for row in filtered_df.collect())
    assert ids[:1000] == list(range(1000)) and len(ids) < 1000 + strays


def test_large_select_lists_with_two_ranges_share_rollups(spark, monkeypatch):
    def fail_if_called(*_):
        pytest.fail("every request was paired with the rows under its own list")

    monkeypatch.setattr(counts, "count_anchored", fail_if_called)
    rows = [(n % 71, n % 23, n % 19) for n in range(3000)]
    log, expected = [], {}
    for n in range(12):
        log += [
            (n, "drug", [str(drug) for drug in range(n, n + 60)], None, None),
            (n, "year", None, float(n), 20.0),
            (n, "dose", None, None, n + 0.5),
        ]
        expected[n] = sum(
            n <= d < n + 60 and n <= y <= 20 and dose <= n for d, y, dose in rows
        )
    df = make_df(spark, "drug int, year int, dose int", rows)
    assert (
        collect_request_counts(
            df, {"drug": "select_list", "year": "range", "dose": "range"}, log
        )
        == expected
    )
