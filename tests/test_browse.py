import csv
import random
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from facetry.browse import view as view_module
from facetry.browse.batch import choices, counts, places, selections
from facetry.browse.export import export_csv, read_export
from facetry.browse.filters import Condition, bind_filter
from facetry.browse.view import SortKey, View
from facetry.config.model import Configuration, FilterDef
from facetry.errors import RequestError
from facetry.functions.locations import feature_bin
from facetry.operators.skew import PAIRS_PER_ROW_SETTING, ROWS_PER_KEY_SETTING
from facetry.plans import searches, views
from facetry.plans.sql import load_sql
from facetry.sources.tables import write_dataset
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    physical_plan,
    settings,
)

LOG_SCHEMA = (
    "request_id int, filter_id string, terms array<string>, low double, high double"
)


@pytest.fixture
def view(spark, awkward_dir):
    config = Configuration.from_tables(spark, awkward_dir)
    return lambda view_id: View.from_config(config, view_id)


def test_view_rejects_invalid_requests(view):
    genes = view("genes")
    invalid_requests = {
        "no view": lambda: view("Genes"),
        "does not offer": lambda: genes.query([Condition("country", ["x"])]),
        "no column": lambda: genes.page(sort=[SortKey("Species")]),
        "cannot be sorted": lambda: genes.page(sort=[SortKey("id")]),
        "is hidden": lambda: genes.page(sort=[SortKey("_bin")]),
        "hidden in": lambda: genes.query(columns=["_bin"]),
        "positive": lambda: genes.page(number=0),
    }
    for message, request in invalid_requests.items():
        with pytest.raises(RequestError, match=message):
            request()


def test_batch_counts_match_single_request_counts(spark, view):
    genes = view("genes")
    requests = [
        [],
        [Condition("id", ["G0", "G5", "nope"])],
        [Condition("id")],
        [Condition("id", [f"G{number}" for number in range(30, 3000)])],
        [Condition("accession_search", ["GN%", "GNM_0", "GNM_00"])],
        [
            Condition("taxonomy_ancestor", ["Faunalia", ""]),
            Condition("transcript_count", low=1.5),
        ],
        [Condition("location", ["chr1:3-1", "chr2:1-999999999:-", "nonsense"])],
        [
            Condition("transcript_count", high=float("nan")),
            Condition("biotype", ["lncRNA"]),
        ],
    ]
    log = [
        (request_id, c.filter_id, list(c.terms), c.low, c.high)
        for request_id, conditions in enumerate(requests)
        for c in conditions or [Condition(None)]
    ]
    expected = [
        (n, len(conditions), genes.query(conditions).count())
        for n, conditions in enumerate(requests)
    ]
    assert to_multiset(
        genes.count_requests(make_df(spark, LOG_SCHEMA, log))
    ) == to_multiset(expected)


def test_filter_on_missing_column_matches_no_rows(view):
    assert view("element_map").query([Condition("symbol_search", [""])]).isEmpty()


def test_ignores_strand_when_no_strand_column_is_configured(spark):
    df = make_df(
        spark, "r string, a string, b string", [("x", "1", "10"), ("x", "n/a", "10")]
    )
    columns = {"region": "r", "start": "a", "end": "b"}
    location_filter = bind_filter(
        FilterDef("at", "location", query_columns=columns), df.schema
    )
    assert (
        df.where(location_filter.predicate(Condition("at", ["x:9-20:+"]))).count() == 1
    )


def test_pruning_with_correct_bins_preserves_all_matches(view):
    genes = view("genes")
    correct_bins = feature_bin(F.col("region_start"), F.col("region_end"))
    binned_view = replace(
        genes, rows=genes.rows.withColumn("_bin", correct_bins), trust_bins=True
    )
    for location in (
        "chr1:131072-131073",
        "chr1:536870912-536870914",
        "chr1:2000000-50",
    ):
        conditions = [Condition("location", [location])]
        assert (
            to_multiset(binned_view.query(conditions))
            == to_multiset(genes.query(conditions))
            != to_multiset([])
        )


def test_request_filters_are_pushed_down(spark, typical_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(views.gene_view_query(spark, typical_dir))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "EqualTo(species" in pushed_filters
        and "StringStartsWith(genome_accession" in pushed_filters
    )
    assert (
        "In(biotype" in pushed_filters
        and "LessThanOrEqual(region_start" in pushed_filters
    )
    assert (
        "GreaterThanOrEqual(transcript_count" in pushed_filters
        and "Exchange" not in plan
    )


def test_trusted_bin_filters_are_pushed_down(spark, typical_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(views.binned_location_query(spark, typical_dir))
    assert "LessThanOrEqual(_bin" in plan.partition("PushedFilters")[2]


@pytest.mark.parametrize("deep", [False, True])
def test_pagination_returns_all_rows_in_order(view, as_if_large, monkeypatch, deep):
    if deep:
        monkeypatch.setattr(view_module, "MAX_TOP_K_POSITION", 0)
    surveillance = view("surveillance")
    sort = [SortKey("collection_year", descending=True)]
    rows = sorted(
        row
        for n in (1, 2, 3, 4)
        for row in surveillance.page([], sort, n, 200).collect()
    )
    assert [row.position for row in rows] == list(range(1, rows[0].total_rows + 1))
    assert to_multiset(row[1:-1] for row in rows) == to_multiset(surveillance.query())
    years = [
        -(2**40) if row.collection_year is None else row.collection_year for row in rows
    ]
    assert years == sorted(years, reverse=True)


def test_export_is_sorted_across_part_files(view, as_if_large, tmp_path):
    surveillance = view("surveillance")
    path = tmp_path / "export"
    export_csv(surveillance, [], str(path), records_per_file=20)
    records = []
    for part_path in sorted(path.glob("*.csv")):
        with open(part_path, newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header[:2] == ["Country", "Collection year"] and len(header) == 5
        records += data_rows
    exported_rows = sorted(read_export(surveillance, str(path)).collect())
    assert records == [
        ["" if value is None else str(value) for value in row[1:]]
        for row in exported_rows
    ]
    assert len(records) == surveillance.rows.count()


def test_counts_with_two_range_filters_and_numeric_strings(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice("ab"), rng.choice([1, 2, 3, None]), rng.choice("129x"))
        for _ in range(200)
    ]
    df = make_df(spark, "kind string, size int, dose string", rows)
    filter_types = {"kind": "select_list", "size": "range", "dose": "range"}
    bounds = [None, 1.0, 2.0]
    log = [
        (
            rng.randrange(40),
            rng.choice(list(filter_types)),
            [rng.choice("abc")],
            *rng.choices(bounds, k=2),
        )
        for _ in range(90)
    ]

    def matches_condition(row, name, terms, low, high):
        value = row[list(filter_types).index(name)]
        if name == "kind":
            return value in terms
        return value not in (None, "x") and (low or 0) <= float(value) <= (high or 99)

    conditions_by_request = {
        request_id: [c[1:] for c in log if c[0] == request_id] for request_id, *_ in log
    }
    expected = [
        (n, sum(all(matches_condition(r, *c) for c in conditions) for r in rows))
        for n, conditions in conditions_by_request.items()
    ]
    filters = [
        bind_filter(FilterDef(name, filter_type), df.schema)
        for name, filter_type in filter_types.items()
    ]
    result = counts.count_requests(df, filters, make_df(spark, LOG_SCHEMA, log))
    assert to_multiset(result.drop("filter_count")) == to_multiset(expected)


def test_counts_are_exact_beyond_fast_path_limits(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(selections, "MAX_COMBINATIONS", 2)
    with settings(spark, {PAIRS_PER_ROW_SETTING: "0"}):
        for job in (
            searches.phenotype_request_counts,
            searches.surveillance_request_counts,
        ):
            assert_matches_sql(
                job(spark, awkward_dir), load_sql(job.__name__), awkward_dir
            )


@pytest.mark.parametrize("pairs_per_row", ["1", "1000"])
def test_counts_are_exact_for_aggregate_and_join_strategies(
    spark, awkward_dir, pairs_per_row
):
    with settings(
        spark, {ROWS_PER_KEY_SETTING: "10", PAIRS_PER_ROW_SETTING: pairs_per_row}
    ):
        result = searches.gene_request_counts(spark, awkward_dir)
    assert_matches_sql(result, load_sql("gene_request_counts"), awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        searches.gene_request_counts,
        searches.phenotype_request_counts,
        searches.serve_request_pages,
    ],
)
def test_requests_split_at_condition_limit_match_reference_sql(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(selections, "MAX_CONDITIONS", 1)
    assert_matches_sql(job(spark, awkward_dir), load_sql(job.__name__), awkward_dir)


def test_view_without_filters_matches_all_rows(spark, view):
    unfiltered_view = view("all_genes")
    result = unfiltered_view.count_requests(
        make_df(spark, LOG_SCHEMA, [(1, "id", ["G1"], None, None)])
    )
    assert result.collect() == [(1, 0, unfiltered_view.rows.count())]


def collect_request_counts(df, filter_defs, log):
    filters = [bind_filter(filter_def, df.schema) for filter_def in filter_defs]
    result = counts.count_requests(
        df, filters, make_df(df.sparkSession, LOG_SCHEMA, log)
    )
    return dict(result.select("request_id", "row_count").collect())


def make_consecutive_genes(spark, count):
    return spark.range(count).selectExpr(
        "'chr1' AS region",
        "10 * id AS region_start",
        "10 * id + 14 AS region_end",
        "'+' AS strand",
        "format_string('%06d', id) AS genome_accession",
    )


def test_wide_multi_location_requests_avoid_join_explosion(spark, monkeypatch):
    pair_counts = []
    for name in ("overlap_join", "overlap_join_if_cheap"):

        def join_spy(*args, original_join=getattr(places, name)):
            pairs = original_join(*args)
            pair_counts.append(0 if pairs is None else pairs.count())
            return pairs

        monkeypatch.setattr(places, name, join_spy)
    log = [
        (n, "location", [f"chr1:{n + 20}-29000", "chr1:1-2"], None, None)
        for n in range(1000)
    ]
    log += [
        (n, "location", [f"chr1:0-{28000 + n}:+"], None, None)
        for n in range(0, 1000, 2)
    ]
    last_gene_by_request = {
        n: 2900 if n % 2 else (28000 + n) // 10 for n in range(1000)
    }
    expected = {n: 1 + last_gene_by_request[n] - (n + 5) // 10 for n in range(1000)}
    assert (
        collect_request_counts(
            make_consecutive_genes(spark, 3000), searches.GENE_FILTERS, log
        )
        == expected
    )
    assert sum(pair_counts) <= 2 * len(log)


def test_scales_to_many_locations_or_prefixes_per_request(spark):
    """Guard against pairwise term comparison, which would take hours at this size."""
    locations = [f"chr1:{20 * n + 6}-{20 * n + 7}" for n in range(100_000)]
    prefixes = [f"{2 * n:06d}" for n in range(200_000)] + ["0000"]
    log = [
        (1, "location", locations, None, None),
        (2, "accession_search", prefixes, None, None),
    ]
    assert collect_request_counts(
        make_consecutive_genes(spark, 3000), searches.GENE_FILTERS, log
    ) == {1: 1500, 2: 1550}


def test_rollups_do_not_replicate_rows_per_filter_set(spark, as_if_large, monkeypatch):
    names, join_input_counts = list("abcdefgh"), []
    df = spark.range(3000).select(
        [F.pmod(F.hash("id", F.lit(n)), 9).alias(n) for n in names]
    )
    filter_sets = [
        filter_set for size in (1, 2, 3, 4) for filter_set in combinations(names, size)
    ]

    def join_spy(input_df, *args, original_join=choices.lookup_join):
        join_input_counts.append(input_df.count())
        return original_join(input_df, *args)

    monkeypatch.setattr(choices, "lookup_join", join_spy)
    log = [
        (n, name, ["1"], None, None)
        for n, filter_set in enumerate(filter_sets)
        for name in filter_set
    ]
    actual = collect_request_counts(
        df, [FilterDef(n, "select_list") for n in names], log
    )
    pandas_df = df.toPandas()
    assert actual == {
        n: (pandas_df[list(filter_set)] == 1).all(axis=1).sum()
        for n, filter_set in enumerate(filter_sets)
    }
    assert len(filter_sets) > 160 and max(join_input_counts) < 7 * len(pandas_df)


def test_view_supports_any_number_of_filters(spark):
    df = spark.range(6).select(
        [(F.col("id") % (n + 1)).alias(f"c{n}") for n in range(70)]
    )
    log = [(1, "c69", ["4", "5"], None, None), (1, "c1", ["0"], None, None)]
    assert collect_request_counts(
        df, [FilterDef(name, "select_list") for name in df.columns], log
    ) == {1: 1}


@pytest.mark.parametrize(
    "kind", ["tinyint", "bigint", "float", "double", "decimal(9,2)"]
)
def test_range_bounds_are_pushed_down_as_column_type(spark, tmp_path, kind):
    df = write_dataset(
        spark.range(-9, 9).select(F.col("id").cast(kind)), str(tmp_path / "n")
    )
    range_filter = bind_filter(FilterDef("id", "range"), df.schema)
    filtered_df = df.where(range_filter.predicate(Condition("id", low=-2.0, high=3.5)))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_filters = physical_plan(filtered_df).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(id,-2" in pushed_filters
        and "LessThanOrEqual(id,3" in pushed_filters
    )
    assert filtered_df.count() == 6
    assert (
        df.where(range_filter.predicate(Condition("id", low=-1e30, high=1e300))).count()
        == 18
    )


def test_date_selection_filter_is_pushed_down(spark, tmp_path):
    dates_df = spark.range(3).selectExpr("date_add(DATE '2024-02-28', int(id)) AS day")
    df = write_dataset(dates_df, str(tmp_path / "days"))
    date_filter = bind_filter(FilterDef("day", "select_list"), df.schema)
    filtered_df = df.where(date_filter.predicate(Condition("day", ["2024-02-29"])))
    assert (
        "EqualTo(day,2024-02-29)" in physical_plan(filtered_df)
        and filtered_df.count() == 1
    )
