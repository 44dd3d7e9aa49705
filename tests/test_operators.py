"""Compare the generic operators with brute-force results, with large-input code paths enabled."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from facetry.errors import ConstraintError
from facetry.operators import facets, quality, ranges, skew
from facetry.operators.components import find_component_roots
from facetry.operators.hierarchy import build_lineages
from facetry.operators.intervals import (
    Span,
    count_overlaps,
    merge_overlaps,
    overlap_join,
)
from facetry.operators.ordering import OrderedRows, add_row_numbers, top_per_group
from facetry.operators.sizing import prefilter
from facetry.operators.skew import lookup_join, skew_join
from tests.support import to_multiset, make_df, physical_plan, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_keyed_df(spark, value_column, keys):
    return make_df(
        spark, f"key int, {value_column} int", [(key, n) for n, key in enumerate(keys)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = make_keyed_df(
        spark, "a", [1] * 200 + [2] * 100 + [None] * 100 + list(range(30))
    )
    lookup_df = make_keyed_df(spark, "b", [1, 3, 3, 4, None])
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(spark, how):
    left = make_keyed_df(
        spark, "a", [1] * 60 + [2] * 2 + [3] * 40 + [5] * 30 + [None] * 30
    )
    right = make_keyed_df(
        spark, "b", [1] * 2 + [2] * 60 + [3] * 40 + [6] * 30 + [None] * 30
    )
    assert to_multiset(skew_join(left, right, ["key"], how)) == to_multiset(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("large_first", [True, False])
def test_skew_join_filters_unmatched_rows_before_shuffle(
    spark, monkeypatch, large_first
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 50)
    sides = [
        make_keyed_df(spark, "a", [1] * 40 + list(range(300))),
        make_keyed_df(spark, "b", [1, 1, 7, None]),
    ]
    left, right = sides if large_first else reversed(sides)
    joined_df = skew_join(left, right, ["key"])
    assert "LeftSemi" in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(left.join(right, "key"))


def test_hot_key_is_distributed_across_partitions(spark):
    df = make_keyed_df(spark, "a", [1] * 2000)
    lookup_df = make_keyed_df(spark, "b", [1])
    assert largest_task_share(df.join(lookup_df, "key")) == 1
    assert largest_task_share(lookup_join(df, lookup_df, ["key"], "left")) < 0.4
    assert largest_task_share(skew_join(lookup_df, df, ["key"])) < 0.4


def test_skew_join_distributes_duplicate_rows_from_single_partition(spark):
    duplicates_df = spark.range(400, numPartitions=1).select(F.lit(1).alias("key"))
    joined_df = skew_join(duplicates_df, make_keyed_df(spark, "b", [1] * 200), ["key"])
    assert joined_df.count() == 80_000 and largest_task_share(joined_df) < 0.4


def test_skew_stats_include_heavy_keys_beyond_hot_key_limit(spark):
    df = spark.range(12_000 * 20).select((F.col("id") % 12_000).alias("key"))
    key_stats = skew._SkewJoin(df, df, ["key"]).census(count_right=True)
    assert (key_stats.left, key_stats.right, key_stats.work) == (
        240_000,
        240_000,
        12_000 * 400,
    )


def test_exploded_rows_are_counted_before_broadcast(spark):
    terms_df = spark.range(50).select(
        F.explode(F.sequence("id", F.col("id") + 100_000)).alias("key")
    )
    df = spark.range(10**7).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert prefilter(df, terms_df, ["key"]) is df
        assert "Broadcast" not in physical_plan(lookup_join(df, terms_df, ["key"]))
        assert "Broadcast" in physical_plan(prefilter(df, terms_df.limit(9), ["key"]))


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(1)
    group_sizes = {"a": 300, None: 40}
    groups = {
        group: [rng.randint(-9, 9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, i, x) for group, values in groups.items() for i, x in enumerate(values)
    ]
    ordered = OrderedRows.by(
        make_df(spark, "g string, at int, x int", rows[::-1]), ["at"], ["g"]
    )
    actual_df = (
        ordered.running_sum(total=F.col("x")).previous_max(peak=F.col("total")).rows
    )
    expected = []
    for group, values in groups.items():
        totals = list(accumulate(values))
        for i, x in enumerate(values):
            expected.append((group, i, x, totals[i], max(totals[:i], default=None)))
    assert to_multiset(actual_df) == to_multiset(expected)


def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(F.lit(1).alias("x"))
    numbered_df = add_row_numbers(duplicates_df, ["x"], "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 4001))
    assert largest_task_share(numbered_df) <= 0.5


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_returns_ranked_top_k_rows(spark, count):
    df = spark.range(4000).withColumn("g", F.col("id") % 2)
    top_df = top_per_group(df, ["g"], ["id"], count, "place")
    assert to_multiset(top_df) == to_multiset(
        (n, n % 2, n // 2 + 1) for n in range(2 * count)
    )


def random_intervals(seed, count):
    rng = random.Random(seed)

    def sample_position():
        boundary = rng.choice(
            [0, 2**14, 2**20, 2**26, 2**33, -(2**20), 2**63 - 9, -(2**63) + 9]
        )
        return boundary + rng.randint(-8, 8)

    rows = []
    for _ in range(count):
        start = sample_position()
        end = sample_position() if rng.random() < 0.4 else start + rng.randint(-6, 9)
        end = max(-(2**63), min(end, 2**63 - 1))
        rows.append((rng.choice("aab"), start, end, rng.choice(["+", "-", None])))
    return rows


def intervals_overlap(a, b):
    return None not in a[:3] + b[:3] and a[0] == b[0] and a[1] <= b[2] and a[2] >= b[1]


INTERVAL_SCHEMA = "region string, start bigint, end bigint, strand string"
FEATURES = random_intervals(1, 200) + [("a", 0, 5, "+")] * 30
FEATURES += [(None, 0, 5, "+"), ("a", None, 5, "+")]


@pytest.mark.parametrize("pairs_per_row", ["0", "1000"])
def test_overlap_join_returns_each_pair_once(spark, pairs_per_row):
    right_rows = random_intervals(2, 150)
    right = make_df(spark, INTERVAL_SCHEMA, right_rows).toDF(
        "region", "first", "last", "side"
    )
    left = make_df(spark, INTERVAL_SCHEMA, FEATURES)
    with settings(spark, {skew.PAIRS_PER_ROW_SETTING: pairs_per_row}):
        actual_df = overlap_join(left, Span(), right, Span("first", "last"))
    assert ("_cell" in physical_plan(actual_df)) == (pairs_per_row == "0")
    assert to_multiset(actual_df) == to_multiset(
        a + b[1:] for a in FEATURES for b in right_rows if intervals_overlap(a, b)
    )


@pytest.mark.parametrize("pairs_per_row", ["0", "1000"])
def test_count_overlaps_handles_reversed_intervals(spark, pairs_per_row):
    windows = sorted(set(random_intervals(3, 200)), key=repr) + [("c", 1, 2, None)]
    features_df = make_df(spark, INTERVAL_SCHEMA, FEATURES).withColumn("n", F.lit(2))
    with settings(spark, {skew.PAIRS_PER_ROW_SETTING: pairs_per_row}):
        actual_df = count_overlaps(
            features_df, make_df(spark, INTERVAL_SCHEMA, windows), ["n"]
        )
    assert ("Window" in physical_plan(actual_df)) == (pairs_per_row == "0")
    assert to_multiset(actual_df) == to_multiset(
        (
            *w,
            sum(
                2 for f in FEATURES if intervals_overlap(f, w) and w[3] in (None, f[3])
            ),
        )
        for w in windows
    )


def test_count_overlaps_uses_grid_join_for_hot_region_with_few_overlaps(spark):
    spans = [("a", n * 100_000, n * 100_000 + 9, None) for n in range(300)]
    intervals_df = make_df(spark, INTERVAL_SCHEMA, spans)
    with settings(spark, {skew.PAIRS_PER_ROW_SETTING: "5"}):
        actual_df = count_overlaps(
            intervals_df.withColumn("n", F.lit(1)), intervals_df, ["n"]
        )
    assert "_cell" in physical_plan(actual_df) and "Window" not in physical_plan(
        actual_df
    )
    assert to_multiset(actual_df) == to_multiset((*span, 1) for span in spans)


def test_overlapping_intervals_are_merged_across_partitions(spark):
    rng = random.Random(1)
    starts = [rng.randrange(3000) for _ in range(400)] + [1500] * 200
    spans = [(start, start + rng.choice([0, 1, 5, 9])) for start in starts] + [
        (100, 900)
    ]
    loci = []
    for start, end in sorted(spans):
        if loci and start <= loci[-1][2]:
            loci[-1] = ("a", loci[-1][1], max(end, loci[-1][2]), loci[-1][3] + 1)
        else:
            loci.append(("a", start, end, 1))
    df = make_df(
        spark, INTERVAL_SCHEMA, [("a", *span, None) for span in spans]
    ).repartition(8)
    assert to_multiset(merge_overlaps(df, Span(), {"n": F.count("*")})) == to_multiset(
        loci
    )


@pytest.mark.parametrize(
    "partitioning",
    [
        {},
        {"spark.sql.adaptive.enabled": "false"},
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500"},
    ],
)
def test_finds_connected_components_of_long_paths_and_star_graphs(spark, partitioning):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    components = [list(range(200)), shuffled_nodes]
    edges = [pair for chain in components for pair in zip(chain, chain[1:])]
    edges += [(2500, node) for node in range(2000, 2200)] + [
        (7, 7),
        (9000, 9000),
        (1, 0),
    ]
    components.append([2500, *range(2000, 2200)])
    with settings(spark, partitioning):
        actual_df = find_component_roots(make_df(spark, "a int, b int", edges))
    assert to_multiset(actual_df) == to_multiset(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


def test_lineages_stop_at_roots_missing_parents_and_cycles(spark):
    nodes = [
        (1, None, "r"),
        (2, 1, None),
        (3, 2, "x"),
        (4, 4, "s"),
        (5, 4, "y"),
        (6, 99, "g"),
    ]
    nodes += [(7, 8, "c"), (8, 7, "d"), (9, 7, "t")]
    assert to_multiset(
        build_lineages(make_df(spark, "id int, parent int, name string", nodes))
    ) == to_multiset(
        [
            (1, [1], [], "rooted"),
            (2, [2, 1], ["r"], "rooted"),
            (3, [3, 2, 1], ["r"], "rooted"),
            (4, [4], [], "rooted"),
            (5, [5, 4], ["s"], "rooted"),
            (6, [6], [], "broken"),
            (7, [7, 8], ["d"], "cyclic"),
            (8, [8, 7], ["c"], "cyclic"),
            (9, [9, 7, 8], ["d", "c"], "cyclic"),
        ]
    )


def test_facet_values_are_sorted_by_native_type(spark):
    df = make_df(
        spark,
        "`a.b` string, big bigint, price decimal(5,2), day date, note string",
        [
            ("10", 2**60 + 1, Decimal("10.50"), date(2020, 1, 2), None),
            ("9", 2**60, Decimal("9.00"), date(2019, 5, 5), "z"),
            ("9", -3, None, None, "a"),
        ],
    )
    facet_specs = [facets.Facet(name) for name in ("a.b", "big", "price", "day")]
    facet_specs += [
        facets.Facet("noted", "note", "a.b"),
        facets.Facet("down", "-big", "big"),
    ]
    values_df = facets.aggregate_facet_values(df, facet_specs)
    values_by_facet = {}
    for row in facets.rank_values(values_df).orderBy("value_rank").collect():
        values_by_facet.setdefault(row.facet, []).append(
            row.label if row.facet == "noted" else row.value
        )
    assert values_by_facet == {
        "a.b": ["10", "9"],
        "big": ["-3", str(2**60), str(2**60 + 1)],
        "down": [str(2**60 + 1), str(2**60), "-3"],
        "price": ["9.00", "10.50"],
        "day": ["2019-05-05", "2020-01-02"],
        "noted": ["a", "z", None],
    }


def test_facet_aggregation_uses_single_column_pruned_scan(spark, typical_dir):
    phenotypes_df = spark.read.parquet(f"{typical_dir}/phenotypes.parquet")
    facet_specs = [facets.Facet("genus"), facets.Facet("collection_year")]
    plan = physical_plan(facets.aggregate_facet_values(phenotypes_df, facet_specs))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "ReadSchema: struct<genus:string,collection_year:int>" in plan


def test_histogram_is_exact_over_full_bigint_range(spark):
    numbers = [-(2**63), -1, 0, 2**63 - 1]
    values_df = make_df(
        spark, "measure string, value bigint", [("m", number) for number in numbers]
    )
    expected = [("m", 0, 2, -(2**63), -1), ("m", 1, 2, 0, 2**63 - 1)]
    assert to_multiset(ranges.compute_histogram(values_df, buckets=2)) == to_multiset(
        expected
    )


def test_all_constraint_violations_are_reported(spark):
    tables = {
        "parent": make_df(
            spark, "key int, name string", [(1, "a"), (1, "b"), (2, None)]
        ),
        "child": make_df(
            spark, "key int, note string", [(1, None), (3, "x"), (3, "y")]
        ),
    }
    constraints = {
        "parent": quality.Constraints(unique=[["key"], ["key", "name"]]),
        "child": quality.Constraints(references={"key": "parent"}, optional=["note"]),
    }
    assert to_multiset(quality.find_violations(tables, constraints)) == to_multiset(
        [
            ("duplicate", "parent", '{"key":1}', 2),
            ("null", "parent", "name", 1),
            ("orphan", "child", '{"key":3}', 2),
        ]
    )
    with pytest.raises(ConstraintError, match="orphan child"):
        quality.enforce_constraints(tables, constraints)
    quality.enforce_constraints({"child": tables["child"]}, constraints)


def test_lookup_join_supports_struct_keys_with_non_nullable_fields(spark, as_if_large):
    df = spark.range(600).select(
        F.struct(F.least("id", F.lit(2)).alias("part")).alias("key")
    )
    lookup_df = spark.range(1, 3).select(
        F.struct(F.col("id").alias("part")).alias("key"), "id"
    )
    counts_df = lookup_join(df, lookup_df, ["key"], "left").groupBy("id").count()
    assert to_multiset(counts_df) == to_multiset([(None, 1), (1, 1), (2, 598)])
