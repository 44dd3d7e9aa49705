"""Run each streaming job on two batches, deleting checkpoint commits in between to force a replay."""

import shutil
from datetime import UTC, datetime, timedelta

import pytest

from facetry.cli import main
from facetry.operators.changes import ChangeFeed
from facetry.operators.facets import Facet
from facetry.release.changing_table import MergeOnReadTable
from facetry.streaming.datasets import AppendOnlyDataset, merge_change_stream
from facetry.streaming.facets import StreamingFacets
from facetry.streaming.requests import FilterUsage, LocationFeatureCounts
from facetry.streaming.runner import read_parquet_stream
from tests.support import to_multiset, make_df, settings

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batches(schema, batches, start_stream, crash=True):
        for batch_id, rows in enumerate(batches):
            # Simulate a crash between the batch write and the checkpoint commit to force a replay.
            for commit in tmp_path.glob("job/**/progress/commits/*") if crash else []:
                commit.unlink()
            make_df(spark, schema, rows).coalesce(1).write.parquet(
                f"{tmp_path}/inbox/{batch_id}"
            )
            queries = start_stream(
                read_parquet_stream(spark, f"{tmp_path}/inbox", schema)
            )
            for query in queries if isinstance(queries, list) else [queries]:
                assert query.awaitTermination(120)

    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        yield run_batches


def test_rows_are_appended_exactly_once(spark, deliver, folder):
    dataset = AppendOnlyDataset(spark, folder)
    batches = [[(1,), (1,)], [(1,), (None,)]]
    deliver("n int", batches, lambda df: dataset.start(df, [("m", "-n")]))
    assert to_multiset(dataset.read()) == to_multiset([(1, -1)] * 3 + [(None, None)])


def test_facet_counts_update_incrementally(spark, deliver, folder):
    facets = [Facet("name", "lower(name)"), Facet("n")]
    batches = [[("A", n) for n in range(60)], [("A", 60), ("", 0), (None, None)]]
    schema = "name string, n int"
    deliver(
        schema, batches, lambda df: StreamingFacets(spark, folder).start(df, facets)
    )
    expected = [("name", "A", "a", 61, False), ("name", "", "", 1, False)]
    expected += [("n", str(n), str(n), 1 + (n == 0), True) for n in range(61)]
    assert to_multiset(StreamingFacets(spark, folder).read()) == to_multiset(expected)


@pytest.mark.parametrize("batches_per_snapshot", [1, 100])
def test_late_changes_do_not_overwrite_newer_changes(
    spark, deliver, folder, batches_per_snapshot
):
    table = MergeOnReadTable(spark, folder, ChangeFeed("key", order=("at",)))
    table.create(make_df(spark, "key int, text string", [(1, "a"), (2, "b"), (3, "c")]))
    deliver(
        "key int, text string, at int, is_delete boolean",
        [
            [(1, "new", 5, False), (2, None, 5, True)],
            [
                (1, "old", 4, False),
                (2, "back", 4, False),
                (4, None, 1, False),
                (4, None, 1, False),
            ],
        ],
        lambda changes_df: merge_change_stream(
            table, changes_df, batches_per_snapshot=batches_per_snapshot
        ),
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "new", 5), (3, "c", None), (4, None, 1)]
    )


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_feature_counts_are_deduplicated_by_request_and_location(
    spark, deliver, folder, horizon, monkeypatch
):
    monkeypatch.setattr("facetry.streaming.requests.FEATURES_PER_SHELF", 1)
    feature_rows = [(region, 1, 5, "+") for region in "aabcd"]
    features_df = make_df(
        spark, "region string, start bigint, end bigint, strand string", feature_rows
    )
    deliver(
        "request_id int, received_at timestamp, terms array<string>",
        [
            [(1, NOON, ["a:5-9", "a:5-9", None, "?"])],
            [(1, NOON, ["a:5-9", "a:5-9:-"]), (2, NOON, ["a:5-9"]), (3, NOON, None)],
        ],
        lambda log_df: LocationFeatureCounts(spark, folder).start(
            log_df, features_df, horizon=horizon
        ),
    )
    expected = [(1, "a:5-9", 2), (1, "?", None), (1, "a:5-9:-", 0), (2, "a:5-9", 2)]
    assert to_multiset(LocationFeatureCounts(spark, folder).read()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_usage_counts_requests_per_utc_hour(spark, deliver, folder, horizon):
    def make_log_row(request_id, minute, delay_hours=0.0, filter_id="f"):
        requested_at = NOON + timedelta(minutes=minute)
        return (
            request_id,
            requested_at,
            requested_at + timedelta(hours=delay_hours),
            "v",
            filter_id,
        )

    usage = FilterUsage(spark, folder)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        deliver(
            "request_id int, requested_at timestamp, received_at timestamp,"
            " view_id string, filter_id string",
            [
                [make_log_row(1, 0), make_log_row(2, 60), make_log_row(3, 0, 6.001)],
                [
                    make_log_row(1, 0, 1),
                    make_log_row(4, 59, 6),
                    make_log_row(5, 0, filter_id=None),
                ],
            ],
            lambda log_df: usage.start(log_df, horizon=horizon),
        )
    assert to_multiset(usage.read()) == to_multiset(
        [(NOON, "v", "f", 2), (NOON + timedelta(hours=1), "v", "f", 1)]
    )
    assert [row.request_id for row in usage.too_late.read().collect()] == [3]


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_batch_writes_only_affected_hours_regardless_of_age(
    spark, deliver, folder, horizon
):
    old_ts = NOON - timedelta(days=30)
    usage = FilterUsage(spark, folder)
    timestamps = [NOON, NOON, old_ts]
    deliver(
        "request_id int, requested_at timestamp, received_at timestamp,"
        " view_id string, filter_id string",
        [[(request_id, ts, ts, "v", "f")] for request_id, ts in enumerate(timestamps)],
        lambda log_df: usage.start(log_df, horizon=horizon),
        crash=False,
    )
    assert to_multiset(usage.updates.latest()) == to_multiset([(old_ts, "v", "f", 1)])
    assert to_multiset(usage.read()) == to_multiset(
        [(NOON, "v", "f", 2), (old_ts, "v", "f", 1)]
    )


def test_cli_ingests_inbox_files_incrementally(
    spark, typical_dir, tmp_path, folder, capsys
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    args = ["run", "append_elements", typical_dir, folder]
    assert main(args) == 1 and "needs --inbox" in capsys.readouterr().err
    for name in ("monday", "tuesday"):
        shutil.copyfile(f"{typical_dir}/genotypes.parquet", inbox / f"{name}.parquet")
        assert main([*args, "--inbox", str(inbox)]) == 0
    assert (
        f"has {spark.read.parquet(str(inbox)).count()} rows" in capsys.readouterr().out
    )
