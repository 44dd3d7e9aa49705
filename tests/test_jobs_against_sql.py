"""Compare each deterministic job with its reference SQL on typical, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from facetry.plans import all_jobs
from facetry.plans.sql import load_sql, list_sql_jobs
from facetry.sources.scratch import temporary_scratch
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    physical_plan,
    settings,
)

JOBS = all_jobs()

# Maps each input data fixture to the Spark settings to run it with.
INPUTS = {"typical_dir": {}, "awkward_dir": LARGE_DATA_SETTINGS, "empty_dir": {}}


def assert_scalable(df):
    plan = physical_plan(df)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan


def compare(spark, name, data_dir):
    with temporary_scratch(spark):
        actual_df = JOBS[name](spark, data_dir)
        assert_matches_sql(actual_df, load_sql(name), data_dir)
    assert_scalable(actual_df)


@pytest.fixture(scope="module")
def checked_writes():
    """Run ``assert_scalable`` on every intermediate DataFrame that a job writes to Parquet."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module", params=INPUTS)
def comparisons(request, session, checked_writes):
    """Run the selected comparisons for one input concurrently, as small jobs leave cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    with settings(session, INPUTS[request.param]), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, session, name, data_dir) for name in job_names
        }


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
