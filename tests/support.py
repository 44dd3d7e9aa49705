"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from facetry.frames import literal_frame
from facetry.operators.skew import PAIRS_PER_ROW_SETTING, ROWS_PER_KEY_SETTING

# Force the large-data code paths: disable automatic broadcast joins and partition coalescing,
# lower the hot-key threshold, and never generate join pairs just to count them.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_KEY_SETTING: "10",
    PAIRS_PER_ROW_SETTING: "0",
}


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_df(spark, schema, rows):
    return literal_frame(spark, rows, schema)


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}") if value == value else "NaN"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows):
    """Convert a DataFrame or iterable of tuples to a multiset, with lists and structs as tuples."""
    return Counter(
        map(
            _to_hashable,
            rows.toArrow().to_pylist() if hasattr(rows, "toArrow") else rows,
        )
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result, query, data_dir):
    expected = connect_duckdb(data_dir).sql(query)
    assert result.columns == list(expected.columns)
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
