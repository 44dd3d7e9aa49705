"""Compare the results of approximate and predictive jobs with exact values."""

import pytest
from pyspark.sql import functions as F

from facetry.plans import facets, portal, resistance
from facetry.plans.sql import load_sql
from facetry.resistance.model import ResistanceModel, build_cases_with_evidence
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def data_dir(request, data_root):
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    return request.getfixturevalue(request.param)


def test_approx_cardinality_is_within_five_percent(spark, data_dir):
    conn = connect_duckdb(data_dir)
    actual = facets.approx_facet_cardinality(spark, data_dir).collect()
    text_columns = conn.sql(
        "SELECT table_name, column_name FROM information_schema.columns"
        " WHERE data_type = 'VARCHAR' AND table_name IN ('phenotypes', 'genotypes', 'genes')"
    )
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        text_columns.fetchall()
    )
    for table, column, non_null_count, estimate, status in actual:
        counts = conn.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((exact_non_null, exact_distinct),) = counts.fetchall()
        assert non_null_count == exact_non_null
        assert abs(estimate - exact_distinct) <= max(2, 0.05 * exact_distinct)
        assert status == (
            "empty" if not exact_non_null else "too_many" if estimate > 60 else "ok"
        )


def test_approx_sample_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT facet, value, coalesce(origin, 'all'), count(*), count(DISTINCT biosample_id)
        FROM ({load_sql("_shared_facet_cells")}) WHERE biosample_id IS NOT NULL
        GROUP BY facet, value, ROLLUP (origin)"""
    )
    expected = {row[:4]: row[4] for row in exact.fetchall()}
    estimates_df = facets.approx_facet_sample_counts(spark, data_dir)
    actual = {row[:4]: row[4] for row in estimates_df.collect()}
    assert actual.keys() == expected.keys()
    assert all(abs(actual[key] - n) <= max(2, 0.05 * n) for key, n in expected.items())


def test_approx_frequent_values_include_all_heavy_hitters(spark, data_dir):
    counts_sql = load_sql("_long_facet_counts")
    exact = connect_duckdb(data_dir).sql(
        f"SELECT *, sum(row_count) OVER (PARTITION BY facet) FROM ({counts_sql})"
    )
    actual = {
        row[:2]: row for row in facets.approx_frequent_values(spark, data_dir).collect()
    }
    for facet, value, count, total in exact.fetchall():
        if row := actual.pop((facet, value), None):
            assert row.filled_count == total
            assert count >= 0.005 * total and abs(row.estimate - count) <= 0.005 * total
        else:
            assert count < 0.01 * total
    assert not actual


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT measure, list(value) FROM ({load_sql('_slider_values')}) GROUP BY measure"
    )
    values_by_measure = dict(exact.fetchall())
    actual = facets.approx_range_quantiles(spark, data_dir).collect()
    assert len(actual) == len(values_by_measure) * len(facets.SLIDER_PERCENTS)
    for measure, percent, count, estimate in actual:
        values = values_by_measure[measure]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percent / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percent / 100 - 0.005) * count - 1
        )


def test_model_outperforms_baseline_on_holdout_set(spark, data_dir):
    holdout = connect_duckdb(data_dir).sql(
        f"""SELECT biosample_id, antibiotic_ontology, resistant, coalesce(
            avg(resistant::INT) FILTER (right(biosample_id, 1) NOT IN ('3', '7'))
                OVER (PARTITION BY antibiotic_ontology, detected), 0.5)
        FROM ({load_sql("_cases")}) QUALIFY right(biosample_id, 1) IN ('3', '7')"""
    )
    baseline = holdout.fetchall()
    predictions = resistance.predict_resistance(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        row[:3] for row in baseline
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    if len(predictions) >= 500:
        squared_errors = [
            sum((row[2] - row[3]) ** 2 for row in rows)
            for rows in (predictions, baseline)
        ]
        assert squared_errors[0] <= 0.85 * squared_errors[1]


def test_holdout_labels_do_not_leak_into_model(spark, typical_dir, tmp_path):
    conn = connect_duckdb(typical_dir)
    conn.execute(f"COPY genotypes TO '{tmp_path}/genotypes.parquet'")
    conn.execute(
        f"""COPY (SELECT * REPLACE (CASE
            WHEN right(biosample_id, 1) NOT IN ('3', '7') THEN resistance_phenotype
            WHEN resistance_phenotype = 'resistant' THEN 'susceptible'
            WHEN resistance_phenotype = 'susceptible' THEN 'resistant'
            END AS resistance_phenotype) FROM phenotypes) TO '{tmp_path}/phenotypes.parquet'"""
    )
    original_predictions, flipped_label_predictions = (
        to_multiset(resistance.predict_resistance(spark, input_dir).drop("resistant"))
        for input_dir in (typical_dir, str(tmp_path))
    )
    assert original_predictions == flipped_label_predictions


def test_error_report_matches_predictions(spark, typical_dir, tmp_path):
    predictions = resistance.predict_resistance(
        spark, typical_dir, str(tmp_path)
    ).collect()
    [report] = spark.read.parquet(str(tmp_path / "held_out_errors.parquet")).collect()
    brier_score = sum(
        (row.probability - row.resistant) ** 2 for row in predictions
    ) / len(predictions)
    assert (report.cases, report.model) == (
        len(predictions),
        pytest.approx(brier_score),
    )
    assert 0 < report.baseline < 1


def test_model_outperforms_baseline_on_validation_split(spark, data_root):
    tables = portal.read_tables(
        spark, str(data_root / "sf0.1"), "phenotypes", "genotypes"
    )
    is_training = ~F.right("biosample_id", F.lit(1)).isin(
        *resistance.HOLDOUT_ID_SUFFIXES
    )
    training_df = build_cases_with_evidence(*tables.values()).filter(is_training)
    in_fit_split = F.crc32("biosample_id") % 4 != 0
    errors = (
        ResistanceModel(training_df.filter(in_fit_split))
        .errors(training_df.filter(~in_fit_split))
        .first()
    )
    assert errors.model <= 0.85 * errors.baseline
