"""Tests that sketch-based estimates match exact results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import connect_duckdb
from tillwise.plans import estimates
from tillwise.queries import dashboard
from tillwise.queries.expected_sql import build_expected_sql
from tillwise.session import scoped_settings


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def merged_in_two_steps(spark, monkeypatch):
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 1)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        yield


def get_exact_results(data_dir, query_name):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_expected_sql(query_name)).fetchall()


def assert_close_counts(result, expected):
    """Assert that counts per two-column key are within max(5%, 2) and that zeros match exactly."""
    counts_by_key = {row[:2]: row[2:] for row in result.collect()}
    assert counts_by_key.keys() == {row[:2] for row in expected}
    for row in expected:
        for estimate, count in zip(counts_by_key[row[:2]], row[2:], strict=True):
            assert abs(estimate - count) <= max(0.05 * count, 2) and bool(
                estimate
            ) == bool(count)


def test_sliced_counts(spark, data_dir):
    expected = get_exact_results(data_dir, "exact_sliced_counts")
    result = dashboard.approx_sliced_counts(spark, data_dir)
    assert_close_counts(result, expected)
    assert {row[:3] for row in result.collect()} == {row[:3] for row in expected}


def test_rolling_customers(spark, data_dir):
    expected = get_exact_results(data_dir, "exact_rolling_customers")
    assert_close_counts(dashboard.approx_rolling_customers(spark, data_dir), expected)


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    fact_df = pd.read_parquet(f"{data_dir}/fact_sales_line.parquet")
    groups = {None: fact_df, **dict(list(fact_df.groupby("country")))}
    rows = dashboard.approx_numeric_profile(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 3 * len(groups)
    for country, column, count, *percentiles in rows:
        values = np.sort(groups[country][column].astype(float))
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = values.searchsorted(estimate) + 1
            max_rank = values.searchsorted(estimate, "right")
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_rfm_quartile_boundaries_are_within_tolerance(spark, data_dir):
    result = dashboard.approx_rfm_scores(spark, data_dir)
    scores = pd.DataFrame(result.collect(), columns=result.columns)
    exact_measures = get_exact_results(data_dir, "exact_rfm_measures")
    assert sorted(row[:4] for row in scores.itertuples(index=False)) == sorted(
        exact_measures
    )
    quartiles = {
        "recency_days": 5 - scores.r_score,
        "frequency": scores.f_score,
        "monetary_gbp": scores.m_score,
    }
    for measure, quartile in quartiles.items():
        values = scores[measure].astype(float)
        cdf_lower = (values.rank(method="min") - 1) / len(values)
        cdf_upper = values.rank(method="max") / len(values)
        assert (
            (cdf_lower <= quartile / 4 + 0.01)
            & (cdf_upper >= (quartile - 1) / 4 - 0.01)
        ).all()
        assert quartile.groupby(values).nunique().max() == 1
        assert quartile.groupby(values).max().is_monotonic_increasing


def test_heavy_hitters(spark, data_dir):
    exact_counts = dict(get_exact_results(data_dir, "exact_product_lines"))
    exact_total = sum(exact_counts.values())
    heavy_hitters = dashboard.heavy_hitter_products(spark, data_dir).collect()
    assert {row[0] for row in heavy_hitters} >= {
        code for code, n in exact_counts.items() if n >= 0.005 * exact_total
    }
    for code, estimate, total_lines in heavy_hitters:
        assert total_lines == exact_total and exact_counts[code] >= 0.004 * exact_total
        assert abs(estimate - exact_counts[code]) <= 0.001 * exact_total + 1


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    lines_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        """CASE WHEN id % 1000 < 5 THEN 'HEAVY'
                WHEN id % 10000 BETWEEN 100 AND 138 THEN 'NEARLY'
                ELSE string(id) END AS product_code""",
        "1 AS quantity",
        "true AS revenue_eligible",
    )
    [(code, estimate, _)] = estimates.find_heavy_hitters(lines_df).collect()
    assert code == "HEAVY" and abs(estimate - 5_000) <= 1_000
