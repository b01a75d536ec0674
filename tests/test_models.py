"""Tests that models beat simple baselines on holdout data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    make_fact_df,
    make_fact_line,
    make_df,
    read_rows,
    write_data_dir,
)
from tests.compare import assert_rows_equal
from tillwise.models.clusters import FEATURE_COLUMNS, CustomerClusters
from tillwise.models.customer_value import (
    RepeatModel,
    SpendModel,
    build_customer_snapshots,
)
from tillwise.models.demand import forecast_demand
from tillwise.models.recommendations import PRIOR_PEERS, recommend_products
from tillwise.queries import predictions
from tillwise.schemas import FACT_TABLE
from tillwise.sources.tables import read_table


def table(df, index_column):
    return (
        pd.DataFrame(df.collect(), columns=df.columns)
        .set_index(index_column)
        .sort_index()
    )


def split_purchases_by_period(data_dir, holdout_days):
    """Return all pre-holdout purchases, prior-period purchases and holdout purchases."""
    fact_pdf = pd.DataFrame(read_rows(data_dir, FACT_TABLE), dtype=object)
    invoice_date = pd.to_datetime(fact_pdf.invoice_at).dt.normalize()
    age_days = (invoice_date.max() - invoice_date).dt.days
    is_purchase = fact_pdf.revenue_eligible & (fact_pdf.quantity > 0)
    period_masks = (
        age_days >= holdout_days,
        age_days.between(holdout_days, 2 * holdout_days - 1),
        age_days < holdout_days,
    )
    return (fact_pdf[is_purchase & mask] for mask in period_masks)


def sums(lines_pdf, column, reference_pdf):
    return (
        lines_pdf.groupby(reference_pdf.index.name)[column]
        .sum()
        .reindex(reference_pdf.index, fill_value=0)
        .tolist()
    )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repeat_purchase_model_beats_frequency_baseline(spark, medium_data, tmp_path):
    predictions_df = predictions.repeat_purchase_model(
        spark, medium_data, str(tmp_path)
    )
    result_pdf = table(predictions_df, "customer_id")
    train_pdf, _, holdout_pdf = split_purchases_by_period(medium_data, 90)
    labels = result_pdf.bought_again
    assert dict(result_pdf.frequency) == dict(
        train_pdf.groupby("customer_id").invoice_no.nunique()
    )
    assert labels.tolist() == result_pdf.index.isin(holdout_pdf.customer_id).tolist()
    assert ((result_pdf.probability - labels) ** 2).mean() <= 0.9 * labels.var(ddof=0)
    baseline_auc = compute_roc_auc(result_pdf.frequency, labels)
    assert compute_roc_auc(result_pdf.probability, labels) > baseline_auc

    loaded_model = RepeatModel.load(spark, str(tmp_path), "repeat_model")
    assert_rows_equal(
        loaded_model.predict(
            build_customer_snapshots(read_table(spark, medium_data, FACT_TABLE))
        ),
        predictions_df,
    )


def test_spend_forecast_tracks_actual_ranking_and_total(spark, medium_data):
    result_pdf = table(
        predictions.customer_spend_forecast(spark, medium_data), "customer_id"
    )
    _, prior_pdf, holdout_pdf = split_purchases_by_period(medium_data, 90)
    assert result_pdf.prior_spend_gbp.tolist() == sums(
        prior_pdf, "line_revenue_gbp", result_pdf
    )
    assert result_pdf.actual_spend_gbp.tolist() == sums(
        holdout_pdf, "line_revenue_gbp", result_pdf
    )
    predicted = result_pdf.predicted_spend_gbp
    actual = result_pdf.actual_spend_gbp.astype(float)
    assert predicted.rank().corr(actual.rank()) >= 0.3
    assert 0.5 <= predicted.sum() / actual.sum() <= 2


def test_demand_forecast_beats_prior_period_baseline(spark, medium_data):
    result_pdf = table(
        predictions.product_demand_forecast(spark, medium_data), "product_code"
    )
    train_pdf, prior_pdf, holdout_pdf = split_purchases_by_period(medium_data, 28)
    assert set(result_pdf.index) == set(train_pdf.product_code)
    assert result_pdf.prior_units.tolist() == sums(prior_pdf, "quantity", result_pdf)
    assert result_pdf.actual_units.tolist() == sums(holdout_pdf, "quantity", result_pdf)
    absolute_errors = result_pdf.sub(result_pdf.actual_units, axis=0).abs().sum()
    assert absolute_errors.forecast_units < absolute_errors.prior_units
    assert result_pdf.forecast_units.sum() >= result_pdf.actual_units.sum() / 2


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_recommendations_match_brute_force_ranking(
    spark, like_a_cluster, request, data
):
    data_dir = request.getfixturevalue(data)
    train_pdf, _, holdout_pdf = split_purchases_by_period(data_dir, 90)
    purchase_counts = {
        customer_id: Counter(lines_pdf.product_code)
        for customer_id, lines_pdf in train_pdf.groupby("customer_id")
    }
    top_product = {
        customer_id: min(counts, key=lambda code: (-counts[code], code))
        for customer_id, counts in purchase_counts.items()
    }
    buyer_counts = Counter(
        code for counts in purchase_counts.values() for code in counts
    )
    peer_counts = Counter(
        (top_product[customer_id], code)
        for customer_id, counts in purchase_counts.items()
        for code in counts
    )
    catalogue = sorted(buyer_counts)

    def recommend_top_ten(score_fn):
        return [
            (customer_id, rank, code)
            for customer_id, counts in purchase_counts.items()
            for rank, code in enumerate(
                sorted(
                    (c for c in catalogue if c not in counts),
                    key=lambda c: -score_fn(customer_id, c),
                )[:10],
                1,
            )
        ]

    expected = recommend_top_ten(
        lambda customer_id, code: peer_counts[top_product[customer_id], code]
        + buyer_counts[code] * PRIOR_PEERS / len(purchase_counts)
    )
    holdout_pairs = set(zip(holdout_pdf.customer_id, holdout_pdf.product_code))
    actual_df = predictions.product_recommendations(spark, data_dir)
    assert_rows_equal(
        actual_df,
        [
            (customer_id, rank, code, (customer_id, code) in holdout_pairs)
            for customer_id, rank, code in expected
        ],
    )

    if len(purchase_counts) >= 300:
        baseline = recommend_top_ten(lambda _, code: buyer_counts[code])
        baseline_hits = sum(
            (customer_id, code) in holdout_pairs for customer_id, _, code in baseline
        )
        assert actual_df.where("hit").count() >= 0.6 * baseline_hits
        assert len({row[2] for row in expected}) > len({row[2] for row in baseline})


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    purchases = [(7, "KETTLE"), (8, "KETTLE"), (8, "TRAY"), (None, "LID")]
    fact_df = make_fact_df(
        spark,
        *(
            make_fact_line(product=code, customer=customer_id)
            for customer_id, code in purchases
        ),
    )
    assert_rows_equal(
        recommend_products(fact_df, holdout_days=0), [(7, 1, "TRAY", False)]
    )


@pytest.mark.parametrize(
    ("query", "days", "outcome"),
    [
        (predictions.repeat_purchase_model, 90, "bought_again"),
        (predictions.customer_spend_forecast, 90, "actual_spend_gbp"),
        (predictions.product_recommendations, 90, "hit"),
        (predictions.product_demand_forecast, 28, "actual_units"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_data, tmp_path, query, days, outcome
):
    fact_rows = read_rows(small_data, FACT_TABLE)
    latest_line = max(fact_rows, key=lambda line: line["invoice_at"])
    cutoff = latest_line["invoice_at"].date() - timedelta(days)
    train_rows = [line for line in fact_rows if line["invoice_at"].date() <= cutoff]
    modified_data_dir = write_data_dir(
        tmp_path, fact_sales_line=[*train_rows, {**latest_line, "quantity": 9_999}]
    )
    assert_rows_equal(
        query(spark, modified_data_dir).drop(outcome),
        query(spark, small_data).drop(outcome),
    )


@pytest.mark.parametrize("first_day", ["2023-09-01", "2023-05-01", "2021-01-01"])
def test_predictions_stay_in_range_with_insufficient_training_data(
    spark, tmp_path, first_day
):
    lines = [make_fact_line(when=first_day), make_fact_line("C2", when="2023-12-31")]
    data_dir = write_data_dir(tmp_path, fact_sales_line=lines)
    assert (
        0 <= predictions.repeat_purchase_model(spark, data_dir).first().probability <= 1
    )
    predicted_spend = (
        predictions.customer_spend_forecast(spark, data_dir).first().predicted_spend_gbp
    )
    assert 0 <= predicted_spend < 50
    assert (
        0
        <= predictions.product_demand_forecast(spark, data_dir).first().forecast_units
        < 5
    )


def test_cluster_inertia_does_not_exceed_segment_baseline(spark, medium_data, tmp_path):
    assignments_df = predictions.customer_clusters(spark, medium_data, str(tmp_path))
    result_pdf = table(assignments_df, "customer_id")
    log_features = np.log1p(result_pdf[list(FEATURE_COLUMNS)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std()

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    centroids = scaled_features.groupby(result_pdf.cluster_no).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert compute_inertia(result_pdf.cluster_no) <= compute_inertia(result_pdf.segment)
    assert (
        squared_distances.argmin(axis=1) + 1 == result_pdf.cluster_no
    ).mean() >= 0.95
    assert result_pdf.groupby("cluster_no").monetary_gbp.mean().is_monotonic_increasing

    loaded_model = CustomerClusters.load(spark, str(tmp_path), "customer_clusters")
    assert_rows_equal(
        loaded_model.assign(assignments_df.drop("cluster_no")), assignments_df
    )


@pytest.mark.parametrize("spends", [[5], [5, 5, 5], [90, 5, 90, 5]])
def test_few_distinct_customers_give_fewer_clusters(spark, spends):
    rows = [(3, 1, Decimal(spend)) for spend in spends]
    customers_df = make_df(
        spark, rows, "recency_days int, frequency bigint, monetary_gbp decimal(38,4)"
    )
    actual_df = (
        CustomerClusters.fit(customers_df)
        .assign(customers_df)
        .select("monetary_gbp", "cluster_no")
    )
    assert_rows_equal(actual_df, [(spend, 1 if spend == 5 else 2) for spend in spends])


def test_every_invoice_anomaly_type_ranks_high_for_review(spark, medium_data, tmp_path):
    fact_rows = read_rows(medium_data, FACT_TABLE)
    prices_by_product = defaultdict(list)
    for line in fact_rows:
        prices_by_product[line["product_code"]].append(line["unit_price_gbp"])
    median_prices = {
        code: sorted(prices)[len(prices) // 2]
        for code, prices in prices_by_product.items()
    }
    *rarer_products, top_product = sorted(
        prices_by_product, key=lambda code: len(prices_by_product[code])
    )
    anomalous_rows = [
        make_fact_line(
            "PRICE", top_product, price=str(median_prices[top_product] * 100)
        ),
        make_fact_line(
            "UNITS",
            top_product,
            price=str(median_prices[top_product]),
            quantity=500_000,
        ),
        make_fact_line(
            "CANCELLED",
            top_product,
            price=str(median_prices[top_product]),
            quantity=-500_000,
        ),
        *(
            make_fact_line("HUGE", code, price="0")
            for code in rarer_products[-50:] * 30
        ),
        *(
            make_fact_line("MIX", code, price=str(median_prices[code]))
            for code in rarer_products[:20]
        ),
    ]
    data_dir = write_data_dir(tmp_path, fact_sales_line=fact_rows + anomalous_rows)
    result_pdf = table(
        predictions.invoice_anomaly_scores(spark, data_dir), "invoice_no"
    )
    expected_reasons = {
        "PRICE": "unusual_price",
        "UNITS": "unusual_quantity",
        "CANCELLED": "unusual_quantity",
        "HUGE": "many_lines",
        "MIX": "rare_products",
    }
    assert set(result_pdf.index) == {
        line["invoice_no"] for line in fact_rows + anomalous_rows
    }
    assert sorted(result_pdf.review_rank) == list(range(1, len(result_pdf) + 1))
    assert result_pdf.review_rank[list(expected_reasons)].max() <= 0.02 * len(
        result_pdf
    )
    assert result_pdf.main_reason[list(expected_reasons)].to_dict() == expected_reasons


def test_customer_snapshots_cover_every_period(spark):
    purchase_dates = [
        date(2023, 12, 31) - timedelta(90 * period) for period in range(12)
    ]
    fact_df = make_fact_df(
        spark, *(make_fact_line(when=str(day)) for day in purchase_dates)
    )
    labels_df = build_customer_snapshots(fact_df).select("periods_back", "next_days")
    assert_rows_equal(labels_df, [(period, 1) for period in range(11)])


@pytest.mark.parametrize(
    "cutoff", ["2023-02-01", "2023-05-01", "2023-08-01", "2023-11-01"]
)
def test_forecasts_pass_backtests_at_earlier_cutoffs(spark, large_data, cutoff):
    fact_df = read_table(spark, large_data, FACT_TABLE).where(
        f"invoice_at < '{cutoff}'"
    )
    demand_pdf = table(forecast_demand(fact_df), "product_code")
    absolute_errors = demand_pdf.sub(demand_pdf.actual_units, axis=0).abs().sum()
    assert absolute_errors.forecast_units < absolute_errors.prior_units

    snapshots_df = build_customer_snapshots(fact_df)
    spend_pdf = table(
        SpendModel.fit(snapshots_df).predict(snapshots_df), "customer_id"
    ).astype(float)
    assert (
        spend_pdf.predicted_spend_gbp.rank().corr(spend_pdf.actual_spend_gbp.rank())
        >= 0.3
    )
    assert (
        0.5
        <= spend_pdf.predicted_spend_gbp.sum() / spend_pdf.actual_spend_gbp.sum()
        <= 2
    )
