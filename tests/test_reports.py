"""Tests for report business rules, using hand-calculated expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests import by_hand
from tests.builders import (
    make_fact_df,
    make_fact_line,
    make_raw_df,
    make_raw_line,
    read_rows,
    make_star_dfs,
    make_star_rows,
)
from tests.compare import assert_rows_equal
from tillwise.plans import (
    catalogue,
    cleaning,
    customers,
    products,
    returns,
    rfm,
    sales,
    summary,
)
from tillwise.queries import products as product_queries
from tillwise.schemas import FACT_TABLE

JAN, FEB, MAR, MAY = (date(2023, month, 1) for month in (1, 2, 3, 5))


@pytest.fixture(scope="module")
def shop(spark):
    """Cleaned lines for two buyers, a cancellation-only customer and a return-only customer."""
    rows = [
        ("1", "KETTLE", 3, 20, "2023-01-10", 7, "Vessland"),
        ("1", "KETTLE", -1, 20, "2023-01-10", 7, "Vessland"),
        ("2", "KETTLE", 1, 12, "2023-02-10", 7, "Vessland"),
        ("3", "TRAY", 2, 9, "2023-03-10", 8, "Norrmark"),
        ("C4", "TRAY", -2, 9, "2023-04-10", 9, "Norrmark"),
        ("5", "LID", -1, 6, "2023-05-10", 10, "Gault"),
    ]
    columns = (
        "invoiceno stockcode quantity unitprice invoicedate customerid country".split()
    )
    lines = (make_raw_line(**dict(zip(columns, map(str, row)))) for row in rows)
    return cleaning.clean_lines(make_raw_df(spark, *lines))


def test_summary_nets_returns_and_ignores_cancellations(shop):
    report = summary.build_business_summary(shop).first().asDict()
    expected = {
        "dataset_rows_after_cleaning": 6,
        "revenue_gbp": 64,
        "orders_with_positive_quantity": 3,
        "identified_purchasing_customers": 2,
        "average_order_value_gbp": Decimal("21.33"),
        "median_order_net_revenue_gbp": 18,
        "repeat_customer_share": Decimal("0.5"),
        "top_country_by_net_revenue": "Vessland",
        "top_country_revenue_share": Decimal("0.8125"),
        "top_stock_code_by_net_revenue": "KETTLE",
        "highest_revenue_month": JAN,
        "lowest_revenue_month": MAY,
        "rfm_snapshot_date": date(2023, 5, 11),
    }
    assert {name: report[name] for name in expected} == expected


def test_monthly_kpis_omit_cancellation_only_months_and_count_no_orders_for_returns(
    shop,
):
    assert_rows_equal(
        sales.monthly_kpis(shop),
        [
            (JAN, 40, 2, 1, 40.0),
            (FEB, 12, 1, 1, 12.0),
            (MAR, 18, 1, 1, 18.0),
            (MAY, -6, 1, 0, None),
        ],
    )


def test_invoice_and_customer_counts_include_only_purchases(shop):
    assert_rows_equal(
        sales.compute_country_performance(shop),
        [("Vessland", 52, 2, 1), ("Norrmark", 18, 1, 1), ("Gault", -6, 0, 0)],
    )
    assert_rows_equal(
        products.product_performance(shop).drop("description"),
        [("KETTLE", 52, 3, 2), ("TRAY", 18, 2, 1), ("LID", -6, -1, 0)],
    )


def test_rfm_scores_use_gross_spend_and_snapshot_day_after_last_line(shop):
    scores_df = rfm.compute_scores(shop)
    assert_rows_equal(
        scores_df.select(
            "customer_id", "monetary_gbp", "recency_days", "rfm_score", "segment"
        ),
        [(7, 72, 90, "144", "At risk"), (8, 18, 62, "322", "Recent customers")],
    )


def test_rfm_scores_ignore_lines_on_or_after_snapshot_date(shop):
    scores_df = rfm.compute_scores(shop, date(2023, 2, 10))
    assert_rows_equal(
        scores_df.select("customer_id", "frequency", "recency_days"), [(7, 1, 31)]
    )


def test_multi_month_invoice_counts_once_in_kpis_and_per_month_in_growth(spark):
    lines = [
        make_fact_line(when="2023-01-31", customer=None),
        make_fact_line(when="2023-03-02"),
    ]
    star = make_star_dfs(spark, make_star_rows(lines))
    monthly_df = sales.monthly_kpis(star[FACT_TABLE])
    growth_df = sales.compute_monthly_growth(star[FACT_TABLE], star["dim_date"])
    assert_rows_equal(monthly_df.select("month", "order_count"), [(JAN, 1), (MAR, 0)])
    assert growth_df.select(
        "month_start", "order_count", "revenue_change_rate"
    ).collect() == [
        (date(2023, 1, 31), 1, None),
        (date(2023, 3, 2), 1, 0.0),
    ]
    assert (
        sales.compute_order_totals(star[FACT_TABLE], "sale_line_id").first().customer_id
        == 7
    )


def test_top_quartile_breaks_ties_by_customer_id(spark, like_a_cluster):
    fact_df = make_fact_df(
        spark,
        *(make_fact_line(customer=customer_id) for customer_id in (5, 3, 1, 4, 2)),
    )
    top_quartile_df = customers.get_top_quartile(
        customers.compute_customer_revenue(fact_df)
    )
    assert_rows_equal(top_quartile_df.select("customer_id"), [(1,), (2,)])


def test_revenue_histogram_bins_include_lower_bound(spark):
    prices = {1: "249.9999", 2: "250", 3: "1000000"}
    fact_df = make_fact_df(
        spark,
        *(
            make_fact_line(customer=customer_id, price=price)
            for customer_id, price in prices.items()
        ),
    )
    histogram_df = customers.compute_revenue_histogram(
        customers.compute_customer_revenue(fact_df)
    )
    assert_rows_equal(
        histogram_df.select("bin_start_gbp", "cumulative_customer_share"),
        [(0, 1 / 3), (250, 2 / 3), (1_000_000, 1.0)],
    )


def test_tied_products_have_equal_rank_and_shares_use_total_revenue(spark):
    prices = {"A": "40", "B": "25", "C": "25", "D": "10"}
    lines = (
        make_fact_line(product=code, price=price) for code, price in prices.items()
    )
    star = make_star_dfs(spark, make_star_rows(lines))
    ranking_df = products.rank_products(star[FACT_TABLE], star["dim_product"], ranks=2)
    assert_rows_equal(
        ranking_df.select("product_code", "revenue_rank", "revenue_share"),
        [("A", 1, 0.4), ("B", 2, 0.25), ("C", 2, 0.25)],
    )


def test_abc_classes_use_cumulative_share_of_preceding_products(spark):
    prices = {"P1": "80", "P2": "15", "P3": "5"}
    fact_df = make_fact_df(
        spark,
        *(make_fact_line(product=code, price=price) for code, price in prices.items()),
    )
    classes_df = products.assign_abc_classes(fact_df).select(
        "product_code", "abc_class"
    )
    assert_rows_equal(classes_df, [("P1", "A"), ("P2", "B"), ("P3", "C")])


def test_code_families_link_transitively_and_ignore_blank_descriptions(spark):
    code_descriptions = [
        ("C", "x"),
        ("B", "x"),
        ("B", "y"),
        ("A", "y"),
        ("D", "X"),
        ("D", " "),
        ("E", " "),
    ]
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_line(stockcode=code, description=text)
            for code, text in code_descriptions
        ),
    )
    assert_rows_equal(
        catalogue.find_code_families(cleaning.deduplicate_lines(raw_df)),
        [*((code, "A", 3, 40) for code in "ABC"), ("D", "D", 1, 20), ("E", "E", 1, 10)],
    )


def test_unmatched_returns_are_not_allocated_to_later_purchases(spark):
    history = [(2, "10"), (3, "20"), (-4, "1"), (-3, "1"), (5, "30"), (-1, "1")]
    fact_df = make_fact_df(
        spark,
        *(make_fact_line(quantity=units, price=price) for units, price in history),
    )
    assert_rows_equal(
        returns.allocate_returns(fact_df),
        [
            (3, 1, 2, 20),
            (3, 2, 2, 40),
            (4, 2, 1, 20),
            (4, None, 2, None),
            (6, 5, 1, 30),
        ],
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_return_allocation_matches_fifo_reference(spark, like_a_cluster, data_dir):
    expected = by_hand.allocate_returns(read_rows(data_dir, FACT_TABLE))
    assert_rows_equal(product_queries.return_allocation(spark, data_dir), expected)


def test_retained_revenue_attributes_returns_to_purchase_month(spark, data_dir):
    fact_rows = read_rows(data_dir, FACT_TABLE)
    returned_by_purchase = Counter()
    for _, purchase_id, _, value in by_hand.allocate_returns(fact_rows):
        returned_by_purchase[purchase_id] += value or 0
    gross_by_month = Counter()
    returned_by_month = Counter()
    for line in by_hand.filter_purchases(fact_rows):
        if line["customer_id"] is not None:
            month = line["invoice_at"].date().replace(day=1)
            gross_by_month[month] += line["quantity"] * line["unit_price_gbp"]
            returned_by_month[month] += returned_by_purchase[line["sale_line_id"]]
    assert_rows_equal(
        product_queries.kept_revenue(spark, data_dir).drop("kept_share"),
        [
            (month, value, returned_by_month[month], value - returned_by_month[month])
            for month, value in gross_by_month.items()
        ],
    )


def test_frequent_itemsets_match_depth_first_search_reference(spark, medium_data):
    baskets = by_hand.build_baskets(read_rows(medium_data, FACT_TABLE))
    expected = [
        (list(codes), len(codes), count, count / len(baskets))
        for codes, count in by_hand.find_frequent_itemsets(baskets, 20).items()
    ]
    assert_rows_equal(product_queries.frequent_itemsets(spark, medium_data), expected)


def test_product_centrality_matches_pagerank_reference(spark, data_dir):
    edge_weights = by_hand.count_pairs(
        by_hand.build_baskets(read_rows(data_dir, FACT_TABLE)), 5
    )
    centrality_rows = product_queries.product_centrality(spark, data_dir).collect()
    scores = {code: score for code, _, score in centrality_rows}
    assert scores == pytest.approx(by_hand.compute_pagerank(edge_weights), rel=0.001)
    assert all(
        degree == sum(code in pair for pair in edge_weights)
        for code, degree, _ in centrality_rows
    )
