"""Tests that compare reports on small synthetic datasets with hand-calculated values."""

from datetime import date

import pytest

from tests.builders import (
    make_fact_df,
    make_fact_line,
    add_sequential_ids,
    make_raw_df,
    make_raw_line,
    make_star_dfs,
    make_star_rows,
    write_data_dir,
)
from tests.compare import assert_rows_equal
from tillwise.jobs import batch
from tillwise.plans import (
    catalogue,
    cleaning,
    customers,
    dashboard,
    drift,
    products,
    returns,
    rfm,
    sales,
)
from tillwise.queries.listing import discover_queries
from tillwise.schemas import FACT_TABLE
from tillwise.sources.tables import read_table, table_path

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


def test_cohort_retention_includes_inactive_months(spark):
    transactions = [
        (1, "01-05", 1),
        (2, "01-31", 2),
        (1, "03-02", 3),
        (3, "02-10", 4),
        (2, "02-11", -1),
    ]
    lines = (
        make_fact_line(customer=customer_id, when=f"2023-{day}", quantity=units)
        for customer_id, day, units in transactions
    )
    assert_rows_equal(
        customers.compute_cohort_retention(make_fact_df(spark, *lines)),
        [
            (JANUARY, 0, 2, 2, 1.0, 30),
            (JANUARY, 1, 2, 0, 0.0, 0),
            (JANUARY, 2, 2, 1, 0.5, 30),
            (FEBRUARY, 0, 1, 1, 1.0, 40),
            (FEBRUARY, 1, 1, 0, 0.0, 0),
        ],
    )


def test_segment_migration_tracks_customers_swapping_segments(spark):
    purchases = [(2, "01-10"), (1, "02-01"), (1, "03-01"), (2, "05-01"), (2, "06-01")]
    lines = (
        make_fact_line(invoice=day, customer=customer_id, when=f"2023-{day}")
        for customer_id, day in purchases
    )
    april = date(2023, 4, 1)
    july = date(2023, 7, 1)
    inactive_segment = "Occasional / inactive"
    assert_rows_equal(
        rfm.compute_segment_migration(make_fact_df(spark, *lines)),
        [
            (april, "New", "Champions", 1, 20),
            (april, "New", inactive_segment, 1, 10),
            (july, "Champions", inactive_segment, 1, 20),
            (july, inactive_segment, "Champions", 1, 30),
        ],
    )


def test_price_volume_bridge_decomposes_revenue_change_into_four_effects(spark):
    fact_df = make_fact_df(
        spark,
        make_fact_line(product="KETTLE", quantity=2, price="10", when="2023-01-05"),
        make_fact_line(product="LID", quantity=1, price="4", when="2023-01-05"),
        make_fact_line(product="KETTLE", quantity=5, price="12", when="2023-03-05"),
        make_fact_line(product="TRAY", quantity=1, price="7", when="2023-03-05"),
    )
    assert_rows_equal(
        products.compute_price_volume_bridge(fact_df),
        [(MARCH, JANUARY, 43, 30.0, 10.0, 7, -4)],
    )


def test_rolling_kpis_drop_days_at_window_boundary(spark):
    transactions = [(1, "01", 1), (2, "08", 2), (1, "29", -1)]
    lines = (
        make_fact_line(customer=customer_id, when=f"2023-01-{day}", quantity=units)
        for customer_id, day, units in transactions
    )
    daily_rows = sales.compute_rolling_daily_kpis(make_fact_df(spark, *lines)).collect()
    kpis_by_day = {row.sale_date.day: row[1:] for row in daily_rows}
    assert len(daily_rows) == 29
    assert [kpis_by_day[day] for day in (7, 8, 28, 29)] == [
        (0, 10, 10, 1),
        (20, 20, 30, 2),
        (0, 0, 30, 2),
        (-10, -10, 10, 1),
    ]


def test_cancellation_matches_latest_preceding_purchase(spark):
    fact_df = make_fact_df(
        spark,
        make_fact_line("1", quantity=2, when="2023-01-01 10:00"),
        make_fact_line("2", quantity=3, when="2023-01-01 10:00"),
        make_fact_line("C3", quantity=-3, when="2023-01-01 10:05"),
        make_fact_line("C4", quantity=-2, when="2023-01-01 10:00"),
        make_fact_line("C5", quantity=-2, when="2023-01-01 09:59"),
        make_fact_line("C6", quantity=-2, when="2023-01-02", customer=None),
    )
    assert_rows_equal(
        returns.match_cancellations(fact_df).drop("customer_id", "product_code"),
        [
            (3, 2, 300, True),
            (4, 2, 0, False),
            (5, None, None, None),
            (6, None, None, None),
        ],
    )


class TestSlices:
    @pytest.fixture
    def star(self, spark):
        lines = [
            make_fact_line("1", when="2023-03-31"),
            make_fact_line("1", when="2023-04-01", quantity=2, country="Gault"),
            make_fact_line("2", when="2023-04-02", product="TRAY"),
            make_fact_line("3", when="2023-01-02", customer=8),
            make_fact_line("4", when="2023-04-03", quantity=-1, customer=9),
        ]
        return make_star_dfs(spark, make_star_rows(lines))

    def test_invoice_counts_once_per_slice(self, star):
        slices_df = dashboard.build_overview_slices(star[FACT_TABLE], star["dim_date"])
        assert_rows_equal(
            slices_df.filter("year IS NULL").drop("year"),
            [
                (None, None, 40, 3, 2, 40 / 3),
                (1, None, 20, 2, 2, 10.0),
                (2, None, 20, 2, 1, 10.0),
                (None, "Gault", 20, 1, 1, 20.0),
                (None, "Vessland", 20, 3, 2, 20 / 3),
                (1, "Vessland", 20, 2, 2, 10.0),
                (2, "Vessland", 0, 1, 1, 0.0),
                (2, "Gault", 20, 1, 1, 20.0),
            ],
        )

    def test_return_reduces_product_sales_but_is_excluded_from_invoice_count(
        self, star
    ):
        slices_df = dashboard.build_product_slices(star[FACT_TABLE])
        assert_rows_equal(
            slices_df.filter("month = '2023-04-01' AND product_code = 'KETTLE'").select(
                "country", "revenue_gbp", "quantity_net", "invoice_count"
            ),
            [(None, 10, 1, 1), ("Gault", 20, 2, 1), ("Vessland", -10, -1, 0)],
        )

    def test_repeat_customers_are_determined_per_country(self, star):
        slices_df = dashboard.build_customer_slices(
            star[FACT_TABLE], rfm.compute_scores(star[FACT_TABLE])
        )
        assert_rows_equal(
            slices_df.filter("segment IS NULL").drop("segment"),
            [
                (None, 2, 1, 0.5, 1.5, 50),
                ("Gault", 1, 0, 0.0, 1.0, 20),
                ("Vessland", 2, 1, 0.5, 1.5, 30),
            ],
        )


def test_codes_missing_leading_zeros_are_distinguished_from_valid_short_codes(spark):
    items = [
        ("0042", "Tray", "3"),
        ("042", "Mug", "5"),
        ("42", "TRAY", "4"),
        ("42", None, "3"),
    ]
    items += [
        ("007", "Lid", "2"),
        ("7", "Gift card", "2"),
        ("08", "Pot", "9"),
        ("8", None, "1"),
    ]
    lines = (
        make_raw_line(stockcode=code, description=text, unitprice=price)
        for code, text, price in items
    )
    repairs_df = catalogue.find_codes_missing_leading_zeros(
        cleaning.deduplicate_lines(make_raw_df(spark, *lines))
    )
    assert_rows_equal(repairs_df, [("42", "0042", 2, 2, 7)])


def test_drift_is_measured_for_numeric_and_categorical_columns(spark):
    baseline_df = make_fact_df(
        spark, *(make_fact_line(quantity=units) for units in (1, 2, 3, 4))
    )
    raw_df = make_raw_df(
        spark, make_raw_line(quantity="4"), make_raw_line(quantity="9", customerid=None)
    )
    assert_rows_equal(
        drift.compute_load_drift(baseline_df, cleaning.deduplicate_lines(raw_df)),
        [
            ("quantity", 4, 2, 1, 0.75),
            ("unit_price_gbp", 1, 1, 0, 0.0),
            ("line_revenue_gbp", 4, 2, 1, 0.75),
            ("product_code", 1, 1, 2, 1.0),
            ("customer_id", 1, 2, 1, 0.5),
            ("country", 1, 1, 0, 0.0),
        ],
    )


def test_revenue_overflow_lines_are_quarantined_and_excluded_from_reports(
    spark, tmp_path
):
    max_amount = "99999999999999.9999"
    overflow_cases = [
        ("80995", "5012345678900"),
        ("-2", "5e13"),
        ("2147483647", "46567"),
    ]
    rows = [
        make_raw_line(quantity=units, unitprice=price)
        for units, price in [("1", max_amount), *overflow_cases]
    ]
    data_dir = write_data_dir(
        tmp_path, invoice_lines=add_sequential_ids(rows, "source_row")
    )
    queries = discover_queries()
    assert queries["clean_lines"](spark, data_dir, data_dir).count() == 1
    quarantined_df = read_table(spark, data_dir, batch.OVERFLOW_TABLE)
    assert_rows_equal(quarantined_df.select("quantity", "unitprice"), overflow_cases)
    assert (
        str(queries["monthly_kpis"](spark, data_dir).first().revenue_gbp) == max_amount
    )
    reconciliation = queries["revenue_reconciliation"](spark, data_dir).first()
    assert str(reconciliation.net_revenue_gbp) == max_amount


def test_customer_scoring_handles_far_future_placeholder_date(spark, tmp_path):
    raw_rows = add_sequential_ids(
        [make_raw_line(), make_raw_line(invoicedate="9999-12-31", customerid="8")],
        "source_row",
    )
    star_rows = make_star_rows(
        [make_fact_line(), make_fact_line(when="9999-12-31", customer=8)]
    )
    data_dir = write_data_dir(tmp_path, invoice_lines=raw_rows, **star_rows)
    outputs = batch.run_batch(
        spark, table_path(data_dir, "invoice_lines"), str(tmp_path / "out")
    )
    snapshot_year_dfs = [
        outputs.tables["customer_rfm"]
        .filter("recency_days = 1")
        .selectExpr("year(snapshot_date)"),
        outputs.summary.selectExpr("year(rfm_snapshot_date)"),
        outputs.quality.selectExpr("year(summary_metrics.rfm_snapshot_date)"),
    ]
    assert [df.collect() for df in snapshot_year_dfs] == [[(10_000,)]] * 3
    for name in ("customer_rfm", "analysis_summary", "quality_report"):
        assert discover_queries()[name](spark, data_dir).toArrow().num_rows
    other_queries = (
        "customer_segments",
        "sliced_customer_kpis",
        "customer_clusters",
        "approx_rfm_scores",
    )
    assert all(
        discover_queries()[name](spark, data_dir).collect() for name in other_queries
    )
