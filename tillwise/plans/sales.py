"""Revenue and order metrics: overall, over time and by country.

Functions accept either cleaned lines or the fact table, unless they need the date dimension.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_day, truncate_to_month
from tillwise.functions.money import coalesce_zero, safe_divide, total
from tillwise.functions.rules import (
    count_distinct_in_purchases,
    is_identified_purchase,
    is_purchase,
    is_sale,
)
from tillwise.operators.joins import scalar_aggregate, union_by_name
from tillwise.operators.quantiles import percentile, compute_value_ranks
from tillwise.operators.ranking import top_rows
from tillwise.plans.star import with_calendar


def kpi_aggregates() -> list[Column]:
    """Return aggregates for net revenue, orders, purchasing customers and average order value."""
    revenue = total("line_revenue_gbp")
    order_count = count_distinct_in_purchases("invoice_no")
    return [
        revenue.alias("net_revenue_gbp"),
        order_count.alias("positive_quantity_orders"),
        count_distinct_in_purchases("customer_id").alias(
            "identified_purchasing_customers"
        ),
        safe_divide(revenue, order_count).alias("average_order_value_gbp"),
    ]


def kpi_overview(lines: DataFrame) -> DataFrame:
    """Compute the overall sales KPIs as a single row."""
    return lines.filter(is_sale()).agg(*kpi_aggregates())


def compute_order_totals(lines: DataFrame, ordinal_column: str) -> DataFrame:
    """Aggregate to one row per invoice with a purchase. ``lines`` may be a streaming DataFrame.

    The order date is the earliest purchase time. The customer is the first non-null one on a
    purchase line, ordered by ``ordinal_column``. Line count and revenue include returns.
    """
    return (
        lines.filter(is_sale())
        .groupBy("invoice_no")
        .agg(
            F.min(F.when(is_purchase(), F.col("invoice_at"))).alias("order_date"),
            F.min_by(
                "customer_id", F.when(is_identified_purchase(), F.col(ordinal_column))
            ).alias("customer_id"),
            F.count("*").alias("line_count"),
            total("line_revenue_gbp").alias("net_revenue_gbp"),
        )
        .filter("order_date IS NOT NULL")
    )


def compute_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute exact order value percentiles per month and overall.

    ``orders`` is the output of ``compute_order_totals``. The overall row has a null ``month``.
    """
    month_and_overall = F.explode(F.array(truncate_to_month("order_date"), F.lit(None)))
    order_values = orders.select(month_and_overall.alias("month"), "net_revenue_gbp")
    quantiles = {"median_gbp": 0.5, "p90_gbp": 0.9, "p99_gbp": 0.99}
    return (
        compute_value_ranks(order_values, "net_revenue_gbp", by=["month"])
        .groupBy("month")
        .agg(
            F.sum("ties").alias("order_count"),
            *(
                percentile("net_revenue_gbp", quantile).cast("double").alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Compute net revenue, line count, order count and average order value per month with sales.

    Revenue is attributed to each line's month. An order is counted once, in the month of its first
    purchase.
    """
    sales = lines.filter(is_sale()).withColumn(
        "sale_month", truncate_to_month("invoice_at")
    )
    # Grouping sets compute the monthly totals and each invoice's first purchase in a single pass.
    months_and_invoices = sales.groupingSets(
        [["sale_month"], ["invoice_no"]], "sale_month", "invoice_no"
    ).agg(
        F.sum("line_revenue_gbp").alias("revenue"),
        F.count("*").alias("lines"),
        F.min(F.when(is_purchase(), F.col("invoice_at"))).alias("first_purchase_at"),
    )
    is_month_row = F.isnotnull("sale_month")
    monthly = (
        months_and_invoices.groupBy(
            F.coalesce("sale_month", truncate_to_month("first_purchase_at")).alias(
                "month"
            )
        )
        .agg(
            total(F.when(is_month_row, F.col("revenue"))).alias("revenue_gbp"),
            F.sum(F.when(is_month_row, F.col("lines"))).alias("line_count"),
            F.count_if(~is_month_row).alias("order_count"),
        )
        .filter("month IS NOT NULL")
    )
    return with_average_order_value(monthly)


def with_average_order_value(monthly: DataFrame) -> DataFrame:
    """Add revenue per order, which is null for a month without orders."""
    return monthly.withColumn(
        "average_order_value_gbp", safe_divide("revenue_gbp", "order_count")
    )


def get_latest_months(monthly: DataFrame, num_months: int = 5) -> DataFrame:
    """Return the most recent rows from the output of ``monthly_kpis``, oldest first."""
    return monthly.orderBy(F.desc("month")).limit(num_months).orderBy("month")


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Compute revenue, sales line count and order count per month.

    An invoice is counted in every month in which it has a purchase.
    """
    return (
        lines.filter(is_sale())
        .groupBy(truncate_to_month("invoice_at").alias("month"))
        .agg(
            total("line_revenue_gbp").alias("revenue_gbp"),
            F.count("*").alias("line_count"),
            count_distinct_in_purchases("invoice_no").alias("order_count"),
        )
    )


def compute_monthly_growth(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute each month's change in net revenue from the previous month with sales.

    Unlike in ``monthly_kpis``, a month starts on its first day with a sale, and an invoice
    is counted in every month in which it has a purchase.
    """
    monthly = (
        with_calendar(fact.filter(is_sale()), dim_date)
        .groupBy("year", "month")
        .agg(
            F.min("full_date").alias("month_start"),
            total("line_revenue_gbp").alias("revenue_gbp"),
            count_distinct_in_purchases("invoice_no").alias("order_count"),
        )
    )
    month_window = Window.orderBy("month_start", "year", "month")  # One row per month.
    return (
        monthly.withColumn(
            "prior_month_revenue_gbp", F.lag("revenue_gbp").over(month_window)
        )
        .withColumn(
            "revenue_change_gbp", F.expr("revenue_gbp - prior_month_revenue_gbp")
        )
        .withColumn(
            "revenue_change_rate",
            safe_divide("revenue_change_gbp", "prior_month_revenue_gbp"),
        )
        .orderBy("month_start")
    )


def compute_country_performance(lines: DataFrame) -> DataFrame:
    """Compute net revenue, purchase invoices and purchasing customers per country with sales."""
    return (
        lines.filter(is_sale())
        .groupBy("country")
        .agg(
            total("line_revenue_gbp").alias("revenue_gbp"),
            count_distinct_in_purchases("invoice_no").alias("invoice_count"),
            count_distinct_in_purchases("customer_id").alias("customer_count"),
        )
    )


def country_revenue(fact: DataFrame) -> DataFrame:
    """Return country performance with warehouse column names, sorted by revenue descending."""
    column_mapping = {
        "invoice_count": "order_count",
        "customer_count": "identified_purchasing_customers",
    }
    countries = compute_country_performance(fact).withColumnsRenamed(column_mapping)
    return countries.orderBy(F.desc("revenue_gbp"), "country")


def get_top_countries(countries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top countries by revenue, with their share of total revenue.

    ``countries`` should be the materialized output of ``compute_country_performance``.
    """
    top_countries = top_rows(countries, [F.desc("revenue_gbp"), "country"], top_n)
    return top_countries.withColumn(
        "revenue_share",
        safe_divide("revenue_gbp", scalar_aggregate(countries, total("revenue_gbp"))),
    )


def compute_rolling_daily_kpis(
    lines: DataFrame,
    revenue_window_days: Sequence[int] = (7, 28),
    customer_window_days: int = 28,
) -> DataFrame:
    """Compute rolling revenue and active customers for each day from the first sale to the last."""
    daily_revenue = (
        lines.filter(is_sale())
        .groupBy(truncate_to_day("invoice_at").alias("sale_date"))
        .agg(total("line_revenue_gbp").alias("revenue_gbp"))
    )
    date_spine = daily_revenue.agg(
        F.expr("sequence(min(sale_date), max(sale_date)) AS days")
    ).selectExpr("explode(days) AS sale_date", "true AS in_calendar")
    daily_totals = (
        union_by_name(
            [
                date_spine,
                daily_revenue,
                _compute_active_customer_deltas(lines, customer_window_days),
            ]
        )
        .groupBy("sale_date")
        .agg(
            coalesce_zero(total("revenue_gbp")).alias("revenue_gbp"),
            coalesce_zero(F.sum("change")).alias("change"),
            F.bool_or("in_calendar").alias("in_calendar"),
        )
        .filter("in_calendar")
    )
    date_window = Window.orderBy("sale_date")  # One row per day.
    return daily_totals.select(
        "sale_date",
        "revenue_gbp",
        *(
            F.sum("revenue_gbp")
            .over(date_window.rowsBetween(1 - n, 0))
            .alias(f"revenue_{n}d_gbp")
            for n in revenue_window_days
        ),
        F.sum("change").over(date_window).alias(f"customers_{customer_window_days}d"),
    )


def _compute_active_customer_deltas(lines: DataFrame, window_days: int) -> DataFrame:
    """Emit +1 on each day a customer buys, and -1 when the window expires or they buy again.

    The running sum of these deltas is the exact active customer count. This takes two rows per
    customer and purchase day, regardless of the window length.
    """
    purchase_days = (
        lines.filter(is_identified_purchase())
        .select("customer_id", truncate_to_day("invoice_at").alias("day"))
        .distinct()
    )
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return purchase_days.withColumn(
        "lapse", F.least(next_purchase_day, F.date_add("day", window_days))
    ).selectExpr("stack(2, day, 1, lapse, -1) AS (sale_date, change)")
