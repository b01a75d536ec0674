"""Customer revenue, purchase frequency and retention. Revenue is gross: returns aren't deducted.

Per-customer windows run only on rows pre-aggregated by day or month, so window partitions stay
small even for the largest customers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import (
    next_calendar_day,
    truncate_to_day,
    truncate_to_month,
    month_diff,
)
from tillwise.functions.money import coalesce_zero, safe_divide, total
from tillwise.functions.rules import customer_type, is_identified_purchase, is_purchase
from tillwise.operators.joins import lookup_join_skip_nulls, scalar_aggregate
from tillwise.operators.ordered import SortedRanges, group_sum, running_sum


def compute_customer_revenue(lines: DataFrame) -> DataFrame:
    """Compute gross revenue and purchase invoice count for each purchasing customer."""
    return (
        lines.filter(is_identified_purchase())
        .groupBy("customer_id")
        .agg(
            total("line_revenue_gbp").alias("revenue_gbp"),
            F.count_distinct("invoice_no").alias("invoice_count"),
        )
    )


def summarize_repeat_buyers(customers: DataFrame) -> DataFrame:
    """Aggregate ``compute_customer_revenue`` output into repeat and one-time buyers."""
    totals_by_type = customers.groupBy(
        customer_type("invoice_count").alias("customer_type")
    ).agg(
        F.count("*").alias("customers"),
        total("revenue_gbp").alias("positive_sales_gbp"),
    )
    total_customers = F.sum("customers").over(Window.partitionBy())
    return totals_by_type.withColumn(
        "customer_share", safe_divide("customers", total_customers)
    ).orderBy("customer_type")


def get_top_quartile(customers: DataFrame) -> DataFrame:
    """Return the top 25% of ``compute_customer_revenue`` rows by revenue.

    The row count is rounded up, and ties are broken by lowest customer ID.
    """
    one = F.lit(1)
    return (
        SortedRanges.of(customers, [F.desc("revenue_gbp"), "customer_id"])
        .with_columns(place=running_sum(one), everyone=group_sum(one))
        .rows.filter("4 * (place - 1) < everyone")
        .select(*customers.columns)
    )


def compute_revenue_histogram(
    customers: DataFrame, bin_width_gbp: int = 250
) -> DataFrame:
    """Group ``compute_customer_revenue`` output into equal-width bins, omitting empty bins."""
    bin_start = F.col("revenue_gbp") - F.pmod("revenue_gbp", F.lit(bin_width_gbp))
    bins = customers.groupBy(bin_start.alias("bin_start_gbp")).agg(
        F.count("*").alias("customers"), total("revenue_gbp").alias("revenue_gbp")
    )
    return (
        SortedRanges.of(bins, ["bin_start_gbp"])
        .with_columns(so_far=running_sum("customers"), everyone=group_sum("customers"))
        .rows.select(
            *bins.columns,
            safe_divide("so_far", "everyone").alias("cumulative_customer_share")
        )
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for each acquisition cohort through the latest purchase month."""
    purchases = lines.filter(is_identified_purchase()).withColumn(
        "month", truncate_to_month("invoice_at")
    )
    cohort_activity = (
        purchases.groupBy("customer_id", "month")
        .agg(total("line_revenue_gbp").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active"), total("revenue").alias("revenue"))
    )
    # Fill gaps by expanding each active month to cover the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_age = month_diff("cohort_month", "month")
    gap_end_month = F.coalesce(
        F.add_months("next_active", -1), scalar_aggregate(purchases, F.max("month"))
    )
    month_ranges = cohort_activity.withColumns(
        {
            "cohort_size": F.first("active").over(cohort_window),
            "next_active": F.lead("month").over(cohort_window),
        }
    ).withColumn("last_age", month_diff("cohort_month", gap_end_month))
    is_active = F.col("months_since") == cohort_age
    active_customers = coalesce_zero(F.when(is_active, F.col("active")))
    return month_ranges.withColumn(
        "months_since", F.explode(F.sequence(cohort_age, "last_age"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_customers.alias("active_customers"),
        safe_divide(active_customers, "cohort_size").alias("retention_rate"),
        coalesce_zero(F.when(is_active, F.col("revenue"))).alias("revenue_gbp"),
    )


def compute_new_vs_returning(lines: DataFrame) -> DataFrame:
    """Aggregate monthly purchases by buyer type: new, returning or anonymous."""
    purchases = lines.filter(is_purchase()).withColumn(
        "month", truncate_to_month("invoice_at")
    )
    first_months = (
        purchases.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.min("month").alias("first_month"))
    )
    invoices = purchases.groupBy("customer_id", "month", "invoice_no").agg(
        total("line_revenue_gbp").alias("revenue")
    )
    buyer_type = F.expr("""CASE WHEN customer_id IS NULL THEN 'Anonymous'
                WHEN month = first_month THEN 'New'
                ELSE 'Returning' END""")
    return (
        lookup_join_skip_nulls(invoices, first_months, "customer_id")
        .groupBy("month", buyer_type.alias("buyer_type"))
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("invoice_no").alias("order_count"),
            total("revenue").alias("revenue_gbp"),
        )
        .withColumn(
            "revenue_share",
            safe_divide(
                "revenue_gbp", F.sum("revenue_gbp").over(Window.partitionBy("month"))
            ),
        )
    )


def compute_purchase_intervals(
    lines: DataFrame, overdue_factor: float = 2
) -> DataFrame:
    """Summarize the intervals between each customer's purchase dates and flag overdue customers."""
    purchase_days = (
        lines.filter(is_identified_purchase())
        .select("customer_id", truncate_to_day("invoice_at").alias("day"))
        .distinct()
    )
    previous_purchase_day = F.lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    as_of_date = scalar_aggregate(lines, next_calendar_day(F.max("invoice_at")))
    return (
        purchase_days.withColumn("gap", F.datediff("day", previous_purchase_day))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.max("day").alias("last_day"),
        )
        .withColumn("recency_days", F.datediff(as_of_date, "last_day"))
        .withColumn(
            "overdue", F.col("recency_days") > overdue_factor * F.col("median_gap_days")
        )
        .drop("last_day")
    )
