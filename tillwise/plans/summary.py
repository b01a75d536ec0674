"""Build the five metric tables and the single-row business summary from clean lines."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_day, truncate_to_month
from tillwise.functions.money import coalesce_zero, rounded, safe_divide_rounded, total
from tillwise.functions.rules import is_purchase, is_repeat_customer, is_sale
from tillwise.operators.joins import combine_single_row_tables
from tillwise.operators.quantiles import percentile, compute_value_ranks
from tillwise.plans import products, rfm, sales
from tillwise.plans.cleaning import fill_descriptions
from tillwise.session import run_concurrently
from tillwise.sources.folders import materialize

REVENUE_DEFINITION = (
    "Net revenue adds up quantity times price wherever the invoice is not a cancellation and the "
    "price is above zero. Returned units count against it; cancellations leave it unchanged."
)
CUSTOMER_DEFINITION = (
    "Anonymous lines belong to no customer. A purchasing customer bought units at a price above "
    "zero, and a repeat customer did so on two or more invoices."
)


def build_metric_tables(
    lines: DataFrame, duplicate_predicate: str = "true"
) -> dict[str, DataFrame]:
    """Build the metric tables from deduplicated lines, keyed by table name.

    ``lines`` is scanned several times and should be materialized. ``duplicate_predicate`` must be
    true for every line that shares its invoice and stock code with another line.
    """
    scores = materialize(rfm.compute_scores(lines))
    return {
        "monthly_kpis": sales.monthly_kpis(lines),
        "product_performance": products.product_performance(
            fill_descriptions(lines), duplicate_predicate
        ),
        "country_performance": sales.compute_country_performance(lines),
        "customer_rfm": scores,
        "customer_segments": rfm.summarize_segments(scores),
    }


def reading_order(table: str) -> list[Column | str]:
    """Return the sort keys used to present a metric table."""
    return {
        "monthly_kpis": ["month"],
        "product_performance": products.performance_sort_order(),
        "country_performance": [F.desc("revenue_gbp"), "country"],
        "customer_rfm": ["segment", F.desc("monetary_gbp"), "customer_id"],
        "customer_segments": [F.desc("revenue_gbp"), "segment"],
    }[table]


def build_business_summary(
    lines: DataFrame, scores: DataFrame | None = None
) -> DataFrame:
    """Build a single-row KPI summary from deduplicated lines, reusing RFM scores if provided.

    The lines are scanned once, eagerly. Only the final values are rounded: monetary amounts to two
    decimal places and shares to four.
    """
    invoice_totals, product_totals = _compute_totals(lines)
    tasks = [
        lambda: _compute_line_metrics(invoice_totals),
        lambda: _compute_order_metrics(invoice_totals),
        lambda: _compute_customer_metrics(
            rfm.compute_scores_from_activity(invoice_totals)
            if scores is None
            else scores
        ),
        lambda: materialize(_get_top_product(product_totals)),
    ]
    metrics = combine_single_row_tables(*run_concurrently(lines.sparkSession, tasks))
    round_gbp = partial(rounded, places=2)
    fields = {
        "dataset_rows_after_cleaning": F.col("lines"),
        "revenue_gbp": round_gbp("revenue"),
        "orders_with_positive_quantity": F.col("orders"),
        "identified_purchasing_customers": F.col("buyers"),
        "average_order_value_gbp": safe_divide_rounded("revenue", "orders", 2),
        "median_order_net_revenue_gbp": round_gbp("median_order"),
        "repeat_customers_2_or_more_positive_invoices": F.col("repeat_buyers"),
        "repeat_customer_share": safe_divide_rounded("repeat_buyers", "buyers", 4),
        "top_country_by_net_revenue": F.col("top_country.country"),
        "top_country_revenue_gbp": round_gbp("top_country.revenue_gbp"),
        "top_country_revenue_share": safe_divide_rounded(
            "top_country.revenue_gbp", "revenue", 4
        ),
        "top_stock_code_by_net_revenue": F.col("top_product.stock_code"),
        "top_stock_code_description": F.col("top_product.description"),
        "top_stock_code_revenue_gbp": round_gbp("top_product.revenue_gbp"),
        "highest_revenue_month": F.col("best.month"),
        "highest_month_revenue_gbp": round_gbp("best.revenue_gbp"),
        "lowest_revenue_month": F.col("worst.month"),
        "lowest_month_revenue_gbp": round_gbp("worst.revenue_gbp"),
        "date_start": F.col("date_start"),
        "date_end": F.col("date_end"),
        "revenue_definition": F.lit(REVENUE_DEFINITION),
        "customer_metric_definition": F.lit(CUSTOMER_DEFINITION),
        "rfm_snapshot_date": F.col("rfm_snapshot_date"),
        "rfm_segment_count": F.col("rfm_segment_count"),
    }
    return metrics.select(*(value.alias(name) for name, value in fields.items()))


def _compute_totals(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate lines by (invoice, customer, country, month) and by (stock code, description)."""
    invoice_keys = ["invoice_no", "customer_id", "country", "month"]
    product_keys = ["stock_code", "description"]
    totals = materialize(
        rfm.with_activity_columns(lines)
        .withColumn("month", truncate_to_month("invoice_at"))
        .groupingSets([invoice_keys, product_keys], *invoice_keys, *product_keys)
        .agg(
            F.grouping("invoice_no").alias("is_item"),
            F.count("*").alias("lines"),
            total(F.when(is_sale(), F.col("line_revenue_gbp"))).alias("revenue"),
            F.bool_or(is_purchase()).alias("has_purchase"),
            F.min("line_at").alias("first_line_at"),
            F.max("line_at").alias("line_at"),
            F.max("purchase_at").alias("purchase_at"),
            total("spend").alias("spend"),
        ),
        partition_by="is_item",
    )
    return totals.filter("is_item = 0"), totals.filter("is_item = 1")


def _compute_line_metrics(invoice_totals: DataFrame) -> DataFrame:
    """Compute overall totals, date range, top country, and highest- and lowest-revenue months."""

    def first_ranked(key: str, sort_expr: str) -> Column:
        has_sales = F.isnotnull(key) & F.isnotnull("revenue_gbp")
        return F.min(F.when(has_sales, F.struct(F.expr(sort_expr), key, "revenue_gbp")))

    is_month_row = F.isnotnull("month")
    return materialize(
        invoice_totals.groupingSets([["country"], ["month"]], "country", "month")
        .agg(
            F.sum("lines").alias("lines"),
            total("revenue").alias("revenue_gbp"),
            F.min("first_line_at").alias("start"),
            F.max("line_at").alias("end"),
        )
        .agg(
            coalesce_zero(F.sum(F.when(is_month_row, F.col("lines")))).alias("lines"),
            total(F.when(is_month_row, coalesce_zero("revenue_gbp"))).alias("revenue"),
            truncate_to_day(F.min("start")).alias("date_start"),
            truncate_to_day(F.max("end")).alias("date_end"),
            first_ranked("country", "-revenue_gbp").alias("top_country"),
            first_ranked("month", "-revenue_gbp").alias("best"),
            first_ranked("month", "+revenue_gbp").alias("worst"),
        )
    )


def _compute_order_metrics(invoice_totals: DataFrame) -> DataFrame:
    orders = invoice_totals.groupBy("invoice_no").agg(
        total("revenue").alias("net_revenue_gbp"),
        F.bool_or("has_purchase").alias("is_order"),
    )
    return compute_value_ranks(orders.filter("is_order"), "net_revenue_gbp").agg(
        coalesce_zero(F.sum("ties")).alias("orders"),
        percentile("net_revenue_gbp", 0.5).alias("median_order"),
    )


def _compute_customer_metrics(scores: DataFrame) -> DataFrame:
    return scores.agg(
        F.count("*").alias("buyers"),
        F.count_if(is_repeat_customer("frequency")).alias("repeat_buyers"),
        F.max("snapshot_date").alias("rfm_snapshot_date"),
        F.count_distinct("segment").alias("rfm_segment_count"),
    )


def _get_top_product(product_totals: DataFrame) -> DataFrame:
    sort_key = F.struct(
        F.expr("-revenue_gbp"), "stock_code", "description", "revenue_gbp"
    )
    return (
        fill_descriptions(product_totals, weight="lines")
        .filter("revenue IS NOT NULL")
        .groupBy("stock_code", "description")
        .agg(total("revenue").alias("revenue_gbp"))
        .agg(F.min(sort_key).alias("top_product"))
    )
