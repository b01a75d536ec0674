"""Dashboard aggregates precomputed for every slicer combination. A null slicer means "all".

Distinct counts are not additive, so they are computed exactly for each slice. Lines are
pre-aggregated to the coarsest grain that allows this before being expanded across slices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_month
from tillwise.functions.money import safe_divide, total
from tillwise.functions.rules import is_identified_purchase, is_repeat_customer, is_sale
from tillwise.operators.joins import materialize_or_empty
from tillwise.plans.products import sales_aggregates
from tillwise.plans.sales import kpi_aggregates
from tillwise.plans.star import with_calendar


def build_overview_slices(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Build a KPI cube by year, quarter and country."""
    slicers = ["year", "quarter", "country"]
    # Pre-aggregate by invoice. An invoice counts as a purchase if any of its lines does.
    invoices = (
        with_calendar(fact.filter(is_sale()), dim_date)
        .groupBy(*slicers, "invoice_no", "customer_id", "revenue_eligible")
        .agg(
            F.sum("line_revenue_gbp").alias("line_revenue_gbp"),
            F.max("quantity").alias("quantity"),
        )
    )
    return invoices.cube(*slicers).agg(*kpi_aggregates())


def build_product_slices(fact: DataFrame) -> DataFrame:
    """Aggregate net revenue, net quantity and purchase invoices by month, country and product.

    Almost all invoices belong to one month and country, so their counts are additive across those
    dimensions. Only invoices spanning several months or countries need a distinct count per slice.
    """
    slicers = ["month", "country", "product_code"]
    sales = fact.filter(is_sale()).withColumn("month", truncate_to_month("invoice_at"))
    invoice_slices = sales.select("invoice_no", "month", "country").distinct()
    multi_slice_invoices = materialize_or_empty(
        invoice_slices.groupBy("invoice_no").count().filter("count > 1")
    )
    additive = (
        sales.join(multi_slice_invoices, "invoice_no", "left_anti")
        .groupingSets([slicers, ["month", "country"]], *slicers)
        .agg(*sales_aggregates())
        .withColumn("month", F.expr("explode(array(month, NULL))"))
        .withColumn("country", F.expr("explode(array(country, NULL))"))
    )
    non_additive = (
        sales.join(multi_slice_invoices, "invoice_no", "left_semi")
        .cube(*slicers)
        .agg(*sales_aggregates())
    )
    return (
        additive.unionByName(non_additive)
        .groupBy(*slicers)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in additive.columns
                if name not in slicers
            )
        )
    )


def build_customer_slices(lines: DataFrame, rfm_scores: DataFrame) -> DataFrame:
    """Aggregate customer counts, repeat purchase metrics and spend by country and RFM segment."""
    customers = (
        lines.filter(is_identified_purchase())
        .groupingSets(
            [["customer_id", "country"], ["customer_id"]], "customer_id", "country"
        )
        .agg(
            F.count_distinct("invoice_no").alias("invoices"),
            total("line_revenue_gbp").alias("spend"),
        )
    )
    repeat_customers = F.count_if(is_repeat_customer("invoices"))
    return (
        customers.join(rfm_scores.select("customer_id", "segment"), "customer_id")
        .groupingSets([["country", "segment"], ["country"]], "country", "segment")
        .agg(
            F.count("*").alias("customers"),
            repeat_customers.alias("repeat_customers"),
            safe_divide(repeat_customers, F.count("*")).alias("repeat_share"),
            F.avg("invoices").alias("purchase_frequency"),
            total("spend").alias("monetary_gbp"),
        )
    )
