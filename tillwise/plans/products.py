"""Product sales and pricing metrics. Service codes, such as freight, are treated as products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_month
from tillwise.functions.money import coalesce_zero, safe_divide, total, sum_where
from tillwise.functions.rules import count_distinct_in_purchases, is_purchase, is_sale
from tillwise.operators.joins import lookup_join, scalar_aggregate, salted_lookup_join
from tillwise.operators.ordered import SortedRanges, group_sum, running_sum
from tillwise.operators.quantiles import percentile, compute_value_ranks
from tillwise.operators.ranking import top_rows
from tillwise.sources.folders import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of the
# products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def sales_aggregates(needs_dedup_sql: str = "true") -> list[Column]:
    """Return aggregate expressions for net revenue, net quantity and purchase invoice count.

    Where ``needs_dedup_sql`` is false, a line's invoice number must be unique within its group.
    These lines skip the distinct count, so their invoice numbers aren't shuffled.
    """
    invoice = F.when(is_purchase(), F.col("invoice_no"))
    needs_dedup = F.expr(needs_dedup_sql)
    invoice_count = F.count_distinct(F.when(needs_dedup, invoice)) + F.count(
        F.when(~needs_dedup, invoice)
    )
    return [
        total("line_revenue_gbp").alias("revenue_gbp"),
        F.sum("quantity").alias("quantity_net"),
        invoice_count.alias("invoice_count"),
    ]


def performance_sort_order() -> list[Column | str]:
    """Return the product performance sort keys: revenue descending, then code and description."""
    return [F.desc("revenue_gbp"), "product_code", "description"]


def product_performance(
    clean_lines: DataFrame, needs_dedup_sql: str = "true"
) -> DataFrame:
    """Compute ``sales_aggregates`` over cleaned sales lines per stock code and description."""
    return (
        clean_lines.filter(is_sale())
        .groupBy(F.col("stock_code").alias("product_code"), "description")
        .agg(*sales_aggregates(needs_dedup_sql))
    )


def top_products(performance: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top rows by revenue from the output of ``product_performance``."""
    return top_rows(performance, performance_sort_order(), top_n)


def rank_products(
    fact: DataFrame, dim_product: DataFrame, ranks: int = 20
) -> DataFrame:
    """Return products in the top ``ranks`` dense ranks by net revenue, with their revenue share.

    Only products present in ``dim_product`` are considered.
    """
    products = materialize(
        fact.filter(is_sale())
        .groupBy("product_code")
        .agg(
            total("line_revenue_gbp").alias("revenue_gbp"),
            F.sum("quantity").alias("net_quantity"),
        )
        .join(dim_product, "product_code")
    )
    revenue_ranks = top_rows(
        products.select("revenue_gbp").distinct(), [F.desc("revenue_gbp")], ranks
    )
    top_products = products.join(F.broadcast(revenue_ranks), "revenue_gbp")
    return _with_invoice_count(top_products, fact, ["product_code"]).select(
        "product_code",
        "product_description",
        "revenue_gbp",
        "net_quantity",
        "invoice_count",
        F.col("place").alias("revenue_rank"),
        safe_divide(
            "revenue_gbp", scalar_aggregate(products, total("revenue_gbp"))
        ).alias("revenue_share"),
    )


def get_top_products_by_country(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top products by net revenue, with their share of country revenue."""
    keys = ["country", "product_code"]
    products = materialize(
        fact.filter(is_sale())
        .groupBy(*keys)
        .agg(total("line_revenue_gbp").alias("revenue_gbp"))
    )
    top_products = top_rows(
        products, [F.desc("revenue_gbp"), "product_code"], top_n, by=["country"]
    )
    country_totals = products.groupBy("country").agg(
        total("revenue_gbp").alias("country_revenue")
    )
    return _with_invoice_count(
        top_products.join(country_totals, "country"), fact, keys
    ).select(
        "country",
        "place",
        "product_code",
        "revenue_gbp",
        "invoice_count",
        safe_divide("revenue_gbp", "country_revenue").alias("country_share"),
    )


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Assign ABC classes by cumulative revenue share to products with positive net revenue."""
    products = (
        fact.filter(is_sale())
        .groupBy("product_code")
        .agg(total("line_revenue_gbp").alias("revenue_gbp"))
        .filter("revenue_gbp > 0")
    )
    ranked = SortedRanges.of(
        products, [F.desc("revenue_gbp"), "product_code"]
    ).with_columns(
        place=running_sum(F.lit(1)),
        so_far=running_sum("revenue_gbp"),
        everything=group_sum("revenue_gbp"),
    )
    class_exprs = (
        F.when(
            F.expr(f"100 * (so_far - revenue_gbp) < {threshold} * everything"), label
        )
        for label, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.rows.select(
        "product_code",
        "revenue_gbp",
        "place",
        safe_divide("so_far", "everything").alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def compute_median_prices(priced_lines: DataFrame) -> DataFrame:
    """Compute each product's exact median unit price as the decimal column ``median_price``."""
    return (
        compute_value_ranks(priced_lines, "unit_price_gbp", by=["product_code"])
        .groupBy("product_code")
        .agg(
            percentile("unit_price_gbp", 0.5)
            .cast("decimal(19,5)")
            .alias("median_price")
        )
    )


def find_price_outliers(fact: DataFrame, factor: int = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median."""
    priced_lines = fact.filter(is_sale() & F.expr("unit_price_gbp > 0"))
    price = F.col("unit_price_gbp")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    medians = materialize(compute_median_prices(priced_lines))
    return (
        salted_lookup_join(
            priced_lines, medians, ["product_code"], "sale_line_id", "inner"
        )
        .select(
            "sale_line_id",
            "product_code",
            "unit_price_gbp",
            median.cast("double").alias("median_price_gbp"),
            safe_divide(price, median).alias("price_ratio"),
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def compute_price_volume_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each month's change in gross revenue from the previous month with purchases.

    Products bought in both months contribute a volume effect and a price effect. Those bought only
    in the current month go to ``appeared_gbp``, and only in the prior month to ``vanished_gbp``.
    """
    product_window = Window.partitionBy("product_code").orderBy("month")
    product_months = (
        fact.filter(is_purchase())
        .groupBy("product_code", truncate_to_month("invoice_at").alias("month"))
        .agg(
            F.sum("line_revenue_gbp").alias("revenue"), F.sum("quantity").alias("units")
        )
        .withColumn(
            "last", F.lag(F.struct("month", "revenue", "units")).over(product_window)
        )
    )
    # Aggregate by month and each product's previous purchase month: one row per pair of months.
    month_pairs = product_months.groupBy(
        "month", F.col("last.month").alias("last_month")
    ).agg(
        total("revenue").alias("revenue"),
        total("last.revenue").alias("last_revenue"),
        F.sum(
            safe_divide(F.expr("(units - last.units) * last.revenue"), "last.units")
        ).alias("volume"),
        F.sum(
            safe_divide(
                F.expr("revenue * last.units - last.revenue * units"), "last.units"
            )
        ).alias("price"),
    )
    prior_months_window = Window.orderBy(F.unix_date("month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    in_both_months = F.expr("last_month = prior_month")
    monthly = (
        month_pairs.withColumn("prior_month", F.max("month").over(prior_months_window))
        .groupBy("month", "prior_month")
        .agg(
            total("revenue").alias("revenue"),
            sum_where(in_both_months, "revenue").alias("kept"),
            sum_where(in_both_months, "last_revenue").alias("prior_kept"),
            coalesce_zero(F.sum(F.when(in_both_months, F.col("volume")))).alias(
                "volume_effect_gbp"
            ),
            coalesce_zero(F.sum(F.when(in_both_months, F.col("price")))).alias(
                "price_effect_gbp"
            ),
        )
        .withColumn("prior_revenue", F.lag("revenue").over(Window.orderBy("month")))
    )
    return monthly.filter("prior_month IS NOT NULL").selectExpr(
        "month",
        "prior_month",
        "revenue - prior_revenue AS revenue_change_gbp",
        "volume_effect_gbp",
        "price_effect_gbp",
        "revenue - kept AS appeared_gbp",
        "prior_kept - prior_revenue AS vanished_gbp",
    )


def _with_invoice_count(
    top_products: DataFrame, fact: DataFrame, keys: list[str]
) -> DataFrame:
    """Add purchase invoice counts for ``top_products`` only, to avoid shuffling all fact rows."""
    top_products = materialize(top_products)
    purchases = lookup_join(fact.filter(is_purchase()), top_products, keys, "left_semi")
    counts = purchases.groupBy(*keys).agg(
        F.count_distinct("invoice_no").alias("invoice_count")
    )
    return top_products.join(counts, keys, "left").withColumn(
        "invoice_count", coalesce_zero("invoice_count")
    )
