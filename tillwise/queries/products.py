"""Queries for product sales, pricing, returns and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import batch
from tillwise.plans import baskets, catalogue, products, returns
from tillwise.queries import inputs
from tillwise.sources.folders import output_folder
from tillwise.sources.tables import write_table


def product_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export net revenue, net quantity and purchase invoices per stock code and description."""
    performance = products.product_performance(inputs.clean_lines(spark, data_dir))
    return batch.export_metric(
        performance, output_folder(spark, output), "product_performance"
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue, computed from the raw lines."""
    return products.top_products(
        products.product_performance(inputs.clean_lines(spark, data_dir))
    )


def product_description_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each stock code's description history with effective date ranges."""
    history = catalogue.build_description_history(
        inputs.read_distinct_lines(spark, data_dir)
    )
    return write_table(
        history, output_folder(spark, output), "product_description_history"
    )


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product, linked by shared descriptions."""
    return catalogue.find_code_families(inputs.read_distinct_lines(spark, data_dir))


def stock_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stock codes that appear to be missing leading zeros to their original codes."""
    return catalogue.find_codes_missing_leading_zeros(
        inputs.read_distinct_lines(spark, data_dir)
    )


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse products in the top twenty ranks by net revenue, with revenue share."""
    dim_product = inputs.read_star_table(spark, data_dir, "dim_product")
    ranking = products.rank_products(inputs.read_fact(spark, data_dir), dim_product)
    return ranking.orderBy("revenue_rank", "product_code")


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue in each country."""
    return products.get_top_products_by_country(inputs.read_fact(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net revenue and assign ABC classes."""
    return products.assign_abc_classes(inputs.read_fact(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from the product's median, which are likely data entry errors."""
    return products.find_price_outliers(inputs.read_fact(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in gross revenue into price, volume and assortment effects."""
    return products.compute_price_volume_bridge(inputs.read_fact(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units returned, cancelled and written down with units purchased, per product."""
    return returns.compute_return_rates(inputs.read_fact(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to its most likely original purchase."""
    return returns.match_cancellations(inputs.read_fact(spark, data_dir))


def return_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned and cancelled units to earlier purchases in FIFO order."""
    return returns.allocate_returns(inputs.read_fact(spark, data_dir))


def kept_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute identified customers' revenue after returns and cancellations, by purchase month."""
    return returns.compute_retained_revenue(inputs.read_fact(spark, data_dir))


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules for co-purchased product pairs, with confidence and lift."""
    return baskets.compute_association_rules(inputs.read_fact(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from the purchase baskets."""
    return baskets.mine_frequent_itemsets(inputs.read_fact(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.compute_product_centrality(inputs.read_fact(spark, data_dir))
