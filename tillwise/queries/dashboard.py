"""Queries that precompute exact and approximate dashboard aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import dashboard, estimates, rfm
from tillwise.queries import inputs
from tillwise.sources.folders import materialize, output_folder
from tillwise.sources.tables import write_table


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute overview KPIs for every combination of year, quarter and country filters."""
    dim_date = inputs.read_star_table(spark, data_dir, "dim_date")
    return dashboard.build_overview_slices(inputs.read_fact(spark, data_dir), dim_date)


def sliced_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute product sales for every combination of month, country and product filters."""
    return dashboard.build_product_slices(inputs.read_fact(spark, data_dir))


def sliced_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute customer KPIs for every combination of country and segment filters."""
    lines = materialize(inputs.lines(spark, data_dir).drop("stock_code", "description"))
    return dashboard.build_customer_slices(lines, rfm.compute_scores(lines))


def approx_sliced_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per month and country, and estimate order and customer counts per slice."""
    sketches = estimates.monthly_sketches(inputs.read_fact(spark, data_dir))
    return estimates.estimate_slice_counts(
        write_table(sketches, output_folder(spark, output), "monthly_sketches")
    )


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 90-day and cumulative distinct customer counts per country."""
    return estimates.estimate_rolling_customers(inputs.read_fact(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of quantity, price and line revenue, per country and overall."""
    return estimates.estimate_numeric_profile(inputs.read_fact(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments using approximate quartile boundaries."""
    return rfm.compute_approximate_scores(inputs.read_fact(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.5% of purchase lines, with estimated counts."""
    return estimates.find_heavy_hitters(inputs.read_fact(spark, data_dir))
