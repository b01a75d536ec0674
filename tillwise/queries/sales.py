"""Revenue and order queries over the raw lines and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import batch
from tillwise.plans import sales
from tillwise.queries import inputs
from tillwise.sources.folders import materialize, output_folder


def analysis_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the single-row business summary of the raw lines as JSON, and return it."""
    return batch.write_summary(
        inputs.lines(spark, data_dir), output_folder(spark, output)
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw lines into orders with their date, customer and net revenue."""
    lines = inputs.lines(spark, data_dir)
    return sales.compute_order_totals(lines, "source_row").drop("line_count")


def monthly_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export monthly net revenue, line and order counts and average order value from raw lines."""
    monthly = sales.monthly_kpis(inputs.lines(spark, data_dir))
    return batch.export_metric(monthly, output_folder(spark, output), "monthly_kpis")


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the five most recent months with sales."""
    return sales.get_latest_months(sales.monthly_kpis(inputs.lines(spark, data_dir)))


def country_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export net revenue, purchase invoices and purchasing customers per country."""
    countries = sales.compute_country_performance(inputs.lines(spark, data_dir))
    return batch.export_metric(
        countries, output_folder(spark, output), "country_performance"
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by net revenue, with revenue share."""
    countries = sales.compute_country_performance(inputs.lines(spark, data_dir))
    return sales.get_top_countries(materialize(countries))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warehouse's net revenue, orders, purchasing customers and average order value."""
    return sales.kpi_overview(inputs.read_fact(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's net revenue in the warehouse with the previous month that had sales."""
    dim_date = inputs.read_star_table(spark, data_dir, "dim_date")
    return sales.compute_monthly_growth(inputs.read_fact(spark, data_dir), dim_date)


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warehouse countries by descending net revenue, with orders and purchasing customers."""
    return sales.country_revenue(inputs.read_fact(spark, data_dir))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of order value, per month and overall."""
    orders = sales.compute_order_totals(
        inputs.read_fact(spark, data_dir), "sale_line_id"
    )
    return sales.compute_order_value_quantiles(orders)


def rolling_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of net revenue, rolling revenue and active customers."""
    return sales.compute_rolling_daily_kpis(inputs.read_fact(spark, data_dir))
