"""Queries that backfill the streaming jobs by replaying a stored table in micro-batches.

Each returns the job's final table. To resume an interrupted run, rerun it with the same ``output``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.queries import inputs
from tillwise.sources.folders import output_folder
from tillwise.streaming import fact_lines, raw_lines
from tillwise.streaming.replay import replay


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming raw lines, appending each valid line once."""
    job = raw_lines.CleanLines(spark, output_folder(spark, output))
    return replay(job, inputs.read_raw_lines(spark, data_dir))


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the monthly KPIs as raw lines arrive."""
    job = raw_lines.MonthlyKpis(spark, output_folder(spark, output))
    return replay(job, inputs.read_raw_lines(spark, data_dir))


def stream_daily_country_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily net revenue per country, tracking late-arriving sales separately."""
    job = raw_lines.DailyCountryRevenue(spark, output_folder(spark, output))
    return replay(job, inputs.read_raw_lines(spark, data_dir))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit raw lines by ingestion date, flagging days that exceed the rejection threshold."""
    job = raw_lines.QualityMonitor(spark, output_folder(spark, output))
    return replay(job, inputs.read_raw_lines(spark, data_dir))


def stream_unknown_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor raw lines for stock codes missing from the product dimension."""
    dim_product = inputs.read_star_table(spark, data_dir, "dim_product")
    job = raw_lines.UnknownProducts(spark, output_folder(spark, output), dim_product)
    return replay(job, inputs.read_raw_lines(spark, data_dir))


def stream_order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate fact lines into orders, updating the totals as more lines arrive."""
    job = fact_lines.OrderTotals(spark, output_folder(spark, output))
    return replay(job, inputs.read_fact(spark, data_dir))


def stream_customer_measures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's purchases, spend and repeat status as fact lines arrive."""
    job = fact_lines.CustomerMeasures(spark, output_folder(spark, output))
    return replay(job, inputs.read_fact(spark, data_dir))


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect purchases that are cancelled within an hour."""
    job = fact_lines.QuickCancellations(spark, output_folder(spark, output))
    return replay(job, inputs.read_fact(spark, data_dir))
