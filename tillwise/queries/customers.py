"""Queries for customer value, segmentation and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs import batch
from tillwise.plans import customers, rfm
from tillwise.queries import inputs
from tillwise.sources.folders import output_folder


def customer_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each purchasing customer's RFM (recency, frequency, monetary) scores and segment."""
    scores = rfm.compute_scores(inputs.lines(spark, data_dir))
    return batch.export_metric(scores, output_folder(spark, output), "customer_rfm")


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export customer count, spend and purchase frequency per RFM segment."""
    segments = rfm.summarize_segments(rfm.compute_scores(inputs.lines(spark, data_dir)))
    return batch.export_metric(
        segments, output_folder(spark, output), "customer_segments"
    )


def rfm_as_of(
    spark: SparkSession, data_dir: str, snapshot_date: date = date(2023, 7, 1)
) -> DataFrame:
    """Compute RFM scores and segments from the warehouse as of a snapshot date."""
    return rfm.compute_scores(inputs.read_fact(spark, data_dir), snapshot_date)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer transitions between RFM segments across consecutive quarter ends."""
    return rfm.compute_segment_migration(inputs.read_fact(spark, data_dir))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue and invoice count per purchasing customer from the warehouse."""
    return customers.compute_customer_revenue(inputs.read_fact(spark, data_dir))


def repeat_customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count and spend for repeat and one-time buyers."""
    return customers.summarize_repeat_buyers(customer_revenue(spark, data_dir))


def top_quartile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top quartile of customers by gross revenue, in descending order."""
    top_quartile = customers.get_top_quartile(customer_revenue(spark, data_dir))
    return top_quartile.orderBy(F.desc("revenue_gbp"), "customer_id")


def customer_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of gross revenue per customer in bins of 250 GBP."""
    return customers.compute_revenue_histogram(customer_revenue(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for each monthly acquisition cohort."""
    return customers.compute_cohort_retention(inputs.read_fact(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross revenue and orders for new, returning and anonymous buyers."""
    return customers.compute_new_vs_returning(inputs.read_fact(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase intervals and flag those overdue for a purchase."""
    return customers.compute_purchase_intervals(inputs.read_fact(spark, data_dir))
