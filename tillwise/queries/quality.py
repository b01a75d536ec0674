"""Audits of the raw lines and data quality checks on the stored and staged star schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs import batch
from tillwise.operators.joins import union_by_name
from tillwise.plans import audit, checks, drift
from tillwise.queries import inputs
from tillwise.sources.folders import output_folder
from tillwise.sources.tables import STAGED_NAMES, read_staged_star


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the data quality report as JSON with nested summary metrics, and return its counts."""
    raw = inputs.read_raw_lines(spark, data_dir)
    return batch.write_reports(raw, output_folder(spark, output)).drop(
        "summary_metrics"
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines, with their number of raw variants and excess revenue."""
    return audit.find_duplicate_lines(inputs.read_raw_lines(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw line amounts to net revenue for each month."""
    return audit.revenue_reconciliation(
        audit.count_line_occurrences(inputs.read_raw_lines(spark, data_dir))
    )


def invoice_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers, countries or dates."""
    return audit.find_inconsistent_invoices(inputs.lines(spark, data_dir))


def fact_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check business rules and referential integrity in the stored and staged fact tables."""
    stars = {
        "stored": inputs.read_star(spark, data_dir),
        "staged": read_staged_star(spark, data_dir),
    }
    return union_by_name(
        checks.fact_issues(star).select(F.lit(name).alias("star"), "*")
        for name, star in stars.items()
    )


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each warehouse constraint in the staged export."""
    violations = checks.constraint_violations(read_staged_star(spark, data_dir))
    return violations.replace(STAGED_NAMES, subset=["table_name"])


def fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact rows that violate business rules, corrected and ready to stage."""
    return checks.fact_corrections(inputs.read_fact(spark, data_dir))


def daily_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days with zero or unusually low purchase volume in the warehouse."""
    dim_date = inputs.read_star_table(spark, data_dir, "dim_date")
    return checks.volume_gaps(inputs.read_fact(spark, data_dir), dim_date)


def load_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in six columns between the clean lines and the warehouse."""
    return drift.compute_load_drift(
        inputs.read_fact(spark, data_dir), inputs.lines(spark, data_dir)
    )
