"""Queries for ingesting, cleaning and profiling raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.batch import LINES_EXPORT, write_clean_lines
from tillwise.plans import cleaning, deliveries, profiling
from tillwise.queries import inputs
from tillwise.schemas import CLEAN_LINES_SCHEMA, LINE_FIELDS
from tillwise.sources.exports import read_csv, write_csv
from tillwise.sources.folders import materialize, output_folder
from tillwise.sources.tables import write_table


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for required columns and report which deliveries are accepted."""
    checked = deliveries.with_header_check(inputs.read_deliveries(spark, data_dir))
    return deliveries.build_header_report(
        materialize(checked.drop("csv_text", "header"))
    )


def scan_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the accepted files into raw lines and quarantine malformed lines."""
    scanned = materialize(
        deliveries.scan_lines(inputs.read_deliveries(spark, data_dir))
    )
    malformed = deliveries.get_malformed_lines(scanned)
    write_table(malformed, output_folder(spark, output), "malformed_lines")
    return scanned.drop("line_text")


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and cast the raw fields without dropping any rows."""
    return cleaning.normalize(inputs.read_raw_lines(spark, data_dir)).select(
        "source_row", *LINE_FIELDS
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw lines with missing or unparseable required fields and list those fields."""
    rejects = cleaning.rejected_lines(inputs.read_raw_lines(spark, data_dir))
    return write_table(rejects, output_folder(spark, output), "rejected_lines").select(
        "source_row", "received_at", "missing_fields", "unreadable_fields"
    )


def clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of valid, deduplicated, classified lines with missing descriptions filled."""
    return write_clean_lines(
        inputs.read_raw_lines(spark, data_dir), output_folder(spark, output)
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the clean lines as CSV and read them back with the declared schema."""
    output_dir = output_folder(spark, output)
    write_csv(inputs.clean_lines(spark, data_dir), output_dir, LINES_EXPORT)
    return read_csv(spark, output_dir, LINES_EXPORT, CLEAN_LINES_SCHEMA)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column in the clean lines."""
    return profiling.profile_columns(
        inputs.clean_lines(spark, data_dir).drop("source_row")
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, stddev, min, max and exact percentiles of quantity, price and line revenue."""
    return profiling.profile_numeric_columns(inputs.lines(spark, data_dir))


def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean lines per combination of the cancellation, return and eligibility flags."""
    return profiling.count_lines_by_flags(inputs.lines(spark, data_dir))


def top_countries_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by clean line count."""
    return profiling.top_countries_by_lines(inputs.lines(spark, data_dir))
