"""A copy of the fact table optimized for lookups.

The table is partitioned by month, so date-range lookups benefit from partition pruning. Each
partition is sorted by country, customer and product to enable data skipping via Parquet statistics.
Invoice lookups have no date filter, so a small sorted index maps each invoice to its months.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_day, truncate_to_month
from tillwise.schemas import (
    DATE,
    FACT_SALES_LINE_SCHEMA,
    TEXT,
    extend_schema,
    build_schema,
)
from tillwise.session import run_concurrently

_LINES_SCHEMA = extend_schema(FACT_SALES_LINE_SCHEMA, month=DATE)
_INDEX_SCHEMA = build_schema(invoice_no=TEXT, month=DATE)

# End with the unique id so range partitioning can split rows with the same customer and product.
_SORT_COLUMNS = ("month", "country", "customer_id", "product_code", "sale_line_id")


class FactLookups:
    """Manages the lookup-optimized fact table and its invoice index under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._lines_path = f"{location}/fact_by_month"
        self._index_path = f"{location}/invoice_months"

    def store(self, fact: DataFrame) -> None:
        """Write the full fact table and its invoice index, overwriting any existing copy."""
        with_month = fact.withColumn("month", truncate_to_month("invoice_at"))
        lines = with_month.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
        writer = lines.write.partitionBy("month").option(
            "partitionOverwriteMode", "static"
        )
        index = (
            with_month.select("invoice_no", "month").distinct().orderBy("invoice_no")
        )
        run_concurrently(
            self.spark,
            [
                lambda: writer.parquet(self._lines_path, "overwrite"),
                lambda: index.write.parquet(self._index_path, "overwrite"),
            ],
        )

    def invoice(self, invoice_no: str) -> DataFrame:
        """Return all lines of an invoice, regardless of date."""
        invoice_filter = F.col("invoice_no") == invoice_no
        index = self.spark.read.schema(_INDEX_SCHEMA).parquet(self._index_path)
        months = [
            row.month for row in index.filter(invoice_filter).collect()
        ]  # One row per month.
        return (
            self._lines()
            .filter(F.col("month").isin(months) & invoice_filter)
            .drop("month")
        )

    def within(
        self, column: str, value: str | int, start_date: date, end_date: date
    ) -> DataFrame:
        """Look up lines by ``customer_id``, ``product_code`` or ``country`` within a date range."""
        return (
            self._lines()
            .filter(F.col("month").between(start_date.replace(day=1), end_date))
            .filter(
                truncate_to_day("invoice_at").between(start_date, end_date)
                & (F.col(column) == value)
            )
            .drop("month")
        )

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(_LINES_SCHEMA).parquet(self._lines_path)
