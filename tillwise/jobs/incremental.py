"""Incremental star schema loads that append cleaned lines without rewriting existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs.compaction import FactTable
from tillwise.operators.joins import null_safe_semi_join, materialize_or_empty
from tillwise.plans.star import build_dimensions, build_fact_table
from tillwise.schemas import DIMENSION_KEYS, FACT_TABLE, STAR_SCHEMAS
from tillwise.session import for_each_table
from tillwise.sources.folders import materialize, temporary_tables
from tillwise.sources.parts import AppendTable
from tillwise.sources.tables import Star

# The source has no line ID, so these columns form the natural key.
LINE_NATURAL_KEY = (
    "invoice_no",
    "product_code",
    "invoice_at",
    "quantity",
    "unit_price_gbp",
    "customer_id",
    "country",
)


class IncrementalStar:
    """The four star schema tables at ``location``. A load appends one complete part per table."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.tables = {
            name: AppendTable(spark, f"{location}/{name}", STAR_SCHEMAS[name])
            for name in DIMENSION_KEYS
        } | {FACT_TABLE: FactTable(spark, f"{location}/{FACT_TABLE}")}

    def read(self) -> Star:
        """Return a snapshot of the tables that is unaffected by later loads."""
        return {name: table.read() for name, table in self.tables.items()}

    def seed(self, star: Star) -> None:
        """Initialize the tables from an existing star schema, skipping any already initialized."""

        def seed_table(name: str, df: DataFrame) -> None:
            if not self.tables[name].part_numbers():
                self.tables[name].append(df)

        for_each_table(star, seed_table)

    @temporary_tables()
    def load(self, lines: DataFrame) -> None:
        """Append missing dimension rows, then the lines not yet in the fact table.

        New rows are identified against the stored tables, so an interrupted load is safe to rerun.
        ``lines`` must be deduplicated, with or without filled descriptions. It is scanned several
        times and should be materialized.
        """
        existing_tables = self.read()

        def append_missing_rows(name: str, dim_df: DataFrame) -> None:
            missing_df = materialize(
                dim_df.join(existing_tables[name], DIMENSION_KEYS[name], "left_anti")
            )
            if not missing_df.isEmpty():
                self.tables[name].append(missing_df)

        for_each_table(build_dimensions(lines), append_missing_rows)
        existing_lines = materialize_or_empty(
            _find_existing_lines(lines, existing_tables[FACT_TABLE]).select(
                "source_row"
            )
        )
        if existing_lines.count() < lines.count():
            new_lines = lines.join(existing_lines, "source_row", "left_anti")
            max_line_id = (
                existing_tables[FACT_TABLE].agg(F.max("sale_line_id")).first()[0]
            )
            self.tables[FACT_TABLE].append(
                build_fact_table(new_lines, max_line_id or 0)
            )


def _find_existing_lines(lines: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return the lines already in the fact table, scanning only the incoming time range."""
    min_invoice_at, max_invoice_at = lines.selectExpr(
        "CAST(min(invoice_at) AS string)", "CAST(max(invoice_at) AS string)"
    ).first()
    facts_in_range = fact_df.filter(
        F.col("invoice_at").between(min_invoice_at, max_invoice_at)
    )
    incoming_lines = lines.withColumnRenamed("stock_code", "product_code")
    return null_safe_semi_join(incoming_lines, facts_in_range, LINE_NATURAL_KEY)
