"""Merge a staged export into the fact table and restate the affected monthly aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import is_in_months
from tillwise.functions.money import coalesce_zero
from tillwise.plans import merges
from tillwise.plans.sales import monthly_activity
from tillwise.schemas import BIGINT, DATE, FACT_TABLE, TOTAL, build_schema
from tillwise.session import for_each_table
from tillwise.sources.folders import materialize
from tillwise.sources.parts import KeyedTable
from tillwise.sources.tables import Star, write_table

MERGED_FACT_TABLE = "merged_fact"
QUARANTINE_TABLE = "staged_fact_quarantine"
MONTHLY_ACTIVITY_SCHEMA = build_schema(
    month=DATE, revenue_gbp=TOTAL, line_count=BIGINT, order_count=BIGINT
)


def merge_staged_fact(existing: Star, staged: Star, output: str) -> DataFrame:
    """Write the merged fact table and quarantined staged rows, and return the merged table.

    The inputs are not modified, so an interrupted merge is safe to rerun.
    """
    valid_rows, quarantined_rows = merges.validate_staged_fact(existing, staged)
    changes = materialize(merges.detect_fact_changes(existing[FACT_TABLE], valid_rows))
    tables = {
        MERGED_FACT_TABLE: merges.upsert_fact(existing[FACT_TABLE], changes),
        QUARANTINE_TABLE: quarantined_rows,
    }
    return for_each_table(tables, lambda name, df: write_table(df, output, name))[
        MERGED_FACT_TABLE
    ]


class MonthlyActivityTable:
    """Persisted ``monthly_activity`` output that supports restating individual months."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = KeyedTable(
            spark, f"{location}/monthly_activity", MONTHLY_ACTIVITY_SCHEMA, ["month"]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the months with sales. Later writes do not affect the result."""
        return self._table.read().filter("line_count > 0")

    def rebuild(self, fact: DataFrame) -> None:
        """Recompute all months from the fact table."""
        self._table.replace(monthly_activity(fact))

    def restate(self, fact: DataFrame, changes: DataFrame) -> DataFrame:
        """Recompute only the affected months and return their before and after metrics.

        ``changes`` is the materialized output of ``detect_fact_changes``.
        """
        change_counts = merges.count_changes_by_month(changes)
        months = [row.month for row in change_counts.collect()]  # One row per month.
        merged = merges.upsert_fact(fact, changes).filter(
            is_in_months("invoice_at", months)
        )
        # Upsert zeros for a month with no remaining sales to supersede its previous values.
        restated = change_counts.join(monthly_activity(merged), "month", "left").select(
            "month",
            *(
                coalesce_zero(name).alias(name)
                for name in MONTHLY_ACTIVITY_SCHEMA.names[1:]
            ),
        )
        before = self.read()
        self._table.upsert(self._table.parts.next_part_number(), restated)
        return (
            change_counts.join(before.alias("before"), "month", "left")
            .join(self.read().alias("after"), "month", "left")
            .select(
                "month",
                "changed_lines",
                coalesce_zero("before.revenue_gbp").alias("revenue_before_gbp"),
                coalesce_zero("after.revenue_gbp").alias("revenue_after_gbp"),
                coalesce_zero("before.order_count").alias("orders_before"),
                coalesce_zero("after.order_count").alias("orders_after"),
            )
        )
