"""Exact deduplication of a stream of raw lines, with no time limit on when duplicates arrive.

A state store would have to retain every line indefinitely. Duplicates share their ``invoice_at``,
so each batch is checked against the table of previously seen lines instead, reading only the dates
present in the batch. A Bloom filter built from the batch prunes those rows before the shuffle, so
a late line doesn't cause a full day of data to be shuffled.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import date_key, truncate_to_month
from tillwise.operators.joins import (
    FILTER_CAPACITY,
    null_safe_anti_join,
    bloom_semi_join,
)
from tillwise.plans.cleaning import deduplicate_lines
from tillwise.schemas import (
    BIGINT,
    CLASSIFIED_LINES_SCHEMA,
    TIMESTAMP_NTZ,
    DATE,
    LINE_FIELDS,
    extend_schema,
)
from tillwise.sources.folders import materialize
from tillwise.sources.parts import StreamTable

SEEN_LINES = extend_schema(
    CLASSIFIED_LINES_SCHEMA, received_at=TIMESTAMP_NTZ, date_key=BIGINT, month=DATE
)


class DeduplicatedLineStore:
    """Stores each distinct valid line with the time it was first received."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_columns = ["date_key", "invoice_no", "stock_code"]
        self.table = StreamTable(
            spark, path, SEEN_LINES, key_columns, partition_by=["month"]
        )

    def add(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``raw_df`` within and across batches, then store and return the new lines."""
        lines = deduplicate_lines(
            raw_df, [F.min("received_at").alias("received_at")]
        ).withColumns(
            {
                "date_key": date_key("invoice_at"),
                "month": truncate_to_month("invoice_at"),
            }
        )
        if batch_id:
            lines = materialize(lines)
            lines = null_safe_anti_join(
                lines, self.possible_copies(lines, batch_id), LINE_FIELDS
            )
        return self.table.write_part(
            batch_id, lines.sortWithinPartitions("month", "date_key")
        )

    def possible_copies(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return candidate duplicates of the materialized ``lines`` from earlier batches.

        The days with the fewest rows in ``lines`` use the Bloom filter, up to its capacity. The
        remaining days make up most of the batch and are compared in full.
        """
        seen_lines = self.table.read(before=batch_id)
        daily_counts = lines.groupBy("month", "date_key").count()
        days = sorted(
            daily_counts.collect(), key=lambda day: day["count"]
        )  # One row per day.
        cutoff = sum(
            total <= FILTER_CAPACITY
            for total in accumulate(day["count"] for day in days)
        )
        is_sparse_day = _build_date_predicate(days[:cutoff])
        is_dense_day = _build_date_predicate(days[cutoff:])
        candidates = bloom_semi_join(
            seen_lines.filter(is_sparse_day), lines.filter(is_sparse_day), LINE_FIELDS
        )
        return candidates.union(seen_lines.filter(is_dense_day))


def prefilter_by_batch_invoices(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return stored rows whose ``invoice_no`` is in ``batch_df``, possibly with false positives."""
    # Invoice numbers are sequential, so this range lets the scan skip all but recent files.
    low, high = batch_df.selectExpr(
        "min(nullif(invoice_no, ''))", "max(invoice_no)"
    ).first()
    in_range = (F.col("invoice_no") == "") | F.col("invoice_no").between(low, high)
    return bloom_semi_join(stored_df.filter(in_range), batch_df, ["invoice_no"])


def _build_date_predicate(days: list[Row]) -> str:
    """Build a SQL predicate for ``days``, using literals so the scan can prune other dates."""
    months = ", ".join(dict.fromkeys(f"DATE '{day.month}'" for day in days))
    date_keys = ", ".join(str(day.date_key) for day in days)
    return f"month IN ({months}) AND date_key IN ({date_keys})" if days else "false"
