"""Incremental file ingestion, where a redelivered file replaces its previously loaded lines.

A ledger records every processed delivery. Each run writes its lines and quarantine records first,
then commits by writing its ledger entries. Its output is not visible until that commit, so an
interrupted run is retried in full, and deliveries may arrive out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import coalesce_zero, total
from tillwise.operators.joins import lookup_join
from tillwise.plans import cleaning
from tillwise.plans.deliveries import (
    get_latest_accepted_deliveries,
    scan_lines,
    with_header_check,
)
from tillwise.schemas import (
    BIGINT,
    CLASSIFIED_LINES_SCHEMA,
    TIMESTAMP_NTZ,
    BOOLEAN,
    INT,
    LINE_FIELDS,
    TEXT,
    extend_schema,
    build_schema,
)
from tillwise.session import run_concurrently
from tillwise.sources.folders import materialize, temporary_tables
from tillwise.sources.parts import AppendTable

LEDGER_SCHEMA = build_schema(
    delivery_id=BIGINT,
    file_name=TEXT,
    received_at=TIMESTAMP_NTZ,
    accepted=BOOLEAN,
    missing_columns=TEXT,
)
LOADED_LINES_SCHEMA = extend_schema(
    CLASSIFIED_LINES_SCHEMA, delivery_id=BIGINT, line_no=INT
)
QUARANTINE_SCHEMA = build_schema(
    delivery_id=BIGINT, line_no=INT, reason=TEXT, line_text=TEXT
)


class FileIngest:
    """Manages the ledger, loaded lines and quarantine tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._ledger = AppendTable(spark, f"{location}/ledger", LEDGER_SCHEMA)
        self._lines = AppendTable(spark, f"{location}/lines", LOADED_LINES_SCHEMA)
        self._quarantine = AppendTable(
            spark, f"{location}/quarantine", QUARANTINE_SCHEMA
        )

    @temporary_tables()
    def run(self, deliveries: DataFrame) -> None:
        """Ingest the ``deliveries`` that are not yet recorded in the ledger."""
        arrival_times = deliveries.select("delivery_id", "received_at")
        unprocessed = materialize(
            arrival_times.join(self.ledger(), "delivery_id", "left_anti")
        )
        [min_received_at] = unprocessed.selectExpr(
            "CAST(min(received_at) AS string)"
        ).first()
        if min_received_at is None:
            return
        # Filter by timestamp so the scan can skip the contents of older, processed deliveries.
        recent = deliveries.filter(F.col("received_at") >= min_received_at)
        pending = recent.join(
            unprocessed.select("delivery_id"), "delivery_id", "left_semi"
        )
        parsed = materialize(_parse_deliveries(pending))
        valid_lines = (
            parsed.filter("reason IS NULL")
            .groupBy("delivery_id", *LINE_FIELDS)
            .agg(F.min("line_no").alias("line_no"))
        )
        run_no = self._ledger.next_part_number()
        run_concurrently(
            self.spark,
            [
                lambda: self._lines.write_part(
                    run_no, cleaning.classify_lines(valid_lines)
                ),
                lambda: self._quarantine.write_part(
                    run_no, parsed.filter("reason IS NOT NULL")
                ),
            ],
        )
        self._ledger.write_part(run_no, with_header_check(pending))

    def ledger(self) -> DataFrame:
        """Return all processed deliveries, whether accepted or rejected."""
        return self._ledger.read()

    def lines(self) -> DataFrame:
        """Return the lines of each file's latest accepted delivery, with the ``file_name``.

        Superseded lines are filtered out on read, so replacing one file never rewrites another.
        """
        latest = get_latest_accepted_deliveries(self.ledger())
        return lookup_join(
            self._of_finished_runs(self._lines), latest, ["delivery_id"], "inner"
        )

    def quarantine(self) -> DataFrame:
        """Return the raw ``malformed`` and ``rejected`` lines of all accepted deliveries."""
        return self._of_finished_runs(self._quarantine)

    def status(self) -> DataFrame:
        """Return each file's delivery count and load metrics for its latest accepted delivery."""
        ledger = self.ledger()
        quarantine_counts = (
            self.quarantine()
            .groupBy("delivery_id")
            .agg(
                F.expr("count_if(reason = 'malformed') AS malformed_lines"),
                F.expr("count_if(reason = 'rejected') AS rejected_lines"),
            )
        )
        loaded_totals = (
            self.lines()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("loaded_lines"),
                total("line_revenue_gbp").alias("revenue_gbp"),
            )
        )
        latest = get_latest_accepted_deliveries(ledger).join(
            quarantine_counts, "delivery_id", "left"
        )
        metric_columns = (
            "malformed_lines",
            "rejected_lines",
            "loaded_lines",
            "revenue_gbp",
        )
        return (
            ledger.groupBy("file_name")
            .agg(F.count("*").alias("deliveries"))
            .join(latest, "file_name", "left")
            .join(loaded_totals, "file_name", "left")
            .select(
                "file_name",
                "deliveries",
                F.col("delivery_id").alias("loaded_delivery_id"),
                *(coalesce_zero(name).alias(name) for name in metric_columns),
            )
        )

    def _of_finished_runs(self, table: AppendTable) -> DataFrame:
        return table.read(before=self._ledger.next_part_number())


def _parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse and normalize lines. Invalid lines get a ``reason`` and retain their raw text."""
    reason = F.when(~F.col("well_formed"), "malformed").when(
        ~cleaning.is_valid(), "rejected"
    )
    return (
        cleaning.normalize(scan_lines(deliveries))
        .withColumn("reason", reason)
        .withColumn("line_text", F.expr("IF(reason IS NULL, NULL, line_text)"))
    )
