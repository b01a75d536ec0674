"""Streaming jobs over fact lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.functions.dates import to_event_time
from tillwise.functions.money import total
from tillwise.operators.joins import union_by_name
from tillwise.plans.sales import compute_order_totals
from tillwise.schemas import (
    AMOUNT,
    BIGINT,
    TIMESTAMP_NTZ,
    FACT_SALES_LINE_SCHEMA,
    TEXT,
    TOTAL,
    build_schema,
)
from tillwise.sources.folders import materialize
from tillwise.sources.parts import KeyedTable, StreamTable
from tillwise.streaming.base import StreamJob
from tillwise.streaming.ledger import prefilter_by_batch_invoices

ORDERS = build_schema(
    invoice_no=TEXT,
    order_date=TIMESTAMP_NTZ,
    customer_id=BIGINT,
    line_count=BIGINT,
    net_revenue_gbp=TOTAL,
)
CUSTOMERS = build_schema(
    customer_id=BIGINT,
    first_purchase_at=TIMESTAMP_NTZ,
    last_purchase_at=TIMESTAMP_NTZ,
    frequency=BIGINT,
    monetary_gbp=TOTAL,
)
INVOICES = build_schema(invoice_no=TEXT, customer_id=BIGINT)
QUICK_CANCELLATIONS = build_schema(
    purchase_line_id=BIGINT,
    cancel_line_id=BIGINT,
    customer_id=BIGINT,
    product_code=TEXT,
    seconds_between=BIGINT,
    purchase_revenue_gbp=AMOUNT,
)
# Each row holds a matched pair, a late line, or just the max event time of a batch's on-time lines.
FINDINGS = build_schema(
    pair=QUICK_CANCELLATIONS, late_line=FACT_SALES_LINE_SCHEMA, latest=TIMESTAMP_NTZ
)


class FactLineJob(StreamJob):
    """Base class for streaming jobs that read fact lines."""

    input_schema = FACT_SALES_LINE_SCHEMA
    arrival_column = "invoice_at"


class OrderTotals(FactLineJob):
    """Aggregates lines into order totals and updates them as more lines arrive, however late.

    The state is one small row per invoice.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.orders = KeyedTable(spark, f"{location}/orders", ORDERS, ["invoice_no"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_order_totals(stream_df, "sale_line_id")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.orders.upsert(batch_no, batch_df)

    def result(self) -> DataFrame:
        return self.orders.read()


class CustomerMeasures(FactLineJob):
    """Maintains each customer's first and last purchase, invoice count, spend and repeat status.

    The tables hold one small row per customer and one per invoice. This avoids a per-customer set
    of invoices, which would grow unbounded for the largest accounts.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.invoices = StreamTable(
            spark, f"{location}/invoices", INVOICES, INVOICES.names
        )
        self.customers = KeyedTable(
            spark, f"{location}/customers", CUSTOMERS, ["customer_id"]
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_invoices_df = materialize(
            batch_df.filter(rules.is_scoring_eligible())
            .groupBy(*INVOICES.names)
            .agg(
                F.min("invoice_at").alias("first_purchase_at"),
                F.max("invoice_at").alias("last_purchase_at"),
                total(rules.compute_line_amount()).alias("monetary_gbp"),
            )
        )
        existing_invoices_df = prefilter_by_batch_invoices(
            self.invoices.read(before=batch_no), batch_invoices_df
        )
        new_invoices_df = self.invoices.write_part(
            batch_no,
            batch_invoices_df.join(existing_invoices_df, INVOICES.names, "left_anti"),
        )
        measures = [
            F.min("first_purchase_at").alias("first_purchase_at"),
            F.max("last_purchase_at").alias("last_purchase_at"),
            F.sum("frequency").alias("frequency"),
            total("monetary_gbp").alias("monetary_gbp"),
        ]
        updates_df = union_by_name(
            [batch_invoices_df, new_invoices_df.withColumn("frequency", F.lit(1))]
        )
        self.customers.combine(batch_no, updates_df, measures)

    def result(self) -> DataFrame:
        return self.customers.read().withColumn(
            "customer_type", rules.customer_type("frequency")
        )


class QuickCancellations(FactLineJob):
    """Joins each cancellation to the same customer's recent purchases of the same product.

    Lines may arrive out of ``invoice_at`` order by up to ``max_delay``. This lets a watermark
    evict them from state once they can no longer match. Lines that arrive later than that may
    miss their matches, and are recorded in ``late_lines``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        within_seconds: int = 3600,
        max_delay: str = "1 hour",
    ) -> None:
        super().__init__(spark, location)
        self.within_seconds = within_seconds
        self.max_delay = max_delay
        sort_columns = ["latest", "pair.cancel_line_id"]
        self.findings = StreamTable(
            spark, f"{location}/findings", FINDINGS, sort_columns
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # The time bucket (slot) in the join key spreads hot customer/product keys across tasks and
        # limits comparisons to lines close in time. Cancellations also join to the previous bucket.
        customer_lines_df = stream_df.filter("customer_id IS NOT NULL")
        watermarked_df = (
            customer_lines_df.withColumn("instant", to_event_time(F.col("invoice_at")))
            .withColumn(
                "slot", F.floor(F.unix_seconds("instant") / self.within_seconds)
            )
            .withWatermark("instant", self.max_delay)
        )
        purchases_df = watermarked_df.filter(
            rules.is_purchase() & ~F.col("is_cancelled")
        ).selectExpr(
            "customer_id",
            "product_code",
            "slot",
            "instant AS purchased_at",
            "sale_line_id AS purchase_line_id",
            "line_revenue_gbp AS purchase_revenue_gbp",
        )
        cancellations_df = watermarked_df.filter("is_cancelled").selectExpr(
            "customer_id",
            "product_code",
            "explode(array(slot - 1, slot)) AS slot",
            "instant AS cancelled_at",
            "sale_line_id AS cancel_line_id",
        )
        pairs_df = (
            purchases_df.join(cancellations_df, ["customer_id", "product_code", "slot"])
            .filter(
                "cancelled_at >= purchased_at AND"
                f" cancelled_at <= purchased_at + INTERVAL {self.within_seconds:d} SECONDS"
            )
            .withColumn(
                "seconds_between",
                F.expr(
                    "(unix_micros(cancelled_at) - unix_micros(purchased_at)) div 1000000"
                ),
            )
        )
        candidates_df = customer_lines_df.filter(
            rules.is_purchase() | F.col("is_cancelled")
        )
        pair = F.struct(*QUICK_CANCELLATIONS.names).alias("pair")
        return union_by_name(
            [pairs_df.select(pair), candidates_df.select(F.struct("*").alias("line"))]
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        previous_findings_df = self.findings.read(before=batch_no).filter(
            "latest IS NOT NULL"
        )
        [max_event_time] = previous_findings_df.selectExpr(
            "CAST(max(latest) AS string)"
        ).first()
        watermark = F.lit(max_event_time).cast(TIMESTAMP_NTZ) - F.lit(
            self.max_delay
        ).cast("interval")
        late_line = F.when(F.col("line.invoice_at") <= watermark, F.col("line")).alias(
            "late_line"
        )
        findings_df = batch_df.groupBy("pair", late_line).agg(
            F.max("line.invoice_at").alias("latest")
        )
        self.findings.write_part(batch_no, findings_df)

    def result(self) -> DataFrame:
        return self.findings.read().filter("pair IS NOT NULL").select("pair.*")

    def late_lines(self) -> DataFrame:
        """Return late-arriving purchases and cancellations, which may have missed their matches."""
        return (
            self.findings.read().filter("late_line IS NOT NULL").select("late_line.*")
        )
