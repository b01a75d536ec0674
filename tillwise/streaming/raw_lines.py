"""Streaming jobs over raw invoice lines. None of them drops late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.functions.dates import truncate_to_day
from tillwise.operators.joins import union_by_name
from tillwise.plans import cleaning
from tillwise.plans.sales import with_average_order_value
from tillwise.schemas import (
    BIGINT,
    CLASSIFIED_LINES_SCHEMA,
    TIMESTAMP_NTZ,
    DATE,
    BOOLEAN,
    RAW_LINES_SCHEMA,
    TEXT,
    TOTAL,
    extend_schema,
    build_schema,
)
from tillwise.session import run_concurrently
from tillwise.sources.parts import KeyedTable, StreamTable
from tillwise.streaming.base import StreamJob
from tillwise.streaming.ledger import (
    SEEN_LINES,
    DeduplicatedLineStore,
    prefilter_by_batch_invoices,
)

REJECTS = extend_schema(RAW_LINES_SCHEMA, missing_fields=TEXT, unreadable_fields=TEXT)
MONTHS = build_schema(
    month=DATE, revenue_gbp=TOTAL, line_count=BIGINT, order_count=BIGINT
)
ORDER_MOVES = build_schema(invoice_no=TEXT, month=DATE, left_month=DATE)
COUNTRY_DAYS = build_schema(
    sale_date=DATE,
    country=TEXT,
    line_count=BIGINT,
    revenue_gbp=TOTAL,
    late_lines=BIGINT,
    late_revenue_gbp=TOTAL,
)
ARRIVAL_DAYS = build_schema(
    received_date=DATE,
    raw_rows=BIGINT,
    missing_descriptions=BIGINT,
    missing_customer_ids=BIGINT,
    rejected_rows=BIGINT,
    cancellation_rows=BIGINT,
    nonpositive_price_rows=BIGINT,
    alert=BOOLEAN,
)
UNKNOWN_CODES = build_schema(
    stock_code=TEXT,
    row_count=BIGINT,
    first_received_at=TIMESTAMP_NTZ,
    latest_description=TEXT,
)


class RawLineJob(StreamJob):
    """Base class for streaming jobs that read raw lines."""

    input_schema = RAW_LINES_SCHEMA
    arrival_column = "received_at"


class CleanLines(RawLineJob):
    """Appends deduplicated valid lines to a table and quarantines rejected rows.

    Missing descriptions aren't imputed, because a stock code's most frequent description is never
    final in a stream. If a quarantined row lists no failed fields, its revenue overflowed the
    money column type.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.ledger = DeduplicatedLineStore(spark, f"{location}/lines")
        self.quarantine = StreamTable(
            spark, f"{location}/quarantine", REJECTS, ["source_row"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = union_by_name(
            [cleaning.rejected_lines(batch_df), cleaning.get_overflow_lines(batch_df)]
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.ledger.add(batch_df, batch_id),
                lambda: self.quarantine.write_part(batch_id, rejected_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.ledger.table.read().select(*CLASSIFIED_LINES_SCHEMA.names)


class MonthlyKpis(RawLineJob):
    """Updates monthly KPIs incrementally, correcting past months when late lines arrive."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.ledger = DeduplicatedLineStore(spark, f"{location}/lines")
        self.moves = StreamTable(
            spark, f"{location}/order_moves", ORDER_MOVES, ["invoice_no"]
        )
        self.months = KeyedTable(spark, f"{location}/months", MONTHS, ["month"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self.ledger.add(batch_df, batch_id).filter(rules.is_sale())
        order_changes = self.moves.write_part(
            batch_id, self._order_moves(sales, batch_id)
        )
        deltas = union_by_name(
            [
                sales.selectExpr(
                    "month", "line_revenue_gbp AS revenue_gbp", "1 AS line_count"
                ),
                order_changes.selectExpr(
                    "stack(2, month, 1, left_month, -1) AS (month, order_count)"
                ),
            ]
        )
        self.months.add(batch_id, deltas.filter("month IS NOT NULL"))

    def result(self) -> DataFrame:
        return with_average_order_value(self.months.read())

    def _order_moves(self, sales: DataFrame, batch_id: int) -> DataFrame:
        """Return orders that are new or now start in an earlier month, with any previous month."""
        purchases = sales.filter(rules.is_purchase())
        batch_orders = purchases.groupBy("invoice_no").agg(
            F.min("month").alias("month")
        )
        existing_orders = (
            prefilter_by_batch_invoices(self.moves.read(before=batch_id), purchases)
            .groupBy("invoice_no")
            .agg(F.min("month").alias("left_month"))
        )
        return batch_orders.join(existing_orders, "invoice_no", "left").filter(
            "left_month IS NULL OR month < left_month"
        )


class DailyCountryRevenue(RawLineJob):
    """Publishes net revenue per day and country, with separate totals for late sales.

    Late sales are also written to a side table. Batches must arrive in ``received_at`` order, so
    that a line's first occurrence determines whether it is late.
    """

    def __init__(
        self, spark: SparkSession, location: str, grace_hours: int = 48
    ) -> None:
        super().__init__(spark, location)
        self.grace_hours = grace_hours
        self.ledger = DeduplicatedLineStore(spark, f"{location}/lines")
        self.late_sales = StreamTable(
            spark, f"{location}/late_sales", SEEN_LINES, ["invoice_at"]
        )
        self.days = KeyedTable(
            spark, f"{location}/days", COUNTRY_DAYS, ["sale_date", "country"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = (
            self.ledger.add(batch_df, batch_id)
            .filter(rules.is_sale())
            .withColumn(
                "late",
                F.expr(
                    f"received_at - invoice_at > INTERVAL {self.grace_hours:d} HOURS"
                ),
            )
        )
        deltas = sales.selectExpr(
            "to_date(invoice_at) AS sale_date",
            "country",
            "IF(late, 0, 1) AS line_count",
            "IF(late, 0, line_revenue_gbp) AS revenue_gbp",
            "IF(late, 1, 0) AS late_lines",
            "IF(late, line_revenue_gbp, 0) AS late_revenue_gbp",
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.late_sales.write_part(batch_id, sales.filter("late")),
                lambda: self.days.add(batch_id, deltas),
            ],
        )

    def result(self) -> DataFrame:
        return self.days.read()


class QualityMonitor(RawLineJob):
    """Tracks data quality metrics per arrival date and sets ``alert`` on a high rejection rate."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, max_rejected_percent: float = 1
    ) -> None:
        super().__init__(spark, location)
        self.max_rejected_percent = max_rejected_percent
        self.days = KeyedTable(
            spark, f"{location}/days", ARRIVAL_DAYS, ["received_date"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_valid = cleaning.is_valid()
        exceeds_threshold = (
            F.col("rejected_rows") * 100 > F.col("raw_rows") * self.max_rejected_percent
        )
        return (
            cleaning.normalize(
                stream_df.withColumn("anonymous", F.isnull("customerid"))
            )
            .groupBy(truncate_to_day("received_at").alias("received_date"))
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(F.isnull("description")).alias("missing_descriptions"),
                F.count_if("anonymous").alias("missing_customer_ids"),
                F.count_if(~is_valid).alias("rejected_rows"),
                F.count_if(is_valid & rules.has_cancellation_prefix()).alias(
                    "cancellation_rows"
                ),
                F.count_if(is_valid & F.expr("unit_price_gbp <= 0")).alias(
                    "nonpositive_price_rows"
                ),
            )
            .withColumn("alert", exceeds_threshold)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.days.read()


class UnknownProducts(RawLineJob):
    """Tracks stock codes that appear on valid rows but are missing from ``dim_product``."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, dim_product: DataFrame
    ) -> None:
        super().__init__(spark, location)
        self.known = dim_product.selectExpr("product_code AS stock_code")
        self.codes = KeyedTable(
            spark, f"{location}/codes", UNKNOWN_CODES, ["stock_code"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        description_struct = F.when(
            F.col("description") != "",
            F.struct("invoice_at", "source_row", "description"),
        )
        return (
            cleaning.get_valid_lines(stream_df)
            .groupBy("stock_code")
            .agg(
                F.count("*").alias("row_count"),
                F.min("received_at").alias("first_received_at"),
                F.max(description_struct)["description"].alias("latest_description"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Join after aggregating to one row per stock code, so hot keys can't skew the join.
        self.codes.upsert(
            batch_id, batch_df.join(self.known, "stock_code", "left_anti")
        )

    def result(self) -> DataFrame:
        return self.codes.read()
