"""Recency, frequency and monetary (RFM) scoring and customer segmentation.

Spend is gross and excludes anonymous lines, so it doesn't reconcile with net revenue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.functions.dates import (
    next_calendar_day,
    next_quarter_start,
    truncate_to_day,
)
from tillwise.functions.money import total
from tillwise.operators.joins import scalar_aggregate
from tillwise.operators.quantiles import with_approximate_quartiles, with_quartiles
from tillwise.schemas import TIMESTAMP_NTZ
from tillwise.sources.folders import materialize

NEW_CUSTOMER_SEGMENT = "New"

_QUARTILE_COLUMNS = {
    "recency_quartile": "recency_days",
    "f_score": "frequency",
    "m_score": "monetary_gbp",
}


def with_activity_columns(
    lines: DataFrame, cutoff_date: date | None = None
) -> DataFrame:
    """Add ``line_at``, plus ``purchase_at`` and ``spend`` for lines eligible for scoring.

    Lines on or after ``cutoff_date``, if given, are dropped. The result can be pre-aggregated per
    customer and invoice by taking the latest timestamps and summing spend.
    """
    if cutoff_date:
        lines = lines.filter(
            F.col("invoice_at") < F.lit(cutoff_date).cast(TIMESTAMP_NTZ)
        )
    is_eligible = rules.is_scoring_eligible()
    return lines.withColumns(
        {
            "line_at": F.col("invoice_at"),
            "purchase_at": F.when(is_eligible, F.col("invoice_at")),
            "spend": F.when(is_eligible, rules.compute_line_amount()),
        }
    )


def compute_measures(
    activities: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Compute each purchasing customer's last purchase time and RFM measures at a snapshot date.

    ``snapshot_date`` defaults to the day after the latest line, including cancelled and anonymous
    lines. ``activities``, the output of ``with_activity_columns``, is scanned once, eagerly.
    """
    customers = materialize(
        activities.groupBy("customer_id").agg(
            F.max("purchase_at").alias("last_purchase_at"),
            F.expr(
                "count(DISTINCT IF(purchase_at IS NULL, NULL, invoice_no)) AS frequency"
            ),
            total("spend").alias("monetary_gbp"),
            F.max("line_at").alias("line_at"),
        )
    )
    snapshot = F.lit(
        snapshot_date
        or scalar_aggregate(customers, next_calendar_day(F.max("line_at")))
    )
    purchasing_customers = customers.filter("frequency > 0").drop("line_at")
    return _with_recency(purchasing_customers.withColumn("snapshot_date", snapshot))


def compute_scores(lines: DataFrame, snapshot_date: date | None = None) -> DataFrame:
    """Compute exact RFM scores from ``lines``, using only those before ``snapshot_date`` if set."""
    return compute_scores_from_activity(
        with_activity_columns(lines, snapshot_date), snapshot_date
    )


def compute_scores_from_activity(
    activities: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Compute RFM measures, exact quartile scores and segments. Tied values get the same score."""
    scored = _with_segment(
        with_quartiles(compute_measures(activities, snapshot_date), _QUARTILE_COLUMNS)
    )
    return scored.selectExpr(
        "customer_id",
        "last_purchase_at",
        "frequency",
        "monetary_gbp",
        "recency_days",
        "r_score",
        "f_score",
        "m_score",
        "CAST(100 * r_score + 10 * f_score + m_score AS string) AS rfm_score",
        "segment",
        "snapshot_date",
    )


def compute_approximate_scores(
    lines: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Score exact RFM measures against approximate quartile boundaries to avoid a sort."""
    customers = compute_measures(
        with_activity_columns(lines, snapshot_date), snapshot_date
    )
    scored = _with_segment(with_approximate_quartiles(customers, _QUARTILE_COLUMNS))
    return scored.select(
        "customer_id",
        *_QUARTILE_COLUMNS.values(),
        "r_score",
        "f_score",
        "m_score",
        "segment"
    )


def summarize_segments(scored: DataFrame) -> DataFrame:
    """Compute customer count, total spend and mean frequency for each segment in ``scored``."""
    return scored.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        total("monetary_gbp").alias("revenue_gbp"),
        F.avg("frequency").alias("average_frequency"),
    )


def compute_segment_migration(lines: DataFrame) -> DataFrame:
    """Compute customer count and spend per segment transition at the end of each quarter."""
    quarterly = materialize(_compute_quarter_end_measures(lines))
    segmented = _with_segment(
        with_quartiles(quarterly, _QUARTILE_COLUMNS, by=["snapshot_date"])
    )
    previous_segment = F.lag("segment", default=NEW_CUSTOMER_SEGMENT).over(
        _customer_history_window()
    )
    return (
        segmented.withColumn("from_segment", previous_segment)
        .groupBy("snapshot_date", "from_segment", F.col("segment").alias("to_segment"))
        .agg(
            F.count("*").alias("customers"), total("monetary_gbp").alias("monetary_gbp")
        )
    )


def _compute_quarter_end_measures(lines: DataFrame) -> DataFrame:
    """Compute RFM measures at each quarter end from running totals of quarterly increments."""
    dated_lines = lines.withColumn("snapshot_date", next_quarter_start("invoice_at"))
    first_invoice_snapshot = F.min("snapshot_date").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    quarterly_increments = (
        dated_lines.filter(rules.is_scoring_eligible())
        .groupBy("customer_id", "invoice_no", "snapshot_date")
        .agg(
            F.max("invoice_at").alias("latest"),
            total(rules.compute_line_amount()).alias("spend"),
        )
        .withColumn("is_new_invoice", F.col("snapshot_date") == first_invoice_snapshot)
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.max("latest").alias("last_purchase_at"),
            F.count_if("is_new_invoice").alias("invoices"),
            total("spend").alias("spend"),
        )
    )
    customer_window = _customer_history_window()
    running_totals = quarterly_increments.withColumns(
        {
            "frequency": F.sum("invoices").over(customer_window),
            "monetary_gbp": F.sum("spend").over(customer_window),
            "next_change": F.lead("snapshot_date").over(customer_window),
        }
    ).withColumn(
        "snapshots", scalar_aggregate(dated_lines, F.collect_set("snapshot_date"))
    )

    def is_valid_at(snapshot: Column) -> Column:
        before_next_change = F.isnull("next_change") | (snapshot < F.col("next_change"))
        return (snapshot >= F.col("snapshot_date")) & before_next_change

    return _with_recency(
        running_totals.select(
            "customer_id",
            "last_purchase_at",
            "frequency",
            "monetary_gbp",
            F.explode(F.filter("snapshots", is_valid_at)).alias("snapshot_date"),
        )
    )


def _customer_history_window():
    """Return a per-customer window ordered by snapshot date, with at most one row per quarter."""
    return Window.partitionBy("customer_id").orderBy("snapshot_date")


def _with_recency(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "recency_days", F.datediff("snapshot_date", truncate_to_day("last_purchase_at"))
    )


def _with_segment(customers: DataFrame) -> DataFrame:
    return customers.withColumn("r_score", F.expr("5 - recency_quartile")).withColumn(
        "segment", rules.segment()
    )
