"""Match reversals (returns and cancellations) to purchases and compute return metrics.

One customer may buy one product millions of times, so purchase history is processed with running
aggregates over sorted ranges instead of a self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_month, seconds_between
from tillwise.functions.money import coalesce_zero, safe_divide, total
from tillwise.functions.rules import (
    compute_line_amount,
    is_identified_purchase,
    is_purchase,
)
from tillwise.operators.joins import salted_lookup_join, union_by_name
from tillwise.operators.ordered import SortedRanges, running_max, running_sum
from tillwise.schemas import TOTAL
from tillwise.sources.folders import materialize

_HISTORY_KEYS = ["customer_id", "product_code"]
_EVENT_COLUMNS = [
    *_HISTORY_KEYS,
    "invoice_at",
    "sale_line_id",
    "quantity",
    "unit_price_gbp",
]


def compute_return_rates(fact: DataFrame) -> DataFrame:
    """Compute return and cancellation rates per product.

    The result also includes the units purchased, cancelled, returned and written down.
    """

    def sum_units_where(condition: Column) -> Column:
        return coalesce_zero(
            F.sum(F.when(condition, F.expr("abs(CAST(quantity AS bigint))")))
        )

    adjustment_type = F.expr("""CASE WHEN quantity >= 0 THEN NULL
                WHEN is_cancelled THEN 'cancelled'
                WHEN revenue_eligible THEN 'returned'
                ELSE 'written_down' END""")
    return (
        fact.groupBy("product_code")
        .agg(
            sum_units_where(is_purchase()).alias("purchased_units"),
            *(
                sum_units_where(adjustment_type == name).alias(f"{name}_units")
                for name in ("cancelled", "returned", "written_down")
            ),
        )
        .withColumn("return_rate", safe_divide("returned_units", "purchased_units"))
        .withColumn(
            "cancellation_rate", safe_divide("cancelled_units", "purchased_units")
        )
    )


def match_cancellations(fact: DataFrame) -> DataFrame:
    """As-of join each cancellation line to the customer's latest purchase of the same product."""
    cancellations = fact.filter("is_cancelled").select(*_EVENT_COLUMNS, "is_cancelled")
    identified = cancellations.filter("customer_id IS NOT NULL")
    purchases = _get_candidate_purchases(fact.filter("NOT is_cancelled"), identified)
    purchase_struct = F.when(
        ~F.col("is_cancelled"),
        F.struct("invoice_at", "sale_line_id", "quantity", "unit_price_gbp"),
    )
    matched = (
        SortedRanges.of(
            identified.unionByName(purchases.withColumn("is_cancelled", F.lit(False))),
            order=["invoice_at", "is_cancelled", "sale_line_id"],
            by=_HISTORY_KEYS,
        )
        .with_columns(purchase=running_max(purchase_struct))
        .rows.filter("is_cancelled")
    )
    return union_by_name([matched, cancellations.filter("customer_id IS NULL")]).select(
        F.col("sale_line_id").alias("cancel_line_id"),
        *_HISTORY_KEYS,
        F.col("purchase.sale_line_id").alias("purchase_line_id"),
        seconds_between(F.col("purchase.invoice_at"), F.col("invoice_at")).alias(
            "seconds_between"
        ),
        F.expr(
            "unit_price_gbp = purchase.unit_price_gbp"
            " AND CAST(quantity AS bigint) + purchase.quantity = 0"
        ).alias("full_reversal"),
    )


def allocate_returns(fact: DataFrame) -> DataFrame:
    """Allocate returned and cancelled units to the customer's earlier purchases in FIFO order.

    Unmatched units get a row with a null ``purchase_line_id``.

    For each customer and product, every purchase covers an interval of the cumulative units
    purchased, as do the matched units of every reversal. Each allocation is the overlap of a
    purchase interval and a reversal interval.
    """
    intervals = SortedRanges.of(
        _compute_unit_ranges(fact),
        order=["start", "stop", "sale_line_id"],
        by=_HISTORY_KEYS,
    )
    interval_struct = F.struct("stop", "sale_line_id", "unit_price_gbp")
    # An overlap begins at the start of one interval; the running max supplies the other interval.
    overlaps = (
        intervals.with_columns(
            purchase=running_max(F.when(F.expr("quantity > 0"), interval_struct)),
            take_back=running_max(
                F.when(F.expr("quantity < 0 AND stop > start"), interval_struct)
            ),
        )
        .rows.filter(
            "stop > start AND purchase.stop > start AND take_back.stop > start"
        )
        .withColumn("units", F.expr("least(purchase.stop, take_back.stop) - start"))
        .select(
            F.col("take_back.sale_line_id").alias("return_line_id"),
            F.col("purchase.sale_line_id").alias("purchase_line_id"),
            "units",
            F.expr("units * purchase.unit_price_gbp").cast(TOTAL).alias("value_gbp"),
        )
    )
    unmatched = intervals.rows.filter("quantity < 0").selectExpr(
        "sale_line_id AS return_line_id", "start - stop - quantity AS units"
    )
    return union_by_name([overlaps, unmatched.filter("units > 0")])


def compute_retained_revenue(fact: DataFrame) -> DataFrame:
    """Compute monthly revenue from identified purchases, net of later returns and cancellations.

    Net revenue books a return in the month it occurs and ignores cancellations, so it overstates
    months whose sales were later reversed. Here both are deducted from the original purchase, at
    the purchase price.
    """
    purchases = fact.filter(is_identified_purchase()).select(
        F.col("sale_line_id").alias("purchase_line_id"),
        truncate_to_month("invoice_at").alias("month"),
        compute_line_amount().alias("value"),
    )
    allocations = allocate_returns(fact).filter("purchase_line_id IS NOT NULL")
    reversal_totals = allocations.groupBy("purchase_line_id").agg(
        total("value_gbp").alias("taken_back")
    )
    return (
        purchases.join(materialize(reversal_totals), "purchase_line_id", "left")
        .groupBy("month")
        .agg(
            total("value").alias("purchased_gbp"),
            coalesce_zero(total("taken_back")).alias("taken_back_gbp"),
        )
        .withColumn("kept_gbp", F.expr("purchased_gbp - taken_back_gbp"))
        .withColumn("kept_share", safe_divide("kept_gbp", "purchased_gbp"))
    )


def _compute_unit_ranges(fact: DataFrame) -> DataFrame:
    """Return purchases and reversals with the ``start`` and ``stop`` of their unit intervals.

    ``earlier_shortfall`` counts previously unmatched units: the maximum amount by which cumulative
    reversed units have exceeded cumulative purchased units.
    """
    reversals = fact.filter(
        "customer_id IS NOT NULL AND quantity < 0 AND unit_price_gbp > 0"
    ).select(*_EVENT_COLUMNS)
    events = reversals.unionByName(_get_candidate_purchases(fact, reversals))
    return (
        SortedRanges.of(events, order=["invoice_at", "sale_line_id"], by=_HISTORY_KEYS)
        .with_columns(
            bought=running_sum(F.expr("greatest(quantity, 0)")),
            balance=running_sum("quantity"),
        )
        .with_columns(
            earlier_shortfall=running_max(F.expr("greatest(quantity - balance, 0)")),
        )
        .rows.withColumn("in_hand", F.expr("balance - quantity + earlier_shortfall"))
        .selectExpr(
            *_HISTORY_KEYS,
            "sale_line_id",
            "quantity",
            "unit_price_gbp",
            "bought - IF(quantity > 0, quantity, in_hand) AS start",
            "bought - IF(quantity > 0, 0, greatest(in_hand + quantity, 0)) AS stop",
        )
    )


def _get_candidate_purchases(fact: DataFrame, reversals: DataFrame) -> DataFrame:
    """Return the small subset of purchases whose customer-product pair is in ``reversals``."""
    purchases = fact.filter(is_identified_purchase()).select(*_EVENT_COLUMNS)
    reversal_keys = materialize(reversals.select(*_HISTORY_KEYS).distinct())
    return salted_lookup_join(
        purchases, reversal_keys, _HISTORY_KEYS, "sale_line_id", "left_semi"
    )
