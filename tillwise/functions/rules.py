"""Business rules, defined once and shared by cleaning, reports and validation checks.

Every metric is defined on one of four populations:

* **lines**: all clean rows, including cancellations;
* **sales**: lines flagged ``revenue_eligible``, with returns counted as negative revenue;
* **purchases**: sales with a positive quantity;
* **identified purchases**: purchases with a non-null customer ID.

Reports use the stored flags as is. Only cleaning and the validation checks derive them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import AMOUNT

MONEY_INTEGER_DIGITS = AMOUNT.precision - AMOUNT.scale
CANCELLATION_PREFIX = "C"
UNKNOWN_DESCRIPTION = "Unknown description"
MIN_REPEAT_INVOICES = 2


def has_cancellation_prefix() -> Column:
    """Derive ``is_cancelled`` from the invoice number prefix, ignoring case."""
    invoice_no = F.col("invoice_no")
    return invoice_no.startswith(CANCELLATION_PREFIX) | invoice_no.startswith(
        CANCELLATION_PREFIX.lower()
    )


def is_return_line() -> Column:
    """Derive ``is_return``: a non-cancelled line with a negative quantity, regardless of price."""
    return F.expr("quantity < 0 AND NOT is_cancelled")


def is_revenue_eligible() -> Column:
    """Derive ``revenue_eligible``: not cancelled, with a non-zero quantity and a positive price."""
    return F.expr("NOT is_cancelled AND quantity != 0 AND unit_price_gbp > 0")


def compute_line_amount() -> Column:
    """Return the exact, signed product of quantity and unit price."""
    return F.expr("quantity * unit_price_gbp")


def compute_line_revenue() -> Column:
    """Derive ``line_revenue_gbp``. Cancellations count as 0 and do not reverse earlier revenue."""
    return F.when(is_sale(), compute_line_amount()).otherwise(0)


def revenue_overflows() -> Column:
    """Check whether line revenue overflows ``AMOUNT``, e.g. from a barcode entered as a price."""
    # Lower prices cannot overflow at any quantity, so the multiplication can be skipped for them.
    is_high_price = F.col("unit_price_gbp") > 10**MONEY_INTEGER_DIGITS // 2**31
    return (
        is_high_price
        & ~has_cancellation_prefix()
        & (F.abs(compute_line_amount()) >= 10**MONEY_INTEGER_DIGITS)
    )


def is_sale() -> Column:
    """Check whether a line counts towards net revenue."""
    return F.col("revenue_eligible")


def is_purchase() -> Column:
    """Check whether a line is a sale with a positive quantity."""
    return F.expr("revenue_eligible AND quantity > 0")


def is_identified_purchase() -> Column:
    """Check whether a line is a purchase by a known customer."""
    return is_purchase() & F.isnotnull("customer_id")


def is_scoring_eligible() -> Column:
    """Check whether a line is an identified purchase without relying on ``revenue_eligible``."""
    return F.expr(
        "customer_id IS NOT NULL AND NOT is_cancelled AND quantity > 0 AND unit_price_gbp > 0"
    )


def count_distinct_in_purchases(column: str) -> Column:
    """Return the exact count of distinct non-null values of ``column`` across purchases."""
    return F.count_distinct(F.when(is_purchase(), F.col(column)))


def is_repeat_customer(invoice_count_col: str) -> Column:
    """Check whether a customer has at least ``MIN_REPEAT_INVOICES`` purchase invoices."""
    return F.col(invoice_count_col) >= MIN_REPEAT_INVOICES


def customer_type(invoice_count_col: str) -> Column:
    """Classify a customer as ``Repeat`` or ``One-time``."""
    return F.when(is_repeat_customer(invoice_count_col), "Repeat").otherwise("One-time")


def segment() -> Column:
    """Assign an RFM segment from ``r_score``, ``f_score`` and ``m_score``, each from 1 to 4."""
    is_recent, is_frequent, is_high_value = (
        F.col(name) >= 3 for name in ("r_score", "f_score", "m_score")
    )
    return (
        F.when(is_recent & is_frequent & is_high_value, "Champions")
        .when(is_recent & is_frequent, "Loyal")
        .when(is_recent, "Recent customers")
        .when(is_frequent, "At risk")
        .otherwise("Occasional / inactive")
    )
