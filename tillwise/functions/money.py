"""Monetary sums and ratios. Sums use decimals, so results do not depend on partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import TOTAL


def total(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``condition``, or 0 if none match."""
    return coalesce_zero(total(F.when(condition, _to_column(amount))))


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0, preserving the type of ``number``."""
    return F.coalesce(number, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as an unrounded double, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded(number: Column | str, places: int) -> Column:
    """Round ``number`` half away from zero to ``places`` decimal places."""
    return _to_column(number).cast(f"decimal(38,{places})")


def safe_divide_rounded(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Return the quotient rounded half away from zero, or null if ``denominator`` is 0.

    Decimal division rounds implicitly, and double rounding can push a value just below the
    midpoint over it. To avoid this, the quotient is first truncated exactly to one extra place.
    """
    scale_factor = 10 ** (places + 1)
    scaled = _to_column(numerator).cast(TOTAL) * scale_factor
    divisor = _to_column(denominator).cast(TOTAL)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return rounded(truncated * F.lit(1 / Decimal(scale_factor)), places)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
