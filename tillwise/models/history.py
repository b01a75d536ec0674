"""Time-based splitting of purchases into training and holdout data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_day
from tillwise.functions.rules import is_purchase

# Whole weeks, so that "a year earlier" falls on the same weekday.
YEAR_DAYS = 364
MAX_SEASONAL_FACTOR = 2.0


def get_purchases_with_age(fact: DataFrame, holdout_days: int) -> DataFrame:
    """Return purchases with their ``age`` in days, which is 0 on the last day before the holdout.

    The holdout is the last ``holdout_days`` days of the fact table, and its purchases have a
    negative age. With no holdout, models train on all the data and predict the future.
    """
    day = F.unix_date(truncate_to_day("invoice_at"))
    last_day = fact.agg(F.max(day)).first()[0] or 0
    return fact.filter(is_purchase()).withColumn("age", last_day - holdout_days - day)


def compute_seasonal_factor(observed: float | None, expected: float | None) -> float:
    """Return last year's observed-to-expected ratio, clamped, or 1 if either is missing or zero."""
    if not observed or not expected:
        return 1.0
    return min(max(observed / expected, 1 / MAX_SEASONAL_FACTOR), MAX_SEASONAL_FACTOR)
