"""Short-term forecasting of unit demand for each product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import coalesce_zero
from tillwise.models.history import (
    YEAR_DAYS,
    get_purchases_with_age,
    compute_seasonal_factor,
)
from tillwise.sources.folders import materialize

HALF_LIFE_DAYS = 56

# Prior weight, in lines, for smoothing a product's units per line towards the catalogue mean.
PRIOR_LINES = 20

_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def forecast_demand(
    fact: DataFrame, horizon_days: int = 28, holdout_days: int = 28
) -> DataFrame:
    """Forecast units per product for ``horizon_days`` after the cutoff, with prior and actual units.

    The forecast is an exponentially smoothed rate of purchase lines, times the average units per
    line, times a seasonal factor. Smoothing line counts rather than units keeps a one-off bulk
    order from being projected forward.
    """
    purchases = get_purchases_with_age(fact, holdout_days)
    age = F.col("age")

    def sum_units_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("quantity"))))

    product_stats = materialize(
        purchases.groupBy("product_code")
        .agg(
            sum_units_where(age.between(0, horizon_days - 1)).alias("prior_units"),
            sum_units_where(age.between(-horizon_days, -1)).alias("actual_units"),
            sum_units_where(age >= 0).alias("units"),
            F.count_if(age >= 0).alias("lines"),
            F.max(age).alias("oldest"),
            _decayed_count().alias("recent_lines"),
        )
        .filter("lines > 0")
    )
    history_days, average_units = product_stats.selectExpr(
        "coalesce(max(oldest), 0) + 1", "coalesce(sum(units) / sum(lines), 0)"
    ).first()
    seasonal_factor = _estimate_seasonality(purchases, horizon_days, history_days)
    expected_lines = F.col("recent_lines") * (
        horizon_days * seasonal_factor / _decayed_days(history_days)
    )
    units_per_line = (F.col("units") + PRIOR_LINES * average_units) / (
        F.col("lines") + PRIOR_LINES
    )
    forecast = (expected_lines * units_per_line).alias("forecast_units")
    return product_stats.select("product_code", "prior_units", "actual_units", forecast)


def _estimate_seasonality(
    purchases: DataFrame, horizon_days: int, history_days: int
) -> float:
    """Estimate seasonality by comparing the same period last year with the smoothed rate before it.

    This counts orders, because a few very large invoices make line counts much noisier.
    """
    if history_days < YEAR_DAYS + horizon_days:
        return 1.0
    orders = (
        purchases.select("invoice_no", (F.col("age") - YEAR_DAYS).alias("age"))
        .filter(F.col("age") >= -horizon_days)
        .distinct()
    )
    observed, decayed_orders = orders.agg(
        F.expr("count_if(age < 0)"), _decayed_count()
    ).first()
    return compute_seasonal_factor(
        observed,
        horizon_days * decayed_orders / _decayed_days(history_days - YEAR_DAYS),
    )


def _decayed_count() -> Column:
    """Return an aggregate that counts rows before the cutoff, with exponential decay by age."""
    return F.sum(F.when(F.col("age") >= 0, F.pow(F.lit(_DAILY_DECAY), "age")))


def _decayed_days(history_days: int) -> float:
    """Return the sum of the daily decay weights, used to normalize ``_decayed_count``."""
    return (1 - _DAILY_DECAY**history_days) / (1 - _DAILY_DECAY)
