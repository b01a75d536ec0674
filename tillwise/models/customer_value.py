"""Predict whether each customer will buy again in the next 90 days, and how much they will spend.

Both models train on historical snapshots: features are computed as of the start of every period
before the cutoff, and labels come from the customer's purchases during that period.
"""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import total, sum_where
from tillwise.models.history import (
    YEAR_DAYS,
    get_purchases_with_age,
    compute_seasonal_factor,
)
from tillwise.models.storage import StoredModel
from tillwise.sources.folders import materialize

PERIOD_DAYS = 90
PERIODS_PER_YEAR = round(YEAR_DAYS / PERIOD_DAYS)

FEATURES = {
    "recency": "ln(1 + recency)",
    "tenure": "ln(1 + tenure)",
    "purchase_days": "ln(1 + days)",
    "purchase_days_in_last_period": "ln(1 + days_in_one_period)",
    "purchase_days_in_last_three_periods": "ln(1 + days_in_three_periods)",
    "usual_gaps_since_last_purchase": "ln(1 + recency * days / (tenure - recency + 60))",
}

# Prior weight, in days, for smoothing a customer's spend per purchase day towards the global mean.
PRIOR_DAYS = 2


def build_customer_snapshots(
    fact: DataFrame, holdout_days: int = PERIOD_DAYS
) -> DataFrame:
    """Materialize a snapshot of each known customer at the cutoff and at each training date.

    The ``next_`` columns describe the following period. At the cutoff (``periods_back`` 0) that
    period is the holdout, so those values are for evaluation only.
    """
    purchases = get_purchases_with_age(fact, holdout_days).filter(
        "customer_id IS NOT NULL"
    )
    # A purchase day contributes labels to the preceding snapshot and features to all later ones.
    earliest_snapshot = F.greatest(F.floor(F.col("age") / PERIOD_DAYS) + 1, F.lit(0))
    purchase_days = (
        purchases.groupBy("customer_id", "age")
        .agg(total("line_revenue_gbp").alias("spend"))
        .withColumn("periods_back", F.explode(F.sequence(F.lit(0), earliest_snapshot)))
        .withColumn("age", F.expr(f"age - periods_back * {PERIOD_DAYS}"))
    )
    is_past = F.expr("age >= 0")

    def in_period_range(first_period: int, last_period: int) -> Column:
        return F.expr(
            f"floor(age / {PERIOD_DAYS}) BETWEEN {first_period} AND {last_period}"
        )

    snapshots = purchase_days.groupBy("customer_id", "periods_back").agg(
        F.expr("min(age + 1) FILTER (WHERE age >= 0) AS recency"),
        F.expr("max(age + 1) AS tenure"),
        F.count_if(is_past).alias("days"),
        F.count_if(in_period_range(0, 0)).alias("days_in_one_period"),
        F.count_if(in_period_range(0, 2)).alias("days_in_three_periods"),
        sum_where(is_past, "spend").alias("spend"),
        sum_where(in_period_range(0, 0), "spend").alias("spend_in_one_period"),
        F.count_if(in_period_range(-1, -1)).alias("next_days"),
        sum_where(in_period_range(-1, -1), "spend").alias("next_spend"),
    )
    frequencies = (
        purchases.filter(is_past)
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice_no").alias("invoices_at_cutoff"))
    )
    return materialize(snapshots.filter("days > 0").join(frequencies, "customer_id"))


@dataclass(frozen=True)
class RepeatModel(StoredModel):
    """A logistic regression for whether a customer buys at least once in the next period."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, snapshots: DataFrame) -> "RepeatModel":
        """Fit on the training rows from ``build_customer_snapshots``."""
        return cls(
            _fit_logistic(snapshots, F.expr("IF(next_days > 0, 1D, 0D)"), guess=0.5)
        )

    def predict(self, snapshots: DataFrame) -> DataFrame:
        """Return each customer's repeat ``probability`` at the cutoff, with the holdout outcome."""
        return snapshots.filter("periods_back = 0").select(
            "customer_id",
            F.col("invoices_at_cutoff").alias("frequency"),
            F.expr("next_days > 0 AS bought_again"),
            _predict_logistic(self.weights).alias("probability"),
        )


@dataclass(frozen=True)
class SpendModel(StoredModel):
    """Models spend as expected purchase days * average spend per purchase day * seasonal factor.

    Only the fraction of days with a purchase is regressed. Amounts come from each customer's
    history, so the largest accounts neither distort the fit nor get pulled towards the mean. The
    seasonal factor is for the period after the cutoff, so refit to forecast another time of year.
    """

    weights: dict[str, float]
    average_day_spend: float
    season: float

    @classmethod
    def fit(cls, snapshots: DataFrame) -> "SpendModel":
        """Fit on the training rows from ``build_customer_snapshots``."""
        weights = _fit_logistic(
            snapshots, F.col("next_days") / PERIOD_DAYS, guess=1 / PERIOD_DAYS
        )
        is_year_ago = F.col("periods_back") == PERIODS_PER_YEAR
        daily_spend, observed, expected = snapshots.agg(
            F.expr(
                "avg(greatest(double(spend), 0) / days) FILTER (WHERE periods_back = 0)"
            ),
            F.sum(F.when(is_year_ago, F.col("next_days"))),
            F.sum(F.when(is_year_ago, _predict_logistic(weights) * PERIOD_DAYS)),
        ).first()
        return cls(
            weights, daily_spend or 0.0, compute_seasonal_factor(observed, expected)
        )

    def predict(self, snapshots: DataFrame) -> DataFrame:
        """Return each customer's predicted spend, with their prior-period and holdout spend."""
        customer_spend = F.expr("greatest(double(spend), 0)")
        daily_spend = (customer_spend + PRIOR_DAYS * self.average_day_spend) / (
            F.col("days") + PRIOR_DAYS
        )
        expected_days = (
            F.least(_predict_logistic(self.weights) * self.season, F.lit(1.0))
            * PERIOD_DAYS
        )
        return snapshots.filter("periods_back = 0").select(
            "customer_id",
            F.col("spend_in_one_period").alias("prior_spend_gbp"),
            F.col("next_spend").alias("actual_spend_gbp"),
            (expected_days * daily_spend).alias("predicted_spend_gbp"),
        )


def _fit_logistic(
    snapshots: DataFrame, label: Column, guess: float
) -> dict[str, float]:
    """Fit weights for a ``label`` in [0, 1]. With no training rows, they predict ``guess``."""
    training_data = snapshots.filter("periods_back > 0").select(
        array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})")).alias(
            "features"
        ),
        label.alias("label"),
    )
    if training_data.isEmpty():
        return {
            "intercept": math.log(guess / (1 - guess)),
            **dict.fromkeys(FEATURES, 0.0),
        }
    model = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-4
    ).fit(training_data)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.tolist())),
    }


def _predict_logistic(weights: dict[str, float]) -> Column:
    terms = (f"{weights[name]!r}D * {feature}" for name, feature in FEATURES.items())
    return 1 / (1 + F.exp(-(F.expr(" + ".join(terms)) + weights["intercept"])))
