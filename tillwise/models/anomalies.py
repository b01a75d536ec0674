"""Detect invoices with anomalous size, prices or product mix, and rank them for review."""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import sum_where
from tillwise.functions.rules import is_sale
from tillwise.models.storage import StoredModel
from tillwise.operators.joins import scalar_aggregate, salted_lookup_join
from tillwise.operators.ordered import SortedRanges, running_sum
from tillwise.plans.products import compute_median_prices
from tillwise.sources.folders import materialize, release

# Aggregates over all of an invoice's lines, on a log scale. Higher values are more anomalous.
FEATURES = {
    "many_lines": "ln(count(*))",
    "large_value": "ln(1 + sum(abs(double(quantity) * unit_price_gbp)))",
    "unusual_price": "max(abs(ln(unit_price_gbp) - ln(median_price)))",
    "unusual_quantity": "max(log_units - usual_log_units)",
    "rare_products": "asinh(sum(rarity) / sqrt(count(*)))",
}

# Histogram bin width. Features are log-scaled, so they span a few thousand bins at most.
BIN_WIDTH = 0.02


def compute_invoice_features(fact: DataFrame) -> DataFrame:
    """Compute and materialize each invoice's ``FEATURES`` against per-product baselines.

    Cancellations use absolute values. A feature is 0 if it is below the baseline or can't be
    computed, such as the price deviation of an invoice with no prices.
    """
    lines = fact.withColumn("log_units", F.expr("ln(abs(double(quantity)))"))
    products = lines.groupBy("product_code").agg(
        F.avg("log_units").alias("usual_log_units"), F.count("*").alias("uses")
    )
    mean_log_frequency = scalar_aggregate(
        products, F.expr("sum(uses * ln(uses)) / sum(uses)")
    )
    prices = compute_median_prices(
        fact.filter(is_sale() & F.expr("unit_price_gbp > 0"))
    )
    product_stats = products.join(prices, "product_code", "left")
    baselines = materialize(
        product_stats.withColumn("rarity", mean_log_frequency - F.ln("uses"))
    )
    features = materialize(
        salted_lookup_join(lines, baselines, ["product_code"], "sale_line_id")
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_at").alias("invoice_at"),
            F.count("*").alias("line_count"),
            sum_where(is_sale(), "line_revenue_gbp").alias("net_revenue_gbp"),
            *(
                F.expr(f"round(greatest({sql}, 0), 6) AS {name}")
                for name, sql in FEATURES.items()
            ),
        )
    )
    release(baselines)
    return features


@dataclass(frozen=True)
class OrdinaryInvoices(StoredModel):
    """A histogram-based anomaly model that stores a surprisal score for each feature and bin.

    Surprisal is -log10 of the fraction of invoices in that bin or above. This puts all features on
    one scale, where 3 means one invoice in a thousand.
    """

    surprises: dict[str, list[float]]

    @classmethod
    def fit(cls, features: DataFrame) -> "OrdinaryInvoices":
        """Fit on the output of ``compute_invoice_features``."""
        values = features.unpivot([], list(FEATURES), "trait", "value")
        histograms = values.groupBy(
            "trait", F.floor(F.col("value") / BIN_WIDTH)
        ).count()
        counts = {name: Counter() for name in FEATURES}
        for name, bin_index, invoice_count in histograms.collect():
            counts[name][bin_index] = invoice_count
        return cls(
            {
                name: _compute_surprisal_scores(bin_counts)
                for name, bin_counts in counts.items()
            }
        )

    def rank(self, features: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, ``main_reason`` and ``review_rank`` to every invoice.

        Each feature column is replaced by its surprisal, so invoices can also be sorted by one
        feature. The score is their base-10 log-sum-exp: slightly above the largest surprisal, and
        higher when the others are close to it.
        """
        surprisals = features.withColumns(
            {name: self._surprise(name) for name in FEATURES}
        )
        reasons = (
            F.expr(f"struct({name} AS size, '{name}' AS name)") for name in FEATURES
        )
        score = F.log10(sum(F.pow(F.lit(10), name) for name in FEATURES))
        scored = surprisals.withColumns(
            {
                "anomaly_score": F.round(score, 6),
                "main_reason": F.greatest(*reasons)["name"],
            }
        )
        ranked = SortedRanges.of(scored, [F.desc("anomaly_score"), "invoice_no"])
        return ranked.with_columns(review_rank=running_sum(F.lit(1))).rows

    def _surprise(self, feature: str) -> Column:
        """Return the bin's surprisal plus the value's offset from the bin's lower edge.

        The offset keeps the score increasing for values beyond the last bin.
        """
        scores = self.surprises[feature]
        bin_index = F.least(
            F.floor(F.col(feature) / BIN_WIDTH), F.lit(len(scores) - 1)
        ).cast("int")
        scores_by_bin = F.expr(f"array({', '.join(f'{score!r}D' for score in scores)})")
        return scores_by_bin[bin_index] + F.col(feature) - bin_index * BIN_WIDTH


def _compute_surprisal_scores(bin_counts: Counter) -> list[float]:
    descending_bins = range(max(bin_counts, default=-1), -1, -1)
    tail_counts = list(
        accumulate(bin_counts[bin_index] for bin_index in descending_bins)
    )
    return [
        round(math.log10(tail_counts[-1] / count), 6) for count in reversed(tail_counts)
    ] or [0.0]
