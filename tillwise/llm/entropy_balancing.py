"""Compute maximum-entropy document sampling rates subject to token constraints.

Rates are capped, must meet each source's token target, and must preserve the token-weighted means
of selected document features. The maximum-entropy solution is an exponential tilt
(Hainmueller, 2012):

    rate = min(limit, exp(source multiplier + tilt . features))

The multipliers and tilt minimize a convex dual objective. In each Newton iteration, Spark sums the
objective, gradient and Hessian over all documents, and only those aggregates are collected. A small
L2 penalty on the tilt relaxes the feature constraints when meeting them would need extreme rates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILT_PENALTY = 0.1
"""L2 penalty weight: the allowed deviation of a feature's mean per unit of its tilt."""

_TOLERANCE = 1e-6
_MAX_EVALUATIONS = 200
_ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class SamplingRule:
    """Parameters that map a document's ``slot`` and ``features`` to a sampling rate.

    Sources are indexed by slot. ``fixed`` holds the rate for sources that are excluded or sampled
    at the maximum rate, and NaN for all others.
    """

    multipliers: np.ndarray
    fixed: np.ndarray
    tilt: np.ndarray
    means: np.ndarray
    limit: float

    def by_source(self) -> dict[str, pa.Array]:
        """Return the per-source columns required by ``rate``."""
        return {
            "multiplier": pa.array(self.multipliers),
            "fixed": pa.array(self.fixed, from_pandas=True),
        }

    def rate(self) -> Column:
        """Return the sampling rate, rounded to remove noise caused by summation order."""
        return F.rint(self.exact_rate() * 10**_ROUNDING_DIGITS) / 10**_ROUNDING_DIGITS

    def exact_rate(self) -> Column:
        """Return the unrounded sampling rate (expected number of copies per document)."""
        uncapped_rate = F.exp(F.col("multiplier") + self.lean())
        return F.coalesce("fixed", F.least(uncapped_rate, F.lit(self.limit)))

    def centred(self) -> list[Column]:
        """Return the document features minus their target means."""
        return [
            F.col("features")[i] - mean for i, mean in enumerate(self.means.tolist())
        ]

    def lean(self) -> Column:
        """Return the tilt's contribution to a document's log sampling rate."""
        return sum(
            (x * tilt for x, tilt in zip(self.centred(), self.tilt.tolist())),
            F.lit(0.0),
        )


def fit_sampling_rule(
    df: DataFrame,
    source_tokens: np.ndarray,
    target_tokens: np.ndarray,
    target_means: np.ndarray,
    max_rate: float,
) -> SamplingRule:
    """Fit a rule to rows with a source ``slot``, a ``size`` in tokens and a ``features`` array.

    ``source_tokens`` and ``target_tokens`` are indexed by slot, and ``target_means`` by feature.
    """
    uniform_rates = target_tokens / np.maximum(source_tokens, 1)
    is_free = (target_tokens > 0) & (target_tokens < max_rate * source_tokens)
    initial_multipliers = np.log(np.where(is_free, uniform_rates, 1.0))
    rule = SamplingRule(
        initial_multipliers,
        np.where(is_free, np.nan, uniform_rates),
        np.zeros(len(target_means)),
        target_means,
        float(max_rate),
    )
    point = _DualPoint(df, rule, target_tokens)
    step_size = 1.0
    for _ in range(_MAX_EVALUATIONS):
        if point.error <= _TOLERANCE:
            return point.rule
        trial = _DualPoint(df, point.newton_step(step_size), target_tokens)
        # Near the minimum, changes in the objective are smaller than its rounding error.
        if trial.value < point.value or trial.error < min(
            point.error, math.sqrt(_TOLERANCE)
        ):
            point, step_size = trial, 1.0
        else:
            step_size /= 2
    raise RuntimeError(f"The rates still miss their constraints by {point.error:.1e}")


class _DualPoint:
    """Dual objective and derivatives for one rule, computed in a single pass over the documents."""

    def __init__(self, df: DataFrame, rule: SamplingRule, target_tokens: np.ndarray):
        self.rule = rule
        sums = _aggregate_by_source(df, rule)
        total_tokens = max(target_tokens.sum(), 1.0)
        penalty = TILT_PENALTY * total_tokens
        is_free = np.isnan(rule.fixed)
        l2_term = penalty * rule.tilt @ rule.tilt / 2
        self.value = (
            sums["potential"].sum() - rule.multipliers @ target_tokens + l2_term
        )
        self._surplus = np.where(is_free, sums["tokens"][:, 0] - target_tokens, 0)
        self._drift = sums["tokens"][:, 1:].sum(axis=0) + penalty * rule.tilt
        hessian_dim = len(rule.tilt) + 1
        self._hessians = sums["curvature"].reshape(-1, hessian_dim, hessian_dim)
        self._penalty = penalty
        residuals = [
            *(self._surplus / np.maximum(target_tokens, 1)),
            *(self._drift / total_tokens),
        ]
        self.error = np.abs(residuals).max(initial=0)

    def newton_step(self, step_size: float) -> SamplingRule:
        """Return the updated rule. Only the tilt couples sources, so its step is solved first."""
        rule = self.rule
        # The lower bound limits the step when all of a source's documents are at the rate cap.
        source_diagonal = np.maximum(
            self._hessians[:, 0, 0], np.abs(self._surplus) + _TOLERANCE
        )
        cross_terms = self._hessians[:, 0, 1:]
        tilt_hessian = self._hessians[:, 1:, 1:].sum(axis=0) + self._penalty * np.eye(
            len(rule.tilt)
        )
        schur_complement = (
            tilt_hessian - (cross_terms.T / source_diagonal) @ cross_terms
        )
        tilt_step = np.linalg.solve(
            schur_complement,
            (cross_terms.T / source_diagonal) @ self._surplus - self._drift,
        )
        source_step = -(self._surplus + cross_terms @ tilt_step) / source_diagonal
        multipliers = np.round(
            rule.multipliers + step_size * source_step, _ROUNDING_DIGITS
        )
        tilt = np.round(rule.tilt + step_size * tilt_step, _ROUNDING_DIGITS)
        return SamplingRule(multipliers, rule.fixed, tilt, rule.means, rule.limit)


def _aggregate_by_source(df: DataFrame, rule: SamplingRule) -> dict[str, np.ndarray]:
    source_params = pa.table({"slot": np.arange(len(rule.fixed)), **rule.by_source()})
    rate = rule.exact_rate()
    is_free = F.isnull("fixed")
    log_excess = F.greatest(
        F.col("multiplier") + rule.lean() - math.log(rule.limit), F.lit(0.0)
    )
    expected_tokens = F.col("size") * rate
    hessian_weight = F.when(is_free & (log_excess == 0), expected_tokens).otherwise(0.0)
    terms = [F.lit(1.0), *rule.centred()]
    sum_exprs = {
        "potential": [
            expected_tokens * F.when(is_free, 1 + log_excess).otherwise(rule.lean())
        ],
        "tokens": [expected_tokens * term for term in terms],
        "curvature": [
            hessian_weight * term_i * term_j for term_i in terms for term_j in terms
        ],
    }
    sums = (
        df.join(F.broadcast(df.sparkSession.createDataFrame(source_params)), "slot")
        .groupBy("slot")
        .agg(
            *(
                F.array(*map(F.sum, exprs)).alias(name)
                for name, exprs in sum_exprs.items()
            )
        )
        .collect()
    )
    return {
        name: np.reshape([row[name] for row in sorted(sums)], (-1, len(exprs)))
        for name, exprs in sum_exprs.items()
    }
