"""Mix sources to target weights by upsampling and downsampling whole documents.

Weights are converted to target word counts, entropy balancing turns those into per-document
sampling rates, and rates are rounded to copy counts. The resulting plan has one row per source, so
applying it does not shuffle any text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import NON_WHITESPACE_PATTERN, sanitize_text
from tillwise.llm.entropy_balancing import SamplingRule, fit_sampling_rule
from tillwise.llm.runtime import store
from tillwise.operators.layout import add_optimizer_barrier
from tillwise.operators.ordered import SortedRanges, running_sum
from tillwise.sources.folders import release

MAX_SOURCES = 100_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
"""Weights by source, or a function mapping all sources (code point order, null last) to weights."""

Feature = Callable[[Column, Column], Column]
"""A numeric feature computed from a document struct and its size. Null is treated as zero."""


def log_size(_document: Column, size: Column) -> Column:
    """Return the log-size feature, which prevents bias toward longer or shorter documents."""
    return F.log1p(size)


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_copies: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``max_copies`` times a size."""
    caps = max_copies * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        allocations = (
            (total - caps[is_capped].sum()) * weights / (weights[~is_capped].sum() or 1)
        )
        targets = np.where(is_capped, caps, allocations)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


@dataclass(frozen=True)
class Mix:
    """A sampling plan that assigns a copy count to each document in the table it was built for.

    A document's size is its word count, split on ASCII whitespace. A null source is treated like
    any other. Sources without a weight and documents without words are excluded. Rows with the
    same source, ID and text get the same number of copies.
    """

    sources: pa.Table
    rule: SamplingRule
    hold: Sequence[Feature]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        fraction: float = 1.0,
        max_copies: int = 3,
        hold: Sequence[Feature] = (log_size,),
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of ``fraction`` times the total word count from up to ``MAX_SOURCES`` sources.

        The word-weighted mean of each feature in ``hold`` stays close to its mean in ``docs``. Each
        source deviates from its target by at most half of one of its documents, counting duplicates.
        """
        features_df = store(_with_size_and_features(docs, hold, seed).drop("document"))
        sources, means = _compute_source_totals(features_df, len(hold))
        names = sources["name"].to_pylist()
        sizes = sources["source_size"].to_numpy()
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = compute_capped_targets(
            sizes, np.array(source_weights, float), fraction * sizes.sum(), max_copies
        )
        rule = fit_sampling_rule(
            _with_sources(features_df, sources), sizes, targets, means, max_copies
        )
        sources = _append_columns(sources, target=targets, **rule.by_source())
        cutoffs = _compute_rounding_cutoffs(
            _with_sampling_rates(features_df, sources, rule), targets
        )
        release(features_df)
        return cls(_append_columns(sources, **cutoffs), rule, hold, seed)

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``rate``, ``copies`` and source statistics."""
        return self._with_copies(docs).select(
            "document.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, emitting the planned number of copies of each row."""
        copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return self._with_copies(docs).select("document", copies).select("document.*")

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        rates_df = _with_sampling_rates(
            _with_size_and_features(docs, self.hold, self.seed), self.sources, self.rule
        )
        rounds_up = (F.col("turn") <= F.col("last_turn")) | (
            F.col("turn") == F.col("filler_turn")
        )
        copies = F.floor("rate") + F.when(rounds_up, 1).otherwise(0)
        return rates_df.withColumn("copies", copies.cast("int"))


def _with_size_and_features(
    docs: DataFrame, hold: Sequence[Feature], seed: int
) -> DataFrame:
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    sized_docs = docs.select(
        F.struct("*").alias("document"),
        F.col("source").cast("string"),
        F.regexp_count(sanitize_text(), F.lit(NON_WHITESPACE_PATTERN))
        .cast("long")
        .alias("size"),
        ((sample_hash + 0.5) / 2**52).alias("draw"),
    )
    features = [
        feature(F.col("document"), F.col("size")).cast("double") for feature in hold
    ]
    feature_array = F.array(*(F.coalesce(value, F.lit(0.0)) for value in features))
    return add_optimizer_barrier(sized_docs, ["size"]).withColumn(
        "features", feature_array.cast("array<double>")
    )


def _compute_source_totals(
    df: DataFrame, feature_count: int
) -> tuple[pa.Table, np.ndarray]:
    """Return a table of source names, slots and sizes, and the word-weighted feature means."""
    weighted_sums = [
        F.sum(F.col("size") * F.col("features")[i]) for i in range(feature_count)
    ]
    totals = df.groupBy("source").agg(F.sum("size"), *weighted_sums)
    rows = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    names = pa.array([row[0] for row in rows], pa.string())
    sizes = np.array([row[1] for row in rows], np.int64)
    feature_sums = np.reshape(
        [row[2:] for row in rows], (len(rows), feature_count)
    ).sum(axis=0)
    sources = pa.table(
        {"name": names, "slot": np.arange(len(rows)), "source_size": sizes}
    )
    return sources, np.round(feature_sums / max(sizes.sum(), 1), 9)


def _with_sources(df: DataFrame, sources: pa.Table) -> DataFrame:
    sources_df = F.broadcast(df.sparkSession.createDataFrame(sources))
    return df.join(sources_df, F.col("source").eqNullSafe(F.col("name")))


def _with_sampling_rates(
    df: DataFrame, sources: pa.Table, rule: SamplingRule
) -> DataFrame:
    """Add the sampling ``rate`` and, for non-integer rates, the round-up priority ``turn``.

    ``turn`` is the Pareto sampling rank: rates with a larger fractional part tend to rank earlier.
    """
    fraction, draw = F.col("rate") % 1, F.col("draw")
    return (
        _with_sources(df, sources)
        .withColumn("rate", F.when(F.col("size") > 0, rule.rate()).otherwise(0.0))
        .withColumn(
            "turn",
            F.when(fraction > 0, draw * (1 - fraction) / ((1 - draw) * fraction)),
        )
    )


def _compute_rounding_cutoffs(
    rates_df: DataFrame, targets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each source's last ``turn`` within target and the later one that best fills the gap.

    Cumulative sizes are computed over balanced ranges to spread a large source across many tasks.
    """

    def aggregate_by_slot(
        df: DataFrame, aggregate: Column, default: float
    ) -> np.ndarray:
        values_by_slot = dict(df.groupBy("slot").agg(aggregate).collect())
        return np.array(
            [values_by_slot.get(slot, default) for slot in range(len(targets))], float
        )

    def join_budgets(df: DataFrame, **budget_columns: np.ndarray) -> DataFrame:
        budgets = pa.table({"slot": np.arange(len(targets)), **budget_columns})
        return df.join(
            F.broadcast(rates_df.sparkSession.createDataFrame(budgets)), "slot"
        )

    remaining_budget = targets - aggregate_by_slot(
        rates_df, F.sum(F.floor("rate") * F.col("size")), 0
    )
    candidates = (
        rates_df.filter("turn IS NOT NULL")
        .groupBy("slot", "turn")
        .agg(F.sum("size").alias("size"))
    )
    ranges = SortedRanges.of(candidates, ["turn"], by=["slot"])
    cumulative_sizes = store(ranges.with_columns(through=running_sum("size")).rows)
    within_budget = join_budgets(cumulative_sizes, room=remaining_budget).filter(
        "through <= room"
    )
    cutoffs = aggregate_by_slot(
        within_budget, F.array(F.max("turn"), F.max("through")), [-1, 0]
    ).reshape(-1, 2)
    over_budget = join_budgets(
        cumulative_sizes, room=remaining_budget, gap=remaining_budget - cutoffs[:, 1]
    ).filter("through > room")
    best_fit = F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "turn"))["turn"]
    best_fit_priorities = aggregate_by_slot(
        over_budget.filter("size < 2 * gap"), best_fit, -1
    )
    release(ranges.ranged, cumulative_sizes)
    return {"last_turn": cutoffs[:, 0].copy(), "filler_turn": best_fit_priorities}


def _append_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})
