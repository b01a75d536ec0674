"""Exact percentiles and rank quartiles for groups of any size.

The built-in ``percentile`` collects all values of a group in one task. Here equal values are
counted first, and the distinct values are ranked using running totals over sorted ranges.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import join_summary
from tillwise.operators.ordered import SortedRanges, group_sum, running_sum

UPPER_QUARTILES = (2, 3, 4)


def compute_value_ranks(
    df: DataFrame, value_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the distinct non-null values of each group in ascending order.

    ``ties`` is the value's row count, ``through`` the cumulative count including that value, and
    ``size`` the group total.
    """
    value_counts = (
        df.filter(F.isnotnull(value_column))
        .groupBy(*by, value_column)
        .agg(F.count("*").alias("ties"))
    )
    ranges = SortedRanges.of(value_counts, [value_column], by)
    return ranges.with_columns(through=running_sum("ties"), size=group_sum("ties")).rows


def percentile(value_column: str, fraction: float) -> Column:
    """Aggregate ``compute_value_ranks`` output into a linearly interpolated decimal percentile.

    Each sorted row is treated as a unit interval. Interpolating at a position is equivalent to
    averaging the values, weighted by their overlap with the unit interval that starts there.
    """
    start = F.lit(Decimal(str(fraction))) * F.expr("size - 1")
    overlap = F.least("through", start + 1) - F.greatest(
        F.expr("through - ties"), start
    )
    return F.sum(
        F.when(overlap > 0, F.col(value_column) * overlap.cast("decimal(7,6)"))
    )


def with_quartiles(
    df: DataFrame, quartiles: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the quartile, 1 to 4, of several measures. ``quartiles`` maps output columns to measures.

    A quartile is ``ceil(4 * rank / group size)``, where tied values share their average rank. The
    ranking is reduced to the lower bound of each quartile, which avoids joining back on the value.
    ``df`` is read twice.
    """
    measures = df.unpivot(list(by), list(quartiles.values()), "measure", "value")
    ranked_df = compute_value_ranks(measures, "value", [*by, "measure"]).withColumn(
        "quartile", F.expr("(4 * through - 2 * ties + size + 1) div size")
    )
    thresholds = ranked_df.groupBy(*by).agg(
        *(
            F.expr(
                f"min(IF(measure = '{measure}' AND quartile >= {k}, value, NULL))"
            ).alias(f"_{measure}_{k}")
            for measure in quartiles.values()
            for k in UPPER_QUARTILES
        )
    )
    return _assign_quartiles(df, thresholds, quartiles, by, reaches=">=")


def with_approximate_quartiles(
    df: DataFrame, quartiles: Mapping[str, str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate ``with_quartiles``, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [(k - 1) / 4 for k in UPPER_QUARTILES]
    thresholds = df.agg(
        *(
            F.percentile_approx(measure, fractions, accuracy)[index].alias(
                f"_{measure}_{k}"
            )
            for measure in quartiles.values()
            for index, k in enumerate(UPPER_QUARTILES)
        )
    )
    return _assign_quartiles(df, thresholds, quartiles, (), reaches=">")


def _assign_quartiles(
    df: DataFrame,
    thresholds: DataFrame,
    quartiles: Mapping[str, str],
    by: Sequence[str],
    reaches: str,
) -> DataFrame:
    def compute_quartile(measure: str) -> Column:
        indicators = (
            f"IF({measure} {reaches} _{measure}_{k}, 1, 0)" for k in UPPER_QUARTILES
        )
        return F.expr("1 + " + " + ".join(indicators))

    quartile_columns = [
        compute_quartile(measure).alias(name) for name, measure in quartiles.items()
    ]
    return join_summary(df, thresholds, by).select(*df.columns, *quartile_columns)
