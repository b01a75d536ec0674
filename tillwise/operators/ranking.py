"""Top-k reports and most frequent values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(
    rows: DataFrame, order: Sequence[Column | str], count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` rows by ``order``, overall or per group, ranked in ``place``.

    Each task keeps only its local top rows, so a whole group is never shuffled to one task.
    """
    candidates = rows if by else rows.orderBy(*order).limit(count)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ranked_df = candidates.select(row_number.alias("place"), "*")
    return ranked_df.filter(F.col("place") <= count) if by else ranked_df


def compute_group_mode(
    rows: DataFrame, by: Sequence[str], value_column: str, weight: str = "1"
) -> DataFrame:
    """Return each group's most frequent non-null value, if any, choosing the smallest on a tie.

    Each row counts ``weight`` times. Unlike the built-in ``mode``, this never holds all values of
    a group in memory.
    """
    weighted_count = F.expr(f"sum(IF({value_column} IS NULL, 0, {weight})) AS votes")
    value_counts = rows.groupBy(*by, value_column).agg(weighted_count)
    mode = F.min(F.struct(F.negative("votes"), value_column))[value_column]
    return value_counts.groupBy(*by).agg(mode.alias(value_column))
