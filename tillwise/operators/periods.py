"""Split a DataFrame into consecutive time periods."""

import math
from collections import defaultdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_day
from tillwise.schemas import TIMESTAMP_NTZ


class Period(NamedTuple):
    """The rows in a range of whole days, and their count."""

    rows: DataFrame
    row_count: int


def split_by_time(
    df: DataFrame,
    timestamp_column: str,
    period_count: int,
    rows_per_period: int = 10**9,
) -> list[Period]:
    """Split ``df`` by a non-null, timezone-naive timestamp into one or more periods, earliest first.

    Targets ``period_count`` periods of equal size, or more if they would exceed ``rows_per_period``.
    """
    daily_counts = dict(
        df.groupBy(truncate_to_day(timestamp_column)).count().collect()
    )  # One row per day.
    total_rows = sum(daily_counts.values())
    period_count = max(period_count, math.ceil(total_rows / rows_per_period))
    days_by_period = defaultdict(list)
    cumulative_rows = 0
    for day in sorted(daily_counts):
        days_by_period[cumulative_rows * period_count // total_rows].append(day)
        cumulative_rows += daily_counts[day]

    def build_period(days: list[date]) -> Period:
        start = F.lit(days[0]).cast(TIMESTAMP_NTZ)
        end = F.date_add(F.lit(days[-1]), 1).cast(TIMESTAMP_NTZ)
        in_period = (F.col(timestamp_column) >= start) & (F.col(timestamp_column) < end)
        return Period(df.filter(in_period), sum(daily_counts[day] for day in days))

    return [build_period(days) for days in days_by_period.values()] or [Period(df, 0)]
