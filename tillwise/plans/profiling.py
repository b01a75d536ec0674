"""Data profiling: null counts, distributions and most frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import coalesce_zero, safe_divide
from tillwise.operators.layout import quoted
from tillwise.operators.quantiles import percentile, compute_value_ranks
from tillwise.operators.ranking import top_rows

NUMERIC_COLUMNS = ("quantity", "unit_price_gbp", "line_revenue_gbp")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and null count from one scan, sorted by null count descending."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*(F.count(quoted(name)) for name in df.columns)).alias("filled"),
    )
    names, types = zip(*df.dtypes)
    return (
        counts.select("row_count", F.posexplode("filled").alias("index", "filled"))
        .select(
            F.lit(list(names))[F.col("index")].alias("column_name"),
            F.lit(list(types))[F.col("index")].alias("data_type"),
            "row_count",
            F.expr("row_count - filled").alias("null_count"),
        )
        .orderBy(F.desc("null_count"), "column_name")
    )


def profile_numeric_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles per column.

    The input is scanned once. All statistics are derived from the counts of its distinct values.
    """
    value_ranks = compute_value_ranks(
        df.unpivot([], list(columns), "column_name", "value"),
        "value",
        by=["column_name"],
    )
    means = value_ranks.groupBy("column_name").agg(
        safe_divide(F.expr("sum(value * ties)"), F.sum("ties")).alias("mean_value")
    )
    statistics = (
        value_ranks.join(F.broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum("ties").alias("value_count"),
            F.first("mean_value").alias("mean_value"),
            F.sqrt(
                safe_divide(
                    F.expr("sum(ties * pow(value - mean_value, 2))"), F.sum("ties") - 1
                )
            ).alias("std_value"),
            F.min("value").cast("double").alias("min_value"),
            *(
                percentile("value", quantile).cast("double").alias(name)
                for name, quantile in PERCENTILES.items()
            ),
            F.max("value").cast("double").alias("max_value"),
        )
    )
    column_names = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    return column_names.join(statistics, "column_name", "left").withColumn(
        "value_count", coalesce_zero("value_count")
    )


def count_lines_by_flags(lines: DataFrame) -> DataFrame:
    """Count lines grouped by the cancellation, return and revenue eligibility flags."""
    return lines.groupBy("is_cancelled", "is_return", "revenue_eligible").agg(
        F.count("*").alias("line_count")
    )


def top_countries_by_lines(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top countries by line count, including all line types."""
    country_counts = lines.groupBy("country").agg(F.count("*").alias("line_count"))
    return top_rows(country_counts, [F.desc("line_count"), "country"], top_n)
