"""Measure distribution drift between newly cleaned lines and the warehouse before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import coalesce_zero, safe_divide
from tillwise.operators.joins import union_by_name
from tillwise.operators.ordered import SortedRanges, running_sum
from tillwise.schemas import AMOUNT
from tillwise.sources.folders import materialize

NUMERIC_COLUMNS = ("quantity", "unit_price_gbp", "line_revenue_gbp")
CATEGORICAL_COLUMNS = ("product_code", "customer_id", "country")


def compute_load_drift(fact: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Compute per-column distinct counts, counts of new lines with unseen values, and drift distance.

    The distance is the Kolmogorov-Smirnov statistic for ``NUMERIC_COLUMNS`` and total variation for
    ``CATEGORICAL_COLUMNS``. It is exact, ranges from 0 to 1, and is null if either input is empty.
    """
    value_counts = _compute_value_counts(
        fact, new_lines.withColumnRenamed("stock_code", "product_code")
    )
    row_counts = (
        value_counts.filter("column_name = 'country'")
        .agg(F.sum("stored"), F.sum("new"))
        .first()
    )
    stored_count, new_count = (
        F.lit(count).cast("decimal(18,0)") for count in row_counts
    )
    numeric_counts = value_counts.filter(F.col("column_name").isin(*NUMERIC_COLUMNS))
    cumulative_counts = SortedRanges.of(
        numeric_counts, ["number"], by=["column_name"]
    ).with_columns(stored_share=running_sum("stored"), new_share=running_sum("new"))
    categorical_counts = value_counts.filter(
        F.col("column_name").isin(*CATEGORICAL_COLUMNS)
    ).selectExpr("*", "stored AS stored_share", "new AS new_share")
    column_names = fact.sparkSession.tvf.explode(
        F.lit([*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS])
    ).toDF("column_name")
    # Compare shares over a common denominator so that only the final division is rounded.
    scaled_diff = F.abs(
        F.col("stored_share") * new_count - F.col("new_share") * stored_count
    )
    distance_numerator = F.when(
        F.col("column_name").isin(*NUMERIC_COLUMNS), 2 * F.max(scaled_diff)
    ).otherwise(F.sum(scaled_diff))
    return (
        union_by_name([cumulative_counts.rows, categorical_counts, column_names])
        .groupBy("column_name")
        .agg(
            F.expr("count_if(stored > 0) AS stored_values"),
            F.expr("count_if(new > 0) AS new_values"),
            coalesce_zero(F.expr("sum(new) FILTER (WHERE stored = 0)")).alias(
                "unseen_lines"
            ),
            safe_divide(distance_numerator, 2 * stored_count * new_count).alias(
                "distance"
            ),
        )
    )


def _compute_value_counts(fact: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Count ``stored`` and ``new`` lines per column and value in a single pass over both inputs."""
    stack_args = [
        f"'{name}', CAST({name} AS {AMOUNT.simpleString()}), NULL"
        for name in NUMERIC_COLUMNS
    ]
    stack_args += [
        f"'{name}', NULL, CAST({name} AS string)" for name in CATEGORICAL_COLUMNS
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, number, label)"
    unpivoted = fact.selectExpr(stack_expr, "false AS is_new").union(
        new_lines.selectExpr(stack_expr, "true")
    )
    return materialize(
        unpivoted.groupBy("column_name", "number", "label").agg(
            F.expr("count_if(NOT is_new) AS stored"), F.expr("count_if(is_new) AS new")
        )
    )
