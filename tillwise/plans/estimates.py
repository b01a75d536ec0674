"""Approximate metrics from mergeable sketches, using one scan and shuffling only the sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_day, truncate_to_month
from tillwise.functions.rules import is_identified_purchase, is_purchase
from tillwise.plans.profiling import NUMERIC_COLUMNS, PERCENTILES

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_BITS = 14

# A KLL sketch of this size takes about 200 KB and has a rank error below 0.04%.
KLL_SIZE = 8192

TASKS_PER_MERGE = 512


def monthly_sketches(fact: DataFrame) -> DataFrame:
    """Count purchase lines and build invoice and customer HLL sketches per month and country."""
    return (
        fact.filter(is_purchase())
        .groupBy(
            truncate_to_month("invoice_at").alias("month"),
            "country",
            _sketch_merge_salt(),
        )
        .agg(
            F.count("*").alias("purchase_lines"),
            # Hash first: HLL sketches ignore the empty string, which is a valid invoice number.
            F.hll_sketch_agg(F.xxhash64("invoice_no"), HLL_BITS).alias("orders"),
            F.hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
        )
        .groupBy("month", "country")
        .agg(*_sketch_merge_aggregates())
    )


def estimate_slice_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month and country slice from ``monthly_sketches``."""
    return (
        sketches.cube("month", "country")
        .agg(*_sketch_merge_aggregates())
        .withColumn("approx_orders", F.hll_sketch_estimate("orders"))
        .withColumn("approx_customers", F.hll_sketch_estimate("customers"))
        .drop("orders", "customers")
    )


def estimate_rolling_customers(fact: DataFrame, days: int = 90) -> DataFrame:
    """Estimate distinct customers over the trailing ``days`` and to date, per country and sale date."""
    daily_sketches = (
        fact.filter(is_identified_purchase())
        .groupBy("country", truncate_to_day("invoice_at").alias("sale_date"))
        .agg(F.hll_sketch_agg("customer_id", HLL_BITS).alias("customers"))
    )
    country_window = Window.partitionBy("country").orderBy(F.unix_date("sale_date"))

    def estimate_customers_since(start_offset: int) -> Column:
        merged_sketch = F.hll_union_agg("customers").over(
            country_window.rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return daily_sketches.select(
        "country",
        "sale_date",
        estimate_customers_since(1 - days).alias(f"approx_customers_{days}d"),
        estimate_customers_since(Window.unboundedPreceding).alias(
            "approx_customers_to_date"
        ),
    )


def estimate_numeric_profile(
    fact: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Estimate percentiles of non-null numeric columns per country and overall (null country)."""
    sketches = fact.groupBy("country", _sketch_merge_salt()).agg(
        *(
            F.kll_sketch_agg_double(F.col(name).cast("double"), KLL_SIZE).alias(name)
            for name in columns
        )
    )
    return (
        sketches.unpivot("country", list(columns), "column_name", "sketch")
        .groupingSets(
            [["country", "column_name"], ["column_name"]], "country", "column_name"
        )
        .agg(F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .select(
            "country",
            "column_name",
            F.kll_sketch_get_n_double("sketch").alias("value_count"),
            *(
                F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
                for name, quantile in PERCENTILES.items()
            ),
        )
    )


def find_heavy_hitters(
    fact: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products on at least ``min_share`` of purchase lines using a frequent-items sketch.

    The error in each share is below ``tolerance / 2``, so the result includes every product that
    meets ``min_share`` and none below ``min_share - tolerance``.
    """
    max_error = tolerance / 2
    share_threshold = min_share - max_error
    max_products = math.ceil(1 / (share_threshold - max_error))
    # With m counters, the count error is at most 3.5 / m of the total line count.
    num_counters = math.ceil(4 / max_error)
    return (
        fact.filter(is_purchase())
        .groupBy(_sketch_merge_salt())
        .agg(
            F.expr(f"approx_top_k_accumulate(product_code, {num_counters}) AS sketch"),
            F.count("*").alias("lines"),
        )
        .groupBy(
            F.lit("all")
        )  # Unlike a global aggregate, this returns no rows for empty input.
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_products}))", "total_lines"
        )
        .toDF("product_code", "approx_lines", "total_lines")
        .filter(F.col("approx_lines") >= share_threshold * F.col("total_lines"))
    )


def _sketch_merge_salt() -> Column:
    """Return a salt key for merging sketches in two stages.

    Every scan task emits a sketch for a hot key. Without salting, a single task would merge them
    all, and its input would grow with the table size.
    """
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("task_group")


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("purchase_lines").alias("purchase_lines"),
        F.hll_union_agg("orders").alias("orders"),
        F.hll_union_agg("customers").alias("customers"),
    ]
