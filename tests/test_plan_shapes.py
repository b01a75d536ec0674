"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import make_fact_df, make_fact_line
from tests.compare import assert_rows_equal
from tillwise.models.recommendations import recommend_products
from tillwise.operators.joins import lookup_join, salted_lookup_join
from tillwise.operators.ranking import top_rows
from tillwise.queries import customers, inputs, products, sales
from tillwise.session import scoped_settings


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    truncation_keys = (
        "spark.sql.debug.maxToStringFields",
        "spark.sql.maxMetadataStringLength",
    )
    with scoped_settings(spark, dict.fromkeys(truncation_keys, "999")):
        yield


@pytest.mark.parametrize(
    "query",
    [
        customers.rfm_as_of,
        customers.segment_migration,
        customers.top_quartile_customers,
        customers.customer_revenue_histogram,
        products.product_abc_classes,
        products.cancellation_matching,
        products.return_allocation,
        products.basket_pair_rules,
        sales.order_value_quantiles,
    ],
)
def test_plan_has_no_global_window_nested_loop_join_or_python_udf(
    spark, like_a_cluster, small_data, query
):
    plan = get_executed_plan(query(spark, small_data))
    assert not re.search(r"CartesianProduct|NestedLoop|EvalPython", plan)
    # The only unpartitioned window allowed is over the range totals, which have one row per range.
    unpartitioned_windows = re.findall(
        r"windowspecdefinition\(([^,]+ (?:ASC|DESC) |specifiedwindow)", plan
    )
    assert all(window.startswith("_range#") for window in unpartitioned_windows)


def test_reports_use_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_executed_plan(sales.kpi_overview(spark, small_data))
    assert "EqualTo(revenue_eligible,true)" in plan
    assert not re.search(r"product_code|country|invoice_at", plan)


def test_filters_on_clean_lines_do_not_reparse_source(spark, small_data):
    plan = get_executed_plan(
        inputs.read_distinct_lines(spark, small_data).filter("revenue_eligible")
    )
    assert sum("RLIKE" in plan_node for plan_node in plan.splitlines()) == 1


def test_top_n_per_group_uses_partial_window_group_limit(spark, small_data):
    plan = get_executed_plan(
        top_rows(inputs.read_fact(spark, small_data), ["quantity"], 10, by=["country"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, like_a_cluster):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 10 < 8, 0, id) AS key", "md5(string(id)) AS payload"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with scoped_settings(spark, settings):
        plan = get_executed_plan(
            lookup_join(skewed_df, key_counts_df, ["key"]).agg(
                F.max("payload"), F.sum("count")
            )
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("query", [products.price_outliers])
def test_product_join_uses_salted_key(spark, like_a_cluster, small_data, query):
    plan = get_executed_plan(query(spark, small_data))
    shuffles = re.findall(r"hashpartitioning\(product_code.*", plan)
    assert shuffles and all("_salt" in shuffle for shuffle in shuffles)


def test_salting_spreads_hot_key_across_partitions(spark, like_a_cluster):
    skewed_df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(39_999).selectExpr("id AS key", "-id AS value")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"], spread_by="id")
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
        assert max(size for _, size in partition_sizes) < 40_000 / 8
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_anonymous_invoices_bypass_customer_join(spark, like_a_cluster, small_data):
    plan = get_executed_plan(customers.new_vs_returning_revenue(spark, small_data))
    assert "Union" in plan and "IsNull(customer_id)" in plan


def test_filling_descriptions_scans_source_once(spark, small_data):
    plan = get_executed_plan(inputs.clean_lines(spark, small_data))
    assert plan.count("FileScan") == 1


def test_recommendations_do_not_broadcast_slots_or_purchases(spark):
    purchases = (
        make_fact_line(product=f"P{n % 13}", customer=n % 7) for n in range(40)
    )
    plan = get_executed_plan(
        recommend_products(make_fact_df(spark, *purchases), holdout_days=0)
    )
    join_strategies = re.findall(r"(\w+Join) .*(?:slot|customer_id)#", plan)
    assert join_strategies == ["SortMergeJoin"] * 3
