"""Tests for grouping nodes into connected components."""

from tests.compare import assert_rows_equal
from tillwise.llm import components
from tillwise.operators.graph import connected_components


def test_small_graph_builds_spanning_forests_in_parallel_before_contraction(
    spark, monkeypatch
):
    partition_counts = []

    def spy_connected_components(forests_df):
        partition_counts.append(forests_df.rdd.getNumPartitions())
        return connected_components(forests_df)

    monkeypatch.setattr(components, "connected_components", spy_connected_components)
    nodes_df = spark.range(30).selectExpr("id AS node", "100 - id AS first")
    chain_edges_df = spark.range(0, 20, 1, 4).selectExpr("id AS a", "id + 2 AS b")
    leaders_df = components.find_component_leaders(nodes_df, chain_edges_df)
    assert_rows_equal(leaders_df, [(node, 80 - node % 2) for node in range(22)])
    assert len(partition_counts) == 1 and partition_counts[0] > 1
