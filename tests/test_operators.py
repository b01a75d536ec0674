"""Tests comparing scalable operators with standard window functions and brute-force results."""

import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import parse_datetime, make_df
from tests.compare import assert_rows_equal
from tillwise.operators import cooccurrence, graph, joins, ordered, quantiles, ranking
from tillwise.operators.layout import add_optimizer_barrier
from tillwise.operators.periods import split_by_time

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with a hot key, a null key and many tied values."""
    rng = Random(1)
    groups = ["hot"] * 12 + [None] * 5 + ["a", "b", "z"]
    rows = [
        (row_id, rng.choice(groups), rng.randrange(-5, 30)) for row_id in range(500)
    ]
    return make_df(
        spark, [*rows, (500, "alone", 3)], "id bigint, team string, points int"
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_aggregates_match_window_functions(skewed, by):
    order_by = [F.desc("points"), "id"]
    sparse_id = F.when(F.col("id") % 97 == 0, F.col("id"))
    ranges = ordered.SortedRanges.of(skewed, order_by, by)
    actual = ranges.with_columns(
        so_far=ordered.running_sum("points"),
        best=ordered.running_max(sparse_id),
        whole=ordered.group_sum("points"),
    ).with_columns(peak=ordered.running_max("so_far"))

    window = Window.partitionBy(*by).orderBy(*order_by)
    expected_df = skewed.select(
        "*",
        F.sum("points").over(window).alias("so_far"),
        F.max(sparse_id).over(window),
        F.sum("points").over(Window.partitionBy(*by)),
    ).select("*", F.max("so_far").over(window))
    assert ranges.range_count > 1
    assert_rows_equal(actual.rows, expected_df)


def test_hot_key_is_split_across_range_partitions(skewed):
    ranges = ordered.SortedRanges.of(skewed, ["id"], by=["team"])
    partition_ids_df = ranges.with_columns(
        place=ordered.running_sum(F.lit(1))
    ).rows.select("place", F.spark_partition_id().alias("task"))
    assert skewed.where("team = 'hot'").count() > 0.5 * skewed.count()
    assert (
        max(Counter(row.task for row in partition_ids_df.collect()).values())
        < 0.3 * skewed.count()
    )


def test_row_numbers_are_consecutive_for_arbitrary_ordinals(spark):
    ordinals = [-(2**63), 2**63 - 1, *Random(2).sample(range(-30_000, 30_000), 300)]
    df = make_df(spark, zip(ordinals), "ordinal bigint").repartition(7)
    numbered_df = ordered.assign_row_numbers(df, "ordinal", "id", after=10)
    assert_rows_equal(numbered_df, zip(sorted(ordinals), range(11, 11 + len(ordinals))))


def test_percentile_interpolation_matches_numpy(skewed):
    probabilities = [0, 0.5, 0.9, 0.999, 1]
    actual_df = (
        quantiles.compute_value_ranks(skewed, "points", by=["team"])
        .groupBy("team")
        .agg(
            *(
                quantiles.percentile("points", probability).cast("double")
                for probability in probabilities
            )
        )
    )
    team_points = skewed.groupBy("team").agg(F.collect_list("points")).collect()
    assert_rows_equal(
        actual_df,
        [
            (team, *np.quantile(points, probabilities).tolist())
            for team, points in team_points
        ],
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_quartiles_use_average_ranks(skewed, by):
    non_null_df = skewed.dropna()
    pdf = pd.DataFrame(non_null_df.collect(), columns=non_null_df.columns)
    points = pdf.groupby(by).points if by else pdf.points
    expected = zip(
        pdf.id, (math.ceil(4 * pct_rank) for pct_rank in points.rank(pct=True))
    )
    actual_df = quantiles.with_quartiles(non_null_df, {"quartile": "points"}, by)
    assert_rows_equal(actual_df.select("id", "quartile"), expected)


def test_tied_values_can_leave_quartiles_empty(spark):
    df = make_df(spark, zip([1, 1, 1, 1, 1, 2, 2, 9]), "points int")
    actual_df = quantiles.with_quartiles(df, {"quartile": "points"}).distinct()
    assert_rows_equal(actual_df, [(1, 2), (2, 4), (9, 4)])


def test_group_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    rows = [
        (1, "b"),
        (1, "B"),
        (1, None),
        (1, None),
        (2, None),
        (3, "z"),
        (3, "z"),
        (3, ""),
    ]
    actual_df = ranking.compute_group_mode(
        make_df(spark, rows, "key int, word string"), ["key"], "word"
    )
    assert_rows_equal(actual_df, [(1, "B"), (2, None), (3, "z")])


def test_combine_single_row_tables_returns_nulls_for_empty_table(spark):
    single_row_df = make_df(spark, [(1,)], "a int")
    empty_df = make_df(spark, [], "b string")
    assert_rows_equal(
        joins.combine_single_row_tables(single_row_df, empty_df), [(1, None)]
    )


def test_null_safe_anti_and_semi_joins_treat_nulls_as_equal(spark):
    df = make_df(spark, [(1, None), (1, 2), (None, None)], "a int, b int")
    assert_rows_equal(
        joins.null_safe_anti_join(df, df.where("b IS NULL"), ["a", "b"]), [(1, 2)]
    )
    assert_rows_equal(
        joins.null_safe_semi_join(df, df.where("a = 1"), ["a", "b"]),
        [(1, None), (1, 2)],
    )


def test_optimizer_barrier_preserves_rows_and_special_column_names(spark):
    df = make_df(spark, [(1, None, "x")], "a int, `b.c` int, `d e` string")
    actual_df = add_optimizer_barrier(df, ["b.c"])
    assert (actual_df.columns, actual_df.collect()) == (df.columns, df.collect())


@pytest.mark.parametrize(
    ("days", "sizes"), [([1, 1], [2]), ([1, 2, 3, 9], [2, 1, 1]), ([], [0])]
)
def test_split_by_time_assigns_each_row_to_one_period(spark, days, sizes):
    df = make_df(
        spark,
        [(parse_datetime(f"2024-01-0{day} 23:59:59.9"),) for day in days],
        "t timestamp_ntz",
    )
    periods = split_by_time(df, "t", 3)
    assert [p.rows.count() for p in periods] == [p.row_count for p in periods] == sizes


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, rows, "basket int, item int")


@pytest.mark.parametrize(("min_count", "giants"), [(3, 0), (1, 2), (4, 1), (3, 7)])
def test_pair_counts_are_exact_with_oversized_baskets(spark, min_count, giants):
    rng = Random(giants)
    baskets = [set(rng.sample(range(30), rng.randint(1, 6))) for _ in range(80)]
    baskets += [set(rng.sample(range(40), rng.randint(7, 35))) for _ in range(giants)]
    actual_df = cooccurrence.find_frequent_pairs(
        make_basket_items_df(spark, baskets), min_count, tile_size=6
    )
    expected = by_hand.count_pairs(baskets, min_count)
    assert expected
    assert_rows_equal(actual_df, [(*pair, count) for pair, count in expected.items()])


def test_single_oversized_basket_avoids_pair_explosion(spark):
    # A self-join on this basket's 300,000 items would produce 45 billion pairs.
    oversized_basket_df = spark.range(300_000).selectExpr(
        "-1 AS basket", "CAST(id AS int) AS item"
    )
    basket_items_df = oversized_basket_df.union(
        make_basket_items_df(spark, [{1, 2}, {1, 2}, {1, 3}])
    )
    assert_rows_equal(
        cooccurrence.find_frequent_pairs(basket_items_df, min_count=3), [(1, 2, 3)]
    )


@pytest.mark.parametrize("tile_size", [512, 3])
def test_finds_frequent_itemsets_of_every_size(spark, tile_size):
    rng = Random(3)
    baskets = [set(rng.sample(range(12), rng.randint(1, 8))) for _ in range(60)]
    baskets += [{20, 21, 22, 23, 24, 25}] * 5
    actual_df = cooccurrence.frequent_sets(
        make_basket_items_df(spark, baskets), 5, tile_size
    )
    assert_rows_equal(
        actual_df,
        [
            (list(items), n)
            for items, n in by_hand.find_frequent_itemsets(baskets, 5).items()
        ],
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain_edges = [(node, node + 1) for node in range(120)]
    star_edges = [(500, leaf) for leaf in range(501, 560)]
    edges_df = make_df(
        spark,
        [*chain_edges, *star_edges, (900, 901), (901, 900), (999, 999)],
        "a int, b int",
    )
    actual_df = (
        graph.connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_rows_equal(
        actual_df.drop("component"), [(0, 120, 121), (500, 559, 60), (900, 901, 2)]
    )


def test_pagerank_meets_tolerance_on_slowly_converging_graphs(spark, monkeypatch):
    monkeypatch.setattr(graph, "_ARCS_PER_SLICE", 8)
    weights = {(0, leaf): 1 + leaf % 3 for leaf in range(1, 40)}
    weights |= {(node, node + 1): 10 ** (node % 4) for node in range(100, 120)}
    edges_df = make_df(
        spark,
        [(*edge, w) for edge, w in weights.items()],
        "a int, b int, weight bigint",
    )
    actual = {node: score for node, _, score in graph.page_rank(edges_df).collect()}
    assert actual == pytest.approx(by_hand.compute_pagerank(weights), rel=0.001)
