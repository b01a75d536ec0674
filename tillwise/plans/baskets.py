"""Market basket analysis. A basket is the set of products purchased on one invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import safe_divide
from tillwise.functions.rules import is_purchase
from tillwise.operators.cooccurrence import (
    find_frequent_pairs,
    frequent_sets,
    index_frequent_items,
)
from tillwise.operators.graph import page_rank
from tillwise.operators.joins import scalar_aggregate
from tillwise.sources.folders import materialize


def compute_association_rules(fact: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Compute lift and confidence in both directions for pairs in at least ``min_baskets`` baskets."""
    basket_items = _materialize_basket_items(fact)
    products, indexed_items = index_frequent_items(basket_items, min_baskets)
    product_lookup = products.selectExpr("number", "struct(item AS code, baskets)")
    total_baskets = scalar_aggregate(basket_items, F.count_distinct("basket"))
    return (
        find_frequent_pairs(indexed_items, min_baskets)
        .join(product_lookup.toDF("item_a", "one"), "item_a")
        .join(product_lookup.toDF("item_b", "other"), "item_b")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "baskets")
        .select(
            F.col("a.code").alias("product_a"),
            F.col("b.code").alias("product_b"),
            F.col("baskets").alias("pair_baskets"),
            safe_divide("baskets", "a.baskets").alias("confidence_a_to_b"),
            safe_divide("baskets", "b.baskets").alias("confidence_b_to_a"),
            (
                safe_divide("baskets", "a.baskets")
                * safe_divide(total_baskets, "b.baskets")
            ).alias("lift"),
        )
    )


def mine_frequent_itemsets(
    fact: DataFrame, min_baskets: int = 20, min_support: float = 0.0005
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_baskets`` and ``min_support``."""
    basket_items = _materialize_basket_items(fact)
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    return frequent_sets(basket_items, min_count).select(
        F.col("items").alias("product_codes"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        safe_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def compute_product_centrality(fact: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute PageRank on the graph of products that co-occur in at least ``min_baskets`` baskets."""
    products, indexed_items = index_frequent_items(
        _materialize_basket_items(fact), min_baskets
    )
    edges = materialize(
        find_frequent_pairs(indexed_items, min_baskets).toDF("a", "b", "weight")
    )
    return (
        page_rank(edges)
        .join(products, F.col("node") == F.col("number"))
        .selectExpr("item AS product_code", "neighbours", "score AS centrality")
    )


def _materialize_basket_items(fact: DataFrame) -> DataFrame:
    purchases = fact.filter(is_purchase())
    return materialize(
        purchases.selectExpr("invoice_no AS basket", "product_code AS item").distinct()
    )
