"""Product recommendations based on purchases by customers with the same favourite product.

A customer's peers share the same most frequently purchased product. A product's score is the
number of peers who bought it, plus a small prior based on global popularity. There are no pairwise
comparisons of customers or products, so the cost scales linearly with the number of purchases.

Tables that grow with the purchases use sort-merge joins. Spark would otherwise estimate their size
from their small source files, and collect millions of rows on the driver for a broadcast join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.models.history import get_purchases_with_age
from tillwise.operators.joins import lookup_join
from tillwise.operators.layout import repartition_without_coalescing
from tillwise.operators.ordered import SortedRanges, running_sum
from tillwise.operators.ranking import top_rows
from tillwise.sources.folders import materialize

PRIOR_PEERS = 10

_SLOTS_PER_BLOCK = 100


def recommend_products(
    fact: DataFrame, top_n: int = 10, holdout_days: int = 90
) -> DataFrame:
    """Recommend each customer's ``top_n`` products that they hadn't bought by the cutoff.

    The candidates are all products that a known customer had bought by then.
    ``hit`` indicates whether the customer bought the product during the holdout.
    """
    interactions = materialize(
        get_purchases_with_age(fact, holdout_days)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "product_code")
        .agg(F.expr("count_if(age >= 0) AS times"))
    )
    purchased = interactions.filter("times > 0")
    favourite = F.min(F.struct(F.negative("times"), "product_code"))["product_code"]
    customers = materialize(
        purchased.groupBy("customer_id").agg(
            favourite.alias("favourite"), F.count("*").alias("owned")
        )
    )
    prior = F.count("*") * PRIOR_PEERS / max(customers.count(), 1)
    popularity = materialize(
        purchased.groupBy("product_code").agg(prior.alias("score"))
    )
    peer_counts = (
        lookup_join(purchased, customers, ["customer_id"])
        .groupBy("favourite", "product_code")
        .count()
    )
    peer_scores = lookup_join(peer_counts, popularity, ["product_code"]).selectExpr(
        "favourite", "product_code", "count + score AS score"
    )
    slots = _build_candidate_slots(customers, top_n)
    assignments = _assign_products_to_slots(
        slots, peer_scores, by=["favourite"]
    ).unionByName(_assign_products_to_slots(slots, popularity))
    candidates = (
        repartition_without_coalescing(assignments, "customer_id", "product_code")
        .groupBy("customer_id", "product_code")
        .agg(F.max("score").alias("score"))
        .join(interactions.hint("merge"), ["customer_id", "product_code"], "left")
        .filter("times IS NULL OR times = 0")
    )
    top_products = top_rows(
        candidates, [F.desc("score"), "product_code"], top_n, by=["customer_id"]
    )
    return top_products.selectExpr(
        "customer_id", "place", "product_code", "times IS NOT NULL AS hit"
    )


def _build_candidate_slots(customers: DataFrame, top_n: int) -> DataFrame:
    """Generate one row for each customer and rank position to consider.

    The first ``owned + top_n`` positions are enough to find ``top_n`` unpurchased products. Slots
    are generated in blocks to avoid skew when a customer has bought most of the catalogue.
    """
    blocks = customers.withColumn("last", F.col("owned") + top_n).withColumn(
        "first", F.expr(f"explode(sequence(1, last, {_SLOTS_PER_BLOCK}))")
    )
    return repartition_without_coalescing(blocks, "customer_id", "first").withColumn(
        "slot",
        F.expr(
            f"explode(sequence(first, least(first + {_SLOTS_PER_BLOCK - 1}, last)))"
        ),
    )


def _assign_products_to_slots(
    slots: DataFrame, scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Assign the product with the n-th highest score to each customer's n-th slot."""
    ranking = SortedRanges.of(
        scores, [F.desc("score"), "product_code"], by
    ).with_columns(slot=running_sum(F.lit(1)))
    assignments = lookup_join(slots.hint("merge"), ranking.rows, [*by, "slot"], "inner")
    return assignments.select("customer_id", "product_code", "score")
