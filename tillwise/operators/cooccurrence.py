"""Exact co-occurrence counts of frequent items, for baskets of any size.

The input is always ``basket_items``: materialized, distinct rows of ``basket`` and ``item``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import (
    lookup_join,
    salted_lookup_join,
    union_by_name,
    materialize_or_empty,
)
from tillwise.operators.layout import repartition_without_coalescing
from tillwise.operators.ranking import top_rows
from tillwise.sources.folders import materialize, release

# Larger baskets are split into tiles of about this many items before pair generation.
TILE_SIZE = 512

_PAIR_COLUMNS = ["item_a", "item_b"]


def index_frequent_items(
    basket_items: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Keep the items in at least ``min_count`` baskets and encode them as integer IDs.

    Returns a materialized index of ``item``, ``baskets`` and ``number``, and the encoded basket
    items. Integers are much cheaper to pair than strings. IDs increase with frequency, so the most
    frequent items have the shortest suffixes.
    """
    item_index = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
        .orderBy("baskets", "item")
        .withColumn("number", F.monotonically_increasing_id())
    )
    encoded_items = salted_lookup_join(
        basket_items, item_index, ["item"], "basket", "inner"
    )
    return item_index, materialize(encoded_items.selectExpr("basket", "number AS item"))


def find_frequent_pairs(
    basket_items: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_count`` ``baskets``.

    Pairs from a regular basket are generated within one row and partially aggregated before the
    shuffle. A basket with more than ``tile_size`` items is split across tasks. If it alone would
    add over 10% to the cost, it is flagged as ``giant`` and goes through prefix filtering to avoid
    a cost quadratic in its size.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    is_regular = F.col("size") <= tile_size
    pairing_cost = F.pow("size", 2)
    oversized = materialize(basket_sizes.filter(~is_regular))
    if oversized.isEmpty():
        pair_counts = _count_pairs(_generate_basket_pairs(basket_items))
    else:
        regular_cost = (
            basket_sizes.filter(is_regular).agg(F.sum(pairing_cost)).first()[0] or 0
        )
        flagged = oversized.withColumn("giant", pairing_cost > regular_cost / 10)
        pair_counts = _count_pairs_with_oversized_baskets(
            basket_items, flagged, min_count, tile_size
        )
    return pair_counts.filter(F.col("baskets") >= min_count)


def frequent_sets(
    basket_items: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all sorted itemsets of two or more ``items`` in at least ``min_count`` ``baskets``.

    Itemsets grow by one item per iteration. Items in fewer than two frequent pairs are pruned
    first. Each frequent itemset then keeps only its basket suffixes (its projected database),
    restricted to its frequent extensions, so the data shrinks quickly between iterations.

    Each suffix is held in one row, and a row longer than ``tile_size`` is split across tasks. Set
    ``min_count`` to a fraction of all baskets: row length is then bounded by the mean basket size
    divided by that fraction, regardless of data volume.
    """
    item_index, encoded_items = index_frequent_items(basket_items, min_count)
    pairs = materialize(find_frequent_pairs(encoded_items, min_count, tile_size))
    pairs_per_item = (
        pairs.selectExpr("explode(array(item_a, item_b)) AS item")
        .groupBy("item")
        .count()
    )
    candidate_items = materialize(pairs_per_item.filter("count > 1").select("item"))
    suffixes = materialize(
        _collect_baskets(
            salted_lookup_join(
                encoded_items, candidate_items, ["item"], "basket", "left_semi"
            )
        )
        .filter("size(items) > 2")
        .selectExpr("CAST(array() AS array<bigint>) AS prefix", "items", "1 AS baskets")
    )
    levels = [pairs.selectExpr("array(item_a) AS prefix", "item_b AS item", "baskets")]
    while not levels[-1].isEmpty():
        next_suffixes = materialize(
            _prune_infrequent_items(
                _extend_prefixes(suffixes, 2, tile_size), levels[-1]
            )
        )
        release(suffixes, encoded_items, candidate_items)
        suffixes = next_suffixes
        itemset_counts = (
            _extend_prefixes(suffixes, 1, tile_size)
            .select("prefix", F.explode("items").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
        )
        levels.append(materialize(itemset_counts.filter(F.col("baskets") >= min_count)))
    release(suffixes, encoded_items, candidate_items)
    itemsets = union_by_name(levels).selectExpr(
        "array_append(prefix, item) AS numbers", "baskets"
    )
    return (
        itemsets.withColumn("number", F.explode("numbers"))
        .join(item_index.drop("baskets"), "number")
        .groupBy("numbers", "baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", "baskets")
    )


def _extend_prefixes(
    suffixes: DataFrame, min_suffix_length: int, tile_size: int
) -> DataFrame:
    """Extend the prefix by each item, keeping suffixes of at least ``min_suffix_length`` items."""
    is_long = F.size("items") > tile_size
    tile_starts = F.expr(f"explode(sequence(0, size(items) - 1, {tile_size})) AS start")
    tiles = repartition_without_coalescing(
        suffixes.filter(is_long).select("*", tile_starts), "prefix", "items", "start"
    )
    return (
        tiles.unionByName(suffixes.filter(~is_long).withColumn("start", F.lit(0)))
        .selectExpr(
            "*", f"posexplode(slice(items, start + 1, {tile_size})) AS (index, item)"
        )
        .filter(f"start + index + {min_suffix_length} < size(items)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(items, start + index + 2, size(items)) AS items",
            "baskets",
        )
    )


def _prune_infrequent_items(
    suffixes: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Keep only the frequent extensions of each prefix, and merge rows that become identical."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.collect_list("item").alias("extensions")
    )
    return (
        lookup_join(
            suffixes, extensions.filter("size(extensions) > 1"), ["prefix"], "inner"
        )
        .groupBy("prefix", F.array_intersect("items", "extensions").alias("items"))
        .agg(F.expr("sum(baskets) AS baskets"))
        .filter("size(items) > 1")
    )


def _collect_baskets(basket_items: DataFrame, *extra_keys: str) -> DataFrame:
    keys = ["basket", *extra_keys]
    items = F.sort_array(F.collect_list("item")).alias("items")
    return repartition_without_coalescing(basket_items, *keys).groupBy(*keys).agg(items)


def _generate_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        _collect_baskets(basket_items)
        .selectExpr("items", "posexplode(items) AS (index, item_a)")
        .selectExpr("item_a", "explode(slice(items, index + 2, size(items))) AS item_b")
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs per pair of tiles, to distribute each large basket across tasks."""
    tiled_items = basket_items.withColumn(
        "tiles", F.ceil(F.col("size") / tile_size)
    ).withColumn("tile", F.pmod(F.xxhash64("item"), "tiles"))
    tile_pairs = _collect_baskets(tiled_items, "tiles", "tile").withColumn(
        "other", F.explode(F.expr("sequence(0, tiles - 1)"))
    )
    left = tile_pairs.selectExpr(
        "basket", "tile AS tile_a", "other AS tile_b", "items AS items_a"
    )
    right = tile_pairs.selectExpr(
        "basket", "other AS tile_a", "tile AS tile_b", "items AS items_b"
    )
    join_keys = ["basket", "tile_a", "tile_b"]
    return (
        repartition_without_coalescing(left, *join_keys)
        .join(right, join_keys)
        .selectExpr("explode(items_a) AS item_a", "items_b")
        .selectExpr("item_a", "explode(items_b) AS item_b")
        .filter("item_a < item_b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _count_pairs_with_oversized_baskets(
    basket_items: DataFrame, oversized: DataFrame, min_count: int, tile_size: int
) -> DataFrame:
    """Count pairs using prefix filtering. Counts that reach ``min_count`` are exact.

    Each item is excluded from its ``min_count - 1`` largest ``giant`` baskets. A frequent pair
    still co-occurs in its smallest shared basket, so it is never lost. The excluded occurrences
    are then added back for the candidate pairs that could reach ``min_count`` with them.
    """
    oversized_items = materialize(basket_items.join(oversized, "basket"))
    largest_baskets = top_rows(
        oversized_items.filter("giant"),
        [F.desc("size"), "basket"],
        min_count - 1,
        by=["item"],
    )
    excluded = materialize_or_empty(largest_baskets.select("item", "basket"))
    partial_counts = _count_pairs(
        _generate_basket_pairs(
            basket_items.join(oversized, "basket", "left_anti")
        ).unionByName(
            _generate_tiled_pairs(
                oversized_items.join(excluded, ["item", "basket"], "left_anti"),
                tile_size,
            )
        )
    )
    giant_basket_count = oversized.filter("giant").count()
    candidates = materialize(
        partial_counts.filter(F.col("baskets") + giant_basket_count >= min_count)
    )
    uncounted_pairs = (
        candidates.selectExpr(
            *_PAIR_COLUMNS,
            "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)",
        )
        .join(excluded, "item")
        .join(
            oversized_items.selectExpr("basket", "item AS partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .select(*_PAIR_COLUMNS, "basket")
        .distinct()
    )
    return (
        candidates.unionByName(_count_pairs(uncounted_pairs))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )
