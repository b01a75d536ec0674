"""Iterative algorithms on undirected graphs, given as ``edges`` between nodes ``a`` and ``b``."""

import itertools
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_join, salted_lookup_join
from tillwise.operators.layout import repartition_without_coalescing
from tillwise.sources.folders import materialize, release

_CONVERGENCE_CHECK_INTERVAL = 5
_ARCS_PER_SLICE = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    Each iteration contracts every node into whichever of itself and its neighbours has the smallest
    hash. That shrinks any graph by a constant factor, so even a long chain needs few iterations.
    """
    mappings = []
    edges = materialize(_canonicalize_edges(edges))
    while not edges.isEmpty():
        seed = F.lit(len(mappings))
        node_key, neighbour_key = (
            F.struct(F.xxhash64(seed, endpoint), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        )
        mapping = materialize(
            _symmetrize_edges(edges)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min(F.least(node_key, neighbour_key))["node"].alias("component"))
        )
        mappings.append(mapping)
        contracted = materialize(
            _canonicalize_edges(
                _map_nodes_to_components(
                    _map_nodes_to_components(edges, "a", mapping), "b", mapping
                )
            )
        )
        release(edges)
        edges = contracted
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    while mappings:
        components = _map_nodes_to_components(mappings.pop(), "component", components)
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its number of ``neighbours`` and its weighted PageRank ``score``.

    Every score is within the relative ``tolerance`` of the exact value. This is guaranteed once no
    residual exceeds ``tolerance`` times the teleport score.

    The arcs are shuffled once, with those of high-degree nodes split into slices, and each
    iteration shuffles only the scores. Partitions lost to an executor failure are recomputed from
    the materialized arcs.
    """
    arcs = _symmetrize_edges(edges)
    nodes = materialize(
        arcs.groupBy("a")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("slices", F.ceil(F.col("neighbours") / _ARCS_PER_SLICE))
    )
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    teleport_score = (1 - damping) / max(node_count, 1)
    normalized_arcs = salted_lookup_join(arcs, nodes, ["a"], "b", "inner").selectExpr(
        "a", "pmod(xxhash64(b), slices) AS slice", "b", "weight / strength AS share"
    )
    # Zero-weight self-loops bring each node's own state into the same aggregation.
    materialized_arcs = materialize(
        normalized_arcs.union(nodes.selectExpr("a", "0L", "a", "0D"))
    )
    partitioned_arcs = repartition_without_coalescing(
        materialized_arcs, "a", "slice"
    ).sortWithinPartitions("a", "slice")
    transitions = partitioned_arcs.persist(StorageLevel.MEMORY_AND_DISK)
    initial_score = teleport_score + damping * F.col("strength") / F.lit(total_strength)
    state = nodes.select(
        "a", "slices", initial_score.alias("score"), initial_score.alias("checked")
    )
    chebyshev_weights = _generate_chebyshev_weights(damping)
    try:
        while True:
            previous_state = state
            for chebyshev_weight in itertools.islice(
                chebyshev_weights, _CONVERGENCE_CHECK_INTERVAL
            ):
                state = _run_page_rank_iteration(
                    transitions, state, teleport_score, damping, chebyshev_weight
                )
            state = materialize(state)
            release(previous_state)
            if state.filter(F.col("residual") > tolerance * teleport_score).isEmpty():
                break
    finally:
        transitions.unpersist()
        release(materialized_arcs)
    return state.join(nodes, "a").selectExpr(
        "a AS node", "neighbours", "checked AS score"
    )


def _run_page_rank_iteration(
    transitions: DataFrame,
    state: DataFrame,
    teleport_score: float,
    damping: float,
    chebyshev_weight: float,
) -> DataFrame:
    """Return the updated scores, along with the input scores (``checked``) and their ``residual``."""
    slice_index = F.expr("explode(sequence(0, slices - 1))")
    inflows = (
        transitions.join(state.withColumn("slice", slice_index), ["a", "slice"])
        .groupBy("b")
        .agg(
            F.expr(
                f"{teleport_score!r}D + {damping!r}D * sum(share * score) AS inflow"
            ),
            F.expr("max(IF(a = b, score, NULL)) AS own"),
            F.expr("max(IF(a = b, checked, NULL)) AS earlier"),
            F.expr("max(IF(a = b, slices, NULL)) AS slices"),
        )
    )
    return inflows.selectExpr(
        "b AS a",
        "slices",
        f"earlier + {chebyshev_weight!r}D * (inflow - earlier) AS score",
        "own AS checked",
        "abs(inflow - own) AS residual",
    )


def _generate_chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield extrapolation weights that more than halve the iterations on an undirected graph."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    attribute_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", *attribute_columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _map_nodes_to_components(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their components, leaving unmapped nodes unchanged."""
    lookup_df = mapping.selectExpr(f"node AS {column}", "component AS _name")
    joined_df = lookup_join(df, lookup_df, [column])
    return joined_df.withColumn(column, F.coalesce("_name", column)).drop("_name")
