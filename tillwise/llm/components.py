"""Connected components, computed locally within each task and then merged across the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.runtime import Batches, map_arrow_batches, store
from tillwise.operators.graph import connected_components
from tillwise.operators.joins import lookup_join
from tillwise.sources.folders import release

EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Union-find over ``range(size)``. ``roots`` maps each element to its set's smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing ``a[i]`` and ``b[i]`` for each ``i``."""
        while len(a):
            a, b = self.roots[a], self.roots[b]
            disjoint = a != b
            a, b = a[disjoint], b[disjoint]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while len(a) and not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def compute_spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return one edge per node, pointing to the smallest node in its connected component."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.join(node_indices[: len(a)], node_indices[len(a) :])
    return pa.record_batch({"a": nodes, "b": nodes[union_find.roots]})


def find_component_leaders(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected ``node`` to its ``leader``, the minimum ``first`` in its component.

    ``nodes`` has one row per ``node`` (long), with a ``first`` column of any orderable type.
    ``edges`` has endpoint columns ``a`` and ``b``. Each task reduces its edges to spanning forests
    in chunks of about ``edges_per_task``, and the forests are then contracted across the cluster.
    """

    def reduce_edges(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= edges_per_task:
                yield _build_spanning_forest(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield _build_spanning_forest(buffer)

    edges = store(edges.filter("a != b"))
    members = connected_components(
        map_arrow_batches(edges, reduce_edges, "a long, b long")
    )
    members = store(members.join(nodes.select("node", "first"), "node"))
    release(edges)
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(members, leaders, ["component"], "inner").select(
        "node", "leader"
    )


def _build_spanning_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    return compute_spanning_edges(edges["a"].to_numpy(), edges["b"].to_numpy())
