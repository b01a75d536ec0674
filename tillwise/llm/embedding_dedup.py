"""Detect near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated into a single node. Each label's nodes are hash-partitioned into
shards of bounded size, and a graph is built per shard. Every node then queries every shard of its
label, with one shard pair per task. Before a graph is queried, its recall is audited against
brute-force search, doubling the beam width until it meets the target. Tasks return match counts
and a spanning forest instead of the matching pairs.

The cost per vector grows with the number of shards in its label, so labels should be clusters of
at most a few million vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tillwise.llm.arrays import get_offsets
from tillwise.llm.components import UnionFind, find_component_leaders
from tillwise.llm.hnsw import SmallWorld
from tillwise.llm.runtime import apply_to_groups, store
from tillwise.operators.joins import lookup_join
from tillwise.sources.folders import release

_VECTOR_SPACE_COLUMNS = ["label", "dimensions"]
_DIGEST_COLUMNS = ["digest", "check"]
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity threshold and settings for sharding, search and recall audits."""

    threshold: float = 0.93
    recall: float = 0.99
    shard_size: int = 8192
    first_beam: int = 16
    audit_size: int = 256

    def audit(self, graph: SmallWorld, queries: np.ndarray) -> tuple[int, float]:
        """Return the first beam width that reaches the target recall, and its measured recall.

        Sampled real queries may have very few matches, so the audit also uses synthetic queries
        whose similarity to a sampled node is just above the threshold, which is the worst case.
        """
        rng = np.random.default_rng(0)
        sampled_queries = rng.permutation(queries)[: self.audit_size]
        sampled_nodes = rng.permutation(graph.vectors)[: self.audit_size]
        samples = sampled_queries, _sample_vectors_at_cosine(
            sampled_nodes, min(self.threshold + 1e-6, 1), rng
        )
        beam_width = self.first_beam
        while (
            recall := min(self._recall(graph, sample, beam_width) for sample in samples)
        ) < self.recall:
            beam_width *= 2
        return beam_width, recall

    def _recall(self, graph: SmallWorld, queries: np.ndarray, beam_width: int) -> float:
        """Return mean per-query recall, so large clusters cannot mask misses in small ones."""
        exact_counts = (queries @ graph.vectors.T >= self.threshold).sum(axis=1)
        retrieved_counts = graph.within(queries, self.threshold, beam_width).sum(axis=1)
        return (
            float(
                np.mean(
                    retrieved_counts[exact_counts > 0] / exact_counts[exact_counts > 0]
                )
            )
            if exact_counts.any()
            else 1.0
        )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicates in a DataFrame of ``vec_id``, ``embedding`` and ``label``.

    Two vectors match if they have the same non-null label and dimensionality, and their cosine
    similarity meets the threshold. Null, empty and zero vectors, and those with a null or
    non-finite element, never match. Every row counts as a vector, even with a null or duplicate ID.

    Returns each row's ``vec_id``, ``n_links`` (match count), ``component_id`` (smallest ID in its
    connected component), ``kept`` (whether the row has that ID) and ``audited_recall`` (minimum
    across its searches).
    """
    hashed_df = _with_digest(embeddings_df)
    nodes_df = _build_index(hashed_df.filter("digest IS NOT NULL"), config.shard_size)
    other_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    shard_pairs_df = nodes_df.withColumn("other", other_shard).withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    results_df = store(
        apply_to_groups(
            shard_pairs_df,
            [*_VECTOR_SPACE_COLUMNS, "low", "high"],
            lambda shard_pair: _search_shards(shard_pair, config),
            "node long, root long, partners long, recall double",
        )
    )
    leaders_df = find_component_leaders(
        nodes_df, results_df.selectExpr("node AS a", "root AS b")
    )
    totals_df = results_df.groupBy("node").agg(
        F.sum("partners").alias("partners"), F.min("recall").alias("audited_recall")
    )
    node_stats_df = nodes_df.select(*_DIGEST_COLUMNS, "node", "first", "copies").join(
        totals_df, "node"
    )
    valid_df = hashed_df.filter("digest IS NOT NULL").select("vec_id", *_DIGEST_COLUMNS)
    clustered_df = lookup_join(
        valid_df, node_stats_df.join(leaders_df, "node", "left"), _DIGEST_COLUMNS
    ).selectExpr(
        "vec_id",
        "partners + copies - 1 AS n_links",
        "coalesce(leader, first) AS component_id",
        "audited_recall",
    )
    invalid_df = hashed_df.filter("digest IS NULL").selectExpr(
        "vec_id", "0L", "vec_id", "NULL"
    )
    return clustered_df.union(invalid_df).selectExpr(
        "vec_id",
        "n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
        "audited_recall",
    )


def _with_digest(embeddings_df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of label and vector, with a null ``digest`` for rows that cannot match."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings_df.select(
        "vec_id",
        "label",
        vector,
        F.size(vector).alias("dimensions"),
        F.when(is_valid, F.xxhash64("label", vector)).alias("digest"),
        F.xxhash64(vector, "label").alias("check"),
    )


def _build_index(df: DataFrame, shard_size: int) -> DataFrame:
    """Return one ``node`` per distinct vector, with its ``shard`` and graph edges (``links``)."""
    distinct_df = store(
        df.groupBy(*_VECTOR_SPACE_COLUMNS, *_DIGEST_COLUMNS, "embedding").agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies")
        )
    )
    shard_counts_df = distinct_df.groupBy(*_VECTOR_SPACE_COLUMNS).agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    sharded_df = lookup_join(
        distinct_df, shard_counts_df, _VECTOR_SPACE_COLUMNS
    ).withColumn("shard", F.pmod("check", "shards"))
    schema = StructType(
        [*sharded_df.schema, StructField("links", ArrayType(IntegerType()))]
    )
    indexed_df = apply_to_groups(
        sharded_df, [*_VECTOR_SPACE_COLUMNS, "shard"], _build_shard, schema
    )
    nodes_df = store(indexed_df.withColumn("node", F.monotonically_increasing_id()))
    release(distinct_df)
    return nodes_df


def _build_shard(shard: pa.Table) -> pa.Table:
    shard = _sort_graph_nodes(shard)
    links, offsets = SmallWorld.build(_get_unit_vectors(shard)).rows()
    return shard.append_column("links", pa.ListArray.from_arrays(offsets, links))


def _search_shards(shard_pair: pa.Table, config: SearchConfig) -> pa.Table:
    """Search two shards against each other, or one against itself, merging both directions."""
    shard_pair = _sort_graph_nodes(shard_pair)
    nodes = shard_pair["node"].to_numpy()
    row_counts = shard_pair["copies"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(pc.equal(shard_pair["shard"], shard_pair[side]).to_numpy())
        for side in ("low", "high")
    )
    union_find = UnionFind(len(nodes))
    match_counts = np.zeros_like(nodes)
    recall = np.ones(len(nodes))
    if len(low_indices) and len(high_indices):
        low_graph = _load_graph(shard_pair.take(low_indices))
        high_graph = _load_graph(shard_pair.take(high_indices))
        results = [_query_graph(high_graph, low_graph.vectors, config)]
        if low_indices[0] != high_indices[0]:
            results.append(_query_graph(low_graph, high_graph.vectors, config))
        match_masks, recalls = zip(*results)
        recall *= min(recalls)
        for rows, columns in _iter_symmetric_matches(match_masks[0], match_masks[-1]):
            is_canonical_pair = low_indices[rows] < high_indices[columns]
            src = low_indices[rows[is_canonical_pair]]
            dst = high_indices[columns[is_canonical_pair]]
            np.add.at(match_counts, src, row_counts[dst])
            np.add.at(match_counts, dst, row_counts[src])
            union_find.join(src, dst)
    roots = nodes[union_find.roots]
    return pa.table(
        {"node": nodes, "root": roots, "partners": match_counts, "recall": recall}
    )


def _iter_symmetric_matches(
    forward: np.ndarray, backward: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of indices set in ``forward | backward.T``, given bit-packed matrices."""
    for start in range(0, len(forward), _QUERY_BATCH_SIZE):
        stop = start + _QUERY_BATCH_SIZE
        forward_mask = np.unpackbits(forward[start:stop], axis=1, count=len(backward))
        backward_mask = np.unpackbits(
            backward[:, start // 8 : stop // 8], axis=1, count=len(forward_mask)
        )
        rows, columns = np.nonzero(forward_mask | backward_mask.T)
        yield start + rows, columns


def _query_graph(
    graph: SmallWorld, queries: np.ndarray, config: SearchConfig
) -> tuple[np.ndarray, float]:
    """Return a bit-packed query-by-node match matrix and the audited recall."""
    beam_width, recall = config.audit(graph, queries)
    batches = np.split(
        queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
    )
    match_masks = [
        np.packbits(graph.within(batch, config.threshold, beam_width), axis=1)
        for batch in batches
    ]
    return np.vstack(match_masks), recall


def _sort_graph_nodes(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by([(name, "ascending") for name in ("shard", *_DIGEST_COLUMNS)])


def _load_graph(shard: pa.Table) -> SmallWorld:
    links = shard["links"].combine_chunks()
    return SmallWorld.from_rows(
        _get_unit_vectors(shard), links.flatten().to_numpy(), get_offsets(links)
    )


def _get_unit_vectors(nodes: pa.Table) -> np.ndarray:
    values = nodes["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(nodes), -1)
    # Rescale first to avoid overflow and underflow when computing the norm.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sample_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random unit vector at the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
