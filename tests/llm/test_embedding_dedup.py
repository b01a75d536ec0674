"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import get_component_min_ids
from tillwise.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from tillwise.llm.hnsw import NO_NODE, SmallWorld

EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<double>, label int, node string, shard string"
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(rng, cluster_sizes, dimensions=32):
    """Generate clusters whose pairwise cosine similarities fall on both sides of the threshold."""
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), dimensions)), cluster_sizes, axis=0
    )
    return rng.permutation(centroids + 0.27 * rng.normal(size=centroids.shape))


@pytest.mark.parametrize("shard_size", [8192, 300])
def test_links_have_no_false_positives_and_meet_target_recall(spark, shard_size):
    rng = np.random.default_rng(1)
    vectors = generate_clustered_vectors(rng, [500, 60, *[3] * 150, *[1] * 300])
    vectors = np.vstack([vectors, vectors[:40], 3 * vectors[:5]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    embeddings_df = make_df(
        spark, zip(ids, vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )

    result = find_near_duplicate_vectors(
        embeddings_df, SearchConfig(shard_size=shard_size)
    ).toPandas()

    actual = result.set_index("vec_id").loc[ids]
    assert len(result) == len(ids)
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert actual.n_links.sum() >= 0.99 * adjacency.sum()
    assert (
        actual.component_id == get_component_min_ids(ids, np.argwhere(adjacency))
    ).mean() >= 0.99
    assert (actual.kept == (actual.index == actual.component_id)).all()
    assert actual.audited_recall.min() >= 0.99


def test_beam_width_increases_until_recall_audit_passes():
    rng = np.random.default_rng(2)
    graph = SmallWorld.build(normalize_vectors(rng.normal(size=(3000, 48))))
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    restored = SmallWorld.from_rows(graph.vectors, *graph.rows())
    assert all(map(np.array_equal, restored.layers, graph.layers))

    beam_width, recall = SearchConfig(first_beam=1).audit(graph, graph.vectors)
    queries = normalize_vectors(graph.vectors[:500] + 0.04 * rng.normal(size=(500, 48)))
    ground_truth = queries @ graph.vectors.T >= 0.93
    assert 1 < beam_width <= 128 and recall >= 0.99
    assert (
        graph.within(queries, 0.93, beam_width).sum() >= 0.97 * ground_truth.sum() > 400
    )

    graph.layers[0][:] = NO_NODE
    assert SearchConfig().audit(SmallWorld(graph.vectors, graph.layers), queries) == (
        4096,
        1.0,
    )


@pytest.mark.parametrize("shard_size", [8192, 1])
def test_edge_case_vectors_have_no_links(spark, shard_size):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    singletons = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(40, [1.0, 0.0], None), (41, [1.0, 0.0], None), (42, [1.0, 0.0], 2)]
    singletons += [(43, [1.0, 0.0, 0.0], 1), (44, [-1.0, 0.0], 1), (45, [5.0], 1)]
    duplicates = [(3, [1.0, 0.0], 1)] * 2 + [
        (None, [1e-300, 0.0], 1),
        (2, [1e300, 1.0], 1),
    ]
    embeddings_df = make_df(spark, singletons + duplicates, EMBEDDINGS_SCHEMA)
    result = find_near_duplicate_vectors(
        embeddings_df, SearchConfig(shard_size=shard_size)
    )
    assert_rows_equal(
        result.drop("audited_recall"),
        [(n, 0, n, True) for n, _, _ in singletons]
        + [(n, 3, 2, n == 2) for n, _, _ in duplicates],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA)), []
    )
