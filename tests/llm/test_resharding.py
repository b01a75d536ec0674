"""Tests that resharding preserves all rows and minimizes bytes moved and files rewritten."""

import zlib
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_text
from tests.stops import stopped_at
from tillwise.llm.min_cost_flow import solve_min_cost_flow
from tillwise.llm.queries import shard_by_source
from tillwise.llm.resharding import ShardedCorpus, plan_transfers


def get_shard_sizes(corpus):
    return corpus.manifest().groupby("shard")["size"].sum()


def assert_balanced_and_contiguous(assignments):
    assert set(assignments.shard) <= set(range(8))
    sizes = assignments.groupby("shard")["size"].sum().reindex(range(8), fill_value=0)
    assert sizes.max() - sizes.min() <= max(assignments["size"], default=0) + 1
    for _, shard in assignments.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_min_cost_flow_matches_brute_force_optimum():
    rng = np.random.default_rng(4)
    for _ in range(60):
        supply, capacity = (rng.multinomial(total, [1 / 4] * 4) for total in (5, 6))
        cost = rng.integers(9, size=(4, 4))
        flow = solve_min_cost_flow(supply, capacity, cost)
        sources = np.repeat(range(4), supply)
        sinks = np.repeat(range(4), capacity)
        assert (flow >= 0).all() and (flow.sum(axis=0) <= capacity).all()
        assert (flow.sum(axis=1) == supply).all()
        assert (flow * cost).sum() == cost[sources, list(permutations(sinks, 5))].sum(
            axis=1
        ).min()


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="can't hold"):
        solve_min_cost_flow(np.array([3]), np.array([2]), np.array([[0]]))


def test_plan_transfers_distributes_leftover_blocks_and_respects_costs():
    blocks = pd.DataFrame({"shard": 0, "size": [100] * 12, "file": "one"})
    assert set(np.bincount(plan_transfers(blocks, [150] * 8)[1])) == {1, 2}
    transfer_costs = np.array([[0, 9, 1], [9, 0, 9], [1, 9, 0]])
    _, targets = plan_transfers(blocks, [0, 1000, 1000], transfer_costs)
    assert np.bincount(targets).tolist() == [0, 2, 10]


def test_assigns_each_row_once_to_balanced_shards(spark, rows, tmp_path):
    assignments = shard_by_source(
        make_documents_df(spark, rows), str(tmp_path / "all shards")
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows_equal(assignments.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_and_contiguous(assignments.toPandas())


def test_balances_heavily_duplicated_row_across_shards(spark, tmp_path):
    rows = [(1, generate_text(10, 1), "hot")] * 300 + [
        (n, generate_text(40, n), "hot") for n in range(2, 30)
    ]
    assignments = shard_by_source(
        make_documents_df(spark, rows), str(tmp_path)
    ).toPandas()
    assert len(assignments) == len(rows)
    assert_balanced_and_contiguous(assignments)


def test_changing_shard_count_moves_only_excess_bytes(spark, like_a_cluster, tmp_path):
    docs = make_documents_df(
        spark, [(n, generate_text(10 + n % 30, n), "a") for n in range(1500)]
    )
    corpus = ShardedCorpus.create(docs, str(tmp_path), F.col("doc_id"), shards=2)
    initial_manifest = corpus.manifest()
    total_bytes = get_shard_sizes(corpus).sum()
    with stopped_at(ShardedCorpus, "_publish", lambda *_: True):
        corpus.rebalance(3)
    assert corpus.manifest().equals(initial_manifest)

    stats = corpus.rebalance(3)
    assert stats.moved_bytes == pytest.approx(total_bytes / 3, rel=0.01)
    assert get_shard_sizes(corpus).tolist() == pytest.approx(
        [total_bytes / 3] * 3, rel=0.01
    )
    assert (
        len(set(initial_manifest.file) & set(corpus.manifest().file))
        == stats.untouched_files
        > 0
    )
    assert corpus.reshard([total_bytes] * 3).rewritten_files == 0

    expected_moved_bytes = total_bytes - get_shard_sizes(corpus)[0]
    assert corpus.rebalance(1).moved_bytes == expected_moved_bytes
    assert_rows_equal(ShardedCorpus(spark, str(tmp_path)).read_shard(0), docs)


def test_create_supersedes_existing_corpus_without_deleting_files(spark, tmp_path):
    corpus_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="No sharded corpus"):
        ShardedCorpus(spark, corpus_dir).manifest()
    ShardedCorpus.create(
        make_documents_df(spark, [(1, "old", "a")]), corpus_dir, F.lit(0), shards=2
    )
    existing_paths = set(tmp_path.rglob("*"))

    docs = make_documents_df(spark, [(2, "new", "a")]).select("doc_id", "text")
    corpus = ShardedCorpus.create(docs, corpus_dir, F.lit(0), shards=2)

    assert existing_paths <= set(tmp_path.rglob("*"))
    assert_rows_equal(corpus.read_shard(0), docs)
    assert corpus.read_shard(1).columns == docs.columns
