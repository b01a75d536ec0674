"""Tests for SimHash grouping, checked against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    extract_lowercase_words,
    make_edge_case_rows,
    get_component_min_ids,
    words,
)
from tillwise.llm.components import find_component_leaders
from tillwise.llm.simhash import (
    PivotTable,
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
)


def reference_simhash(text, width=3):
    tokens = extract_lowercase_words(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    shingles = [tokens[start : start + width] for start in starts]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(simhashes, radius):
    pairs = combinations(range(len(simhashes)), 2)
    return [
        (a, b) for a, b in pairs if (simhashes[a] ^ simhashes[b]).bit_count() <= radius
    ]


def test_groups_match_brute_force_comparison(spark, rows):
    ids = [row[0] for row in rows]
    simhashes = [reference_simhash(row[1]) for row in rows]
    components = get_component_min_ids(ids, find_pairs_within_radius(simhashes, 2))
    expected = zip(ids, (f"{value:016x}" for value in simhashes), components)
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_respect_shingle_width(spark, width):
    fingerprints_df = fingerprints(
        make_documents_df(spark, make_edge_case_rows()), width
    )
    expected = [
        (doc_id, f"{reference_simhash(text, width):016x}")
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal(
        fingerprints_df.selectExpr("key.doc_id", "format_string('%016x', node)"),
        expected,
    )


def test_fingerprints_are_zero_when_all_texts_are_null_or_blank(spark):
    docs = make_documents_df(spark, [(1, None, "a"), (2, "", "a"), (3, " \n", "a")])
    assert_rows_equal(fingerprints(docs).select("node"), [(0,)] * 3)


@pytest.mark.parametrize(
    ("pivots", "links_per_task"),
    [(PivotTable(2), 10**6), (PivotTable(3, agreeing_regions=1, tile_size=8), 5)],
)
def test_bucketing_tiling_and_contraction_preserve_connectivity(
    spark, pivots, links_per_task
):
    rng, simhashes = Random(1), {0, 2**64 - 1, 2**63}
    for _ in range(6):
        cluster = [rng.getrandbits(64)]
        for _ in range(120):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        simhashes.update(cluster)
    simhashes = list(simhashes)
    pairs = find_pairs_within_radius(simhashes, pivots.radius)
    leaders = get_component_min_ids(list(range(len(simhashes))), pairs)
    signed_hashes = [value - (value >> 63 << 64) for value in simhashes]
    nodes = make_df(
        spark, zip(signed_hashes, range(len(simhashes))), "node long, first long"
    )
    assert_rows_equal(
        find_component_leaders(
            nodes, find_near_duplicate_edges(nodes, pivots), links_per_task
        ),
        [
            (signed_hashes[index], leaders[index])
            for index in {index for pair in pairs for index in pair}
        ],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    original = words(4000, "near")
    near_duplicates = [
        (20, " ".join(original), "a"),
        (10, " ".join([*original, "more"]).upper(), "b"),
    ]
    docs = make_documents_df(spark, make_edge_case_rows() + near_duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (None, -8, 1, 4, 5, 6, 7, 7, 10, 2**63 - 1)],
    )
