"""Tests for benchmark contamination detection against a brute-force edit distance search."""

import re
from random import Random

import pyarrow as pa
import pytest

from tests.builders import make_df, read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tillwise.llm import queries
from tillwise.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(item, text):
    costs = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [i]
        for j, word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (word != item_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(item, num_edits, rng):
    edited = list(item)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        num_deleted, inserted = rng.choice([(1, ["other"]), (0, ["other"]), (1, [])])
        edited[position : position + num_deleted] = inserted
    return edited


@pytest.mark.parametrize("vocabulary", [8, 5000])
def test_matches_have_no_false_positives_and_meet_target_recall(vocabulary):
    rng, config = Random(3), MatchConfig()
    items = [words(length, length, vocabulary) for length in (5, 9, 15, 40, 64, 150)]
    texts = [
        words(rng.choice([0, 30]), trial, vocabulary)
        + apply_random_edits(item, config.edits(len(item)) + extra_edits, rng)
        + words(rng.choice([0, 30]), -trial, vocabulary)
        for item in items
        for trial, extra_edits in enumerate([0] * 25 + [-1, 1, 2, 3])
    ]
    index = BenchmarkIndex(
        [[n] for n in range(len(items))], pa.array(map(" ".join, items)), config
    )
    actual = {
        (text_idx, match["item_id"])
        for text_idx, matches in enumerate(
            index.matches(pa.array(map(" ".join, texts))).to_pylist()
        )
        for match in matches
    }
    expected = {
        (text_idx, item_id)
        for text_idx, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if min_edit_distance(item, text) <= config.edits(len(item))
    }
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) > 140


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_matching_handles_case_punctuation_edge_case_items_and_block_sizes(
    spark, block_bytes
):
    item = "What is the d\xe9j\xe0 vu of a made-up owl?"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, "two words"),
        (4, generate_text(30, 4)),
    ]
    contaminated = [
        (20, "WHAT IS THE D\xc9J\xc0\xa0VU\nOF A MADE\N{EM DASH}UP OWL", "a"),
        (21, f"{generate_text(70_000, 21)} what is the vu of a made up hen", "a"),
        (22, f"{generate_text(30, 4)} {item}", "a"),
    ]
    partial_matches = [
        (23, "What is the d\xe9j\xe0 vu", "a"),
        (24, "of a made-up owl?", "a"),
    ]
    clean = make_edge_case_rows() + partial_matches
    inputs = make_documents_df(spark, clean + contaminated), make_df(
        spark, items, BENCHMARK_SCHEMA
    )
    config = MatchConfig(block_bytes=block_bytes)
    actual = find_contamination(*inputs, config).collect()
    assert len(actual) == len(clean + contaminated)
    assert {doc_id: matches for doc_id, matches in actual if matches} == {
        20: [(None, 0, 10), (1, 0, 10)],
        21: [(None, 2, 70_008), (1, 2, 70_008)],
        22: [(None, 0, 40), (1, 0, 40), (4, 0, 30)],
    }
    assert_rows_equal(
        drop_contaminated(*inputs, config), make_documents_df(spark, clean)
    )


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_finds_no_contamination_without_valid_items(spark, rows, items):
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(matches_df, [(row[0], []) for row in rows])


def test_finds_all_verbatim_items_in_corpus(spark, medium_data):
    def read_normalized_texts(table_name, id_column):
        rows = read_rows(medium_data, table_name)
        return {
            row[id_column]: re.sub(r"\W+", " ", f" {row['text'].lower()} ")
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    matches_df = queries.benchmark_contamination(spark, medium_data).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert expected
    assert_rows_equal(
        matches_df.filter("edits = 0").select("doc_id", "item_id"), expected
    )
