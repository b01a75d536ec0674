"""Tests for the suffix-tree model against a recursive reference model and on held-out texts."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pyarrow as pa
import pytest

from tests.builders import read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    extract_lowercase_words,
    make_edge_case_rows,
)
from tests.metrics import measure_shuffle_bytes
from tillwise.llm import language_model, queries, sequence_sums, sequences, suffix_tree
from tillwise.llm.language_model import LanguageModel


class ReferenceTreeModel:
    """Reference implementation using in-memory counts of all n-grams and the default settings."""

    def __init__(self, texts):
        self.following = defaultdict(Counter)
        for context, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(context) + 1):
                self.following[context[start:]][token] += 1
        self.total = self.following[()].total() + 0.5 * (len(self.following[()]) + 1)
        self.frequent_by_length = Counter(
            len(context) + 1
            for context, counts in self.following.items()
            for token in counts
            if counts[token] >= 5 or (context, token) == ((), "")
        )
        self.state = cache(self.state)

    @staticmethod
    def steps(text):
        tokens = ("", *extract_lowercase_words(text), "")
        return [(tokens[max(i - 3, 0) : i], tokens[i]) for i in range(1, len(tokens))]

    def state(self, context):
        counts = self.following[context]
        context_count = counts.total()
        parent_probs = {
            t: self.probability(context[1:], t) for t in counts if counts[t] >= 5
        }
        probs = {
            t: (counts[t] + 20 * parent_probs[t]) / (context_count + 20)
            for t in parent_probs
        }
        remaining_mass = 1 - sum(probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        divergence = sum(probs[t] * math.log(probs[t] / parent_probs[t]) for t in probs)
        divergence += remaining_mass * math.log(backoff)
        encoding_cost = math.log(self.frequent_by_length[len(context)] + 1)
        if (
            divergence >= 0.01
            and context_count * divergence
            > encoding_cost + len(probs) * math.log(context_count + 1) / 2
        ):
            return probs, backoff
        return {}, 1

    def probability(self, context, token):
        if not context:
            return (self.following[()][token] + 0.5) / self.total
        probs, backoff = self.state(context)
        return probs.get(token) or backoff * self.probability(context[1:], token)

    def figures(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.following[()] for _, token in steps),
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
        )


def generate_markov_rows(count, seed):
    """Generate documents of random letters in which ``a b`` is always followed by ``c``."""
    rng, rows = Random(seed), []
    for doc_id in range(count):
        tokens = []
        for _ in range(rng.randrange(80)):
            tokens.append("c" if tokens[-2:] == ["a", "b"] else rng.choice("abcdef"))
        rows.append((doc_id, " ".join(tokens), "a"))
    return rows


def assert_scores_match_reference(spark, train_rows, eval_rows):
    reference = ReferenceTreeModel([text for _, text, _ in train_rows])
    actual = (
        LanguageModel.fit(make_documents_df(spark, train_rows))
        .score(make_documents_df(spark, eval_rows))
        .collect()
    )
    expected = sorted(
        (str(doc_id), *reference.figures(text)) for doc_id, text, _ in eval_rows
    )
    assert sorted((str(row[0]), *row[1:]) for row in actual) == list(
        map(pytest.approx, expected)
    )
    return reference


def test_scores_match_reference_model(spark, rows):
    assert_scores_match_reference(spark, rows[::2] + rows[5:8], rows)


def test_long_contexts_are_used_and_probabilities_sum_to_one(spark):
    reference = assert_scores_match_reference(
        spark, generate_markov_rows(300, 1), generate_markov_rows(40, 2)
    )
    assert reference.probability(("e", "a", "b"), "c") > 0.85
    for context in list(reference.following):
        tokens = [*reference.following[()], "unknown"]
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_low_divergence_contexts_are_pruned(spark):
    tree = LanguageModel.fit(
        make_documents_df(spark, generate_markov_rows(600, 3))
    ).tree
    states = [row.sequence.split(" ") for row in tree.where("is_state").collect()]
    bigram_states = {"".join(state) for state in states if len(state) == 2}
    assert "ab" in bigram_states and all(state.endswith("b") for state in bigram_states)
    assert not any(len(state) == 3 for state in states)


def test_learns_rare_phrase_in_large_corpus(spark):
    filler_df = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    phrase_df = make_documents_df(spark, [(0, "one two three four", "a")] * 5).select(
        "doc_id", "text"
    )
    result = LanguageModel.fit(filler_df.union(phrase_df)).score(phrase_df).first()
    # Each word after the first follows its context 5 out of 5 times, smoothed by 20 pseudo-counts.
    assert result.score > math.log10(5 / 6_100_000 * (5 / 25) ** 4) > result.base_score


def test_shuffle_join_with_saturated_prefilter_matches_reference(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(sequences, "_MOST_SIEVE_CELLS", 1)
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BUCKET", 1000)
    input_rows = generate_markov_rows(200, 5) + make_edge_case_rows()
    docs = make_documents_df(spark, input_rows)
    reference = ReferenceTreeModel([text for _, text, _ in input_rows])
    model = LanguageModel.fit(docs)
    expected = sorted(
        (str(doc_id), *reference.figures(text)) for doc_id, text, _ in input_rows
    )
    for broadcast_rows in (0, 20):
        actual = [
            (str(row[0]), *row[1:])
            for row in model.score(docs, broadcast_rows).collect()
        ]
        assert sorted(actual) == list(map(pytest.approx, expected))


def test_join_does_not_shuffle_each_ngram_occurrence(spark, like_a_cluster):
    docs = make_documents_df(spark, [(n, "a b c d " * 10_000, "a") for n in range(5)])
    model = LanguageModel.fit(docs, max_context=1)
    assert (
        measure_shuffle_bytes(
            spark, lambda: model.score(docs, broadcast_rows=0).collect()
        )
        < 50_000
    )


def test_splitting_buckets_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(sequence_sums, "_OCCURRENCES_PER_GROUP", 100)
    docs = make_documents_df(spark, generate_markov_rows(100, 6)).repartition(3)
    model = LanguageModel.fit(docs, max_context=1)
    assert_rows_equal(model.score(docs, broadcast_rows=0), model.score(docs))


def test_ngram_lookup_rejects_fingerprint_collisions():
    lookup = language_model._FrequentNgramLookup(pa.table({"sequence": ["a b"]}))
    fingerprints = sequences.compute_fingerprints(pa.array(["a b", "a b", "c"]))
    assert lookup.places(pa.array(["a b", "b a", "c"]), fingerprints).tolist() == [
        0,
        -1,
        -1,
    ]


def test_model_trained_on_empty_corpus_scores_zero(spark):
    assert_scores_match_reference(spark, [], make_edge_case_rows())


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = make_documents_df(
        spark, generate_markov_rows(200, 4) + [(0, "\xe9t\xe9\xa0a \x00", "a")] * 5
    )
    model = LanguageModel.fit(docs, max_context=2)
    model.save(str(tmp_path))
    assert_rows_equal(
        LanguageModel.load(spark, str(tmp_path)).score(docs), model.score(docs)
    )


def test_held_out_texts_are_excluded_from_training_and_beat_unigram_baseline(
    spark, medium_data
):
    result = queries.language_model_scores(spark, medium_data).toPandas()
    train_rows = [
        row
        for row in read_rows(medium_data, "documents")
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 != 1
    ]
    assert set(result.doc_id[~result.held_out]) == {row["doc_id"] for row in train_rows}
    assert set(result.train_tokens) == {
        sum(len(extract_lowercase_words(row["text"])) + 1 for row in train_rows)
    }
    held_out = result[result.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()
