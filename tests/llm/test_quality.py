"""Tests for the quality classifier on held-out labels and edge-case input."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tillwise.llm import queries
from tillwise.llm.additive_model import AdditiveModel
from tillwise.llm.columns import held_out
from tillwise.llm.quality import QualityClassifier
from tillwise.llm.quality_features import FEATURE_NAMES, extract_text_features
from tillwise.sources.tables import read_table, write_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = read_table(spark, medium_data, "labels")
    scores = queries.quality_scores(spark, medium_data)
    holdout = scores.where("held_out").join(labels, "doc_id").toPandas()
    accuracy_by_label = (
        (holdout.predicted == holdout.quality).groupby(holdout.quality).mean()
    )
    assert accuracy_by_label[1] >= 0.97 and accuracy_by_label[0] >= 0.8

    flipped_label = F.when(held_out(3), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs = (
        read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    write_table(labels.withColumn("quality", flipped_label), str(tmp_path), "labels")
    write_table(docs, str(tmp_path), "documents")
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scores)


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).random((4000, 5))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    train_data = features[:3000], labels[:3000].astype(float)
    pairwise_model = AdditiveModel.fit(*train_data, pairs=1)
    assert (1, 3) in pairwise_model.tables
    assert (
        compute_accuracy(pairwise_model) > 0.95
        and compute_accuracy(AdditiveModel.fit(*train_data, pairs=0)) < 0.6
    )


def test_features_are_computed_independently_per_text():
    texts = [
        "Go go 1234.\n\nGo go 1234.\n|",
        *(text or "" for _, text, _ in make_edge_case_rows()),
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )
    expected = {
        "digit_share": 8 / 26,
        "words": 7,
        "distinct_word_share": 3 / 7,
        "top_word_share": 4 / 7,
        "stutter_share": 2 / 7,
        "repeated_trigram_share": 1 / 7,
        "unlettered_word_share": 3 / 7,
        "repeated_line_share": 1 / 3,
        "sentence_line_share": 2 / 3,
    }
    assert {
        name: batch_features[0, FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not batch_features[1].any()


def test_ignores_invalid_labels_and_drops_low_quality_documents(spark):
    good_rows = [(100 + n, generate_text(30 + n, n), "a") for n in range(40)]
    spam_rows = [(200 + n, "$$$ BUY!! " * (15 + n), "a") for n in range(40)]
    labels = [
        (row[0], int(row in good_rows)) for row in good_rows[::2] + spam_rows[::2]
    ] * 2
    labels += [(None, 0), (101, None), (103, 7), (999, 0), (7, 1), (7, 0)]
    docs = make_documents_df(spark, good_rows + spam_rows + make_edge_case_rows())
    classifier = QualityClassifier.fit(
        docs, make_df(spark, labels, LABELS_SCHEMA), max_examples=30
    )
    assert_rows_equal(
        classifier.keep_good(make_documents_df(spark, good_rows + spam_rows)),
        make_documents_df(spark, good_rows),
    )
    scores = dict(docs.select("doc_id", classifier.score()).collect())
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    assert ("symbol_share",) in classifier.tables()


def test_scores_default_to_one_half_without_labels(spark, rows):
    docs = make_documents_df(spark, rows)
    classifier = QualityClassifier.fit(docs, make_df(spark, [], LABELS_SCHEMA))
    assert_rows_equal(docs.select(classifier.score()), [(0.5,)] * len(rows))


def test_save_and_load_preserves_scores(spark, tmp_path):
    features = np.random.default_rng(1).random((300, len(FEATURE_NAMES)))
    features[:, 0] = 0
    model = AdditiveModel.fit(
        features, (features[:, 2] > features[:, 5]).astype(float), cycles=4
    )
    QualityClassifier(model).save(spark, str(tmp_path / "model"))
    loaded_model = QualityClassifier.load(spark, str(tmp_path / "model")).model
    assert np.array_equal(
        loaded_model.probabilities(features), model.probabilities(features)
    )
