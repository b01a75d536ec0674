"""Tests that data mixes meet their targets using exponentially tilted sampling rates."""

from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, extract_lowercase_words
from tillwise.llm.entropy_balancing import TILT_PENALTY
from tillwise.llm.mixing import Mix, compute_capped_targets, log_size
from tillwise.llm.queries import cycled_weights


def make_skewed_rows():
    """Build rows for one dominant source with short texts and two smaller ones with longer texts."""
    rng = Random(9)
    max_words = {"hot": 30, "middle": 80, "small": 200}
    sources = rng.choices(list(max_words), [12, 4, 1], k=2500)
    return [
        (n, "w " * rng.randint(1, max_words[name]), name)
        for n, name in enumerate(sources)
    ]


def test_redistributes_excess_from_capped_sources():
    targets = compute_capped_targets(
        np.array([10, 100, 890, 0]), np.array([5.0, 2, 1, 5]), 1000, 3
    )
    assert targets.tolist() == [30, 300, 670, 0]
    assert compute_capped_targets(
        np.array([1, 2]), np.array([1.0, 1]), 100, 3
    ).tolist() == [3, 6]


def test_each_source_is_within_half_a_document_of_target(spark, rows):
    docs = make_documents_df(spark, rows)
    mix = Mix.plan(docs, cycled_weights)
    report = mix.report(docs).collect()
    assert_rows_equal(
        mix.report(docs).select("doc_id", "size"),
        [(n, len(extract_lowercase_words(t))) for n, t, _ in rows],
    )
    source_names = sorted(
        {row[2] for row in rows}, key=lambda name: (name is None, name)
    )
    rows_by_source = [
        [row for row in report if row.source == name] for name in source_names
    ]
    sizes = np.array(
        [sum(row.size for row in source_rows) for source_rows in rows_by_source]
    )
    targets = compute_capped_targets(
        sizes, np.array([5.0, 2, 1] * 9)[: len(source_names)], sizes.sum(), 3
    )
    for source_rows, size, target in zip(rows_by_source, sizes, targets):
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
    assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in report)
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    expected_ids = [(row.doc_id,) for row in report for _ in range(row.copies)]
    assert_rows_equal(mixed_df.select("doc_id"), expected_ids)


@pytest.mark.parametrize("weight_of_small", [2, 5.9])
def test_rates_are_capped_exponential_tilts_that_meet_the_constraints(
    spark, weight_of_small
):
    docs = make_documents_df(spark, make_skewed_rows())
    weights = {"hot": 1, "middle": 1, "small": weight_of_small}

    def build_report(hold):
        report = Mix.plan(docs, weights, hold=hold).report(docs).toPandas()
        return report.assign(
            words=report["size"] * report.rate, feature=np.log1p(report["size"])
        )

    def compute_drift(report):
        mixed_mean, input_mean = (
            np.average(report.feature, weights=report[col]) for col in ("words", "size")
        )
        return mixed_mean - input_mean

    tilted_report = build_report([log_size])
    slopes = []
    for _, group in tilted_report.groupby("source"):
        assert group.words.sum() == pytest.approx(group.target.iloc[0], rel=1e-5)
        if len(uncapped := group[group.rate < 3]):
            slopes.append(np.polyfit(uncapped.feature, np.log(uncapped.rate), 1)[0])
    assert (
        slopes == pytest.approx([slopes[0]] * len(slopes), rel=1e-3) and slopes[0] < 0
    )
    # With the targets met, this condition holds only at the minimum of the dual objective.
    assert compute_drift(tilted_report) == pytest.approx(
        -TILT_PENALTY * slopes[0], abs=1e-4
    )
    assert 0 < compute_drift(tilted_report) < compute_drift(build_report([]))


def test_mix_is_independent_of_partitioning(spark, like_a_cluster):
    docs = make_documents_df(spark, make_skewed_rows())
    coalesced_report, repartitioned_report = (
        Mix.plan(df, {"hot": 1, "middle": 1}).report(df)
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert_rows_equal(coalesced_report, repartitioned_report)
    assert coalesced_report.where("source = 'small' AND copies > 0").isEmpty()
