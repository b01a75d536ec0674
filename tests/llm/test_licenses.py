"""Tests for the license scanner against a brute-force comparison of blocks and templates."""

import re
from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    extract_lowercase_words,
    generate_text,
    words,
)
from tillwise.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from tillwise.llm.licenses import WORD_PATTERN, LicenseScanner


def find_block_matches(text, templates, threshold):
    tokens = extract_lowercase_words(text, WORD_PATTERN)
    tokenized_templates = [
        (extract_lowercase_words(template, WORD_PATTERN), label)
        for template, label in templates.items()
    ]
    stride = max(len(template) for template, _ in tokenized_templates)
    for start in range(0, len(tokens), stride):
        for template, label in tokenized_templates:
            containment = len(
                set(template) & set(tokens[start : start + 2 * stride])
            ) / len(set(template))
            if containment >= threshold:
                yield start, label, containment


def report(doc_id, text):
    tokens = extract_lowercase_words(text, WORD_PATTERN)
    phrase_matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    block_matches = list(find_block_matches(text, LICENSE_TEMPLATES, 0.85))
    starts = [start for start, _ in phrase_matches]
    labels = {label for _, label in phrase_matches}
    return (
        doc_id,
        len(tokens),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(labels)),
        ",".join(sorted(labels | {label for _, label, _ in block_matches})),
        (
            1.0
            if phrase_matches
            else max((containment for _, _, containment in block_matches), default=0.0)
        ),
    )


def test_report_matches_brute_force_search(spark, rows):
    assert_rows_equal(
        LicenseScanner(make_documents_df(spark, rows)).report(),
        [report(*row[:2]) for row in rows],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = Random(5)
    templates = {" ".join(words(rng.randint(1, 14), n, 25)): f"t{n}" for n in range(12)}
    rows = [(n, " ".join(words(rng.randrange(90), -n, 30)), "a") for n in range(60)]
    scanner = LicenseScanner(
        make_documents_df(spark, rows), templates=templates, containment=threshold
    )
    expected = [
        (n, *match)
        for n, text, _ in rows
        for match in find_block_matches(text, templates, threshold)
    ]
    assert expected
    assert_rows_equal(scanner.matching_blocks(), expected)


def test_phrases_match_exactly_and_notices_match_approximately(spark):
    reworded_notice = (
        "Redistribution and use\n * in source or binary form, with or without\n * modification,"
        " are permitted provided that the following conditions are met"
    )
    rows = [
        (0, "CC-BY, cc_by and the MIT\nlicense", "a"),
        (1, "mit licensed cc\xa0by", "a"),
        (2, f"{generate_text(47, 1)} {reworded_notice}", "a"),
    ]
    result = LicenseScanner(make_documents_df(spark, rows)).report()
    assert_rows_equal(
        result.drop("n_words"),
        [
            (0, 3, 0, 6, "cc-by,mit", "cc-by,mit", 1.0),
            (1, 0, None, None, "", "", 0.0),
            (2, 0, None, None, "", "bsd", 18 / 19),
        ],
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
