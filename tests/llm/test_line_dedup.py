"""Tests for line and passage deduplication, checked against a sequential reference."""

import unicodedata
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tillwise.llm.line_dedup import LineDedupConfig, deduplicate_spans


def tokenize_lines(text):
    lines = unicodedata.normalize("NFKC", text or "").casefold().split("\n")
    return [tuple(line.split()) for line in lines if line.split()]


def without(text, spans):
    for span in reversed(spans):
        text = text[: span.start] + text[span.stop :]
    return text


def test_keeps_only_first_occurrence_of_each_line(spark, rows):
    seen, expected_lines = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        new_lines = [
            line for line in dict.fromkeys(tokenize_lines(text)) if line not in seen
        ]
        seen.update(new_lines)
        expected_lines[doc_id, text] = new_lines
    result = deduplicate_spans(
        make_documents_df(spark, rows), LineDedupConfig(min_words=1, sentences=False)
    ).collect()
    actual = sorted((str(row.doc_id), tokenize_lines(row.text)) for row in result)
    assert actual == sorted((str(row[0]), expected_lines[row[:2]]) for row in rows)


def test_removes_duplicate_passages_at_any_offset_and_keeps_short_duplicates(spark):
    passage = generate_text(56, "passage")
    heading = "Chapter one\n"
    prefix = "\N{GRINNING FACE} (Its own start.)"
    suffix = "Its own end."
    wrapped = passage.upper().replace(" ", "\r\n", 30)
    texts = [
        f"{heading}{generate_text(14, 0)} {passage} {generate_text(14, 1)}",
        f"{heading}{prefix} {passage} {suffix}",
        f"Before it. {passage}\nAfter it",
        f"{wrapped}\n{heading}",
        f"{generate_text(21, 4)}\n{generate_text(21, 4)}",
        f"{heading}{generate_text(90, 5)}",
    ]
    docs = make_documents_df(spark, [(n, text, "a") for n, text in enumerate(texts)])
    result = sorted(deduplicate_spans(docs).collect())
    assert [row.text for row in result] == [
        texts[0],
        f"{heading}{prefix} {suffix}",
        "Before it. \nAfter it",
        heading,
        f"{generate_text(21, 4)}\n",
        texts[5],
    ]
    assert [without(texts[row.doc_id], row.removed) for row in result] == [
        r.text for r in result
    ]
    offset = texts[1].index(passage)
    assert result[1].removed == [
        (offset, offset + len(passage) + 1, 0, texts[0].index(passage))
    ]


@pytest.mark.parametrize("gap", ["\n", " "])
def test_removes_short_trailing_line_or_sentence_of_duplicate_passage(spark, gap):
    sentences = [" ".join(words(count, count)) + "." for count in (25, 30, 4)]
    passage = gap.join(sentences)
    texts = [passage, passage, f"Its own start. {passage} Its own end.", sentences[-1]]
    docs = make_documents_df(spark, [(n, text, "a") for n, text in enumerate(texts)])
    result = sorted(deduplicate_spans(docs).collect())
    assert [row.text for row in result] == [
        passage,
        "",
        "Its own start. Its own end.",
        texts[3],
    ]
    assert result[1].removed == [(0, len(passage), 0, 0)]


@pytest.mark.parametrize("vocabulary", [1, 3, 5000])
@pytest.mark.parametrize("share_of_stops", [0, 0.02, 0.06, 0.3])
def test_copies_of_long_passage_share_a_span_digest(vocabulary, share_of_stops):
    rng = Random(vocabulary)

    def sample_words(count):
        weights = [1 - share_of_stops, *[share_of_stops / 4] * 4]
        suffixes = rng.choices(
            ["", ".", '?"', "\N{DIAERESIS}!", "。x"], weights, k=count
        )
        base_words = words(count, rng.random(), vocabulary)
        return [word + suffix for word, suffix in zip(base_words, suffixes)]

    def wrap_randomly(tokens):
        return "".join(
            word + rng.choice([" "] * 9 + ["\n", " \r\n "]) for word in tokens
        )

    def get_passage_digests(passage):
        prefix = wrap_randomly(sample_words(rng.choice([0, 1, 70])))
        copy = wrap_randomly(passage)
        digests, offsets = LineDedupConfig().of(
            prefix + copy + wrap_randomly(sample_words(rng.choice([0, 1, 70])))
        )
        spans = zip(digests, offsets[::2], offsets[1::2])
        return {
            digest
            for digest, start, stop in spans
            if len(prefix) <= start < stop <= len(prefix + copy)
        }

    for _ in range(200):
        passage = sample_words(LineDedupConfig().passage_words)
        assert get_passage_digests(passage) & get_passage_digests(
            [word.upper() for word in passage]
        )


def test_removes_one_contiguous_span_from_unpunctuated_passage(spark):
    passage = " ".join(words(300, "transcript"))
    texts = [" ".join([*words(40, n), passage, *words(40, -n - 1)]) for n in range(2)]
    docs = make_documents_df(spark, [(n, text, "a") for n, text in enumerate(texts)])
    first, second = sorted(deduplicate_spans(docs).collect())
    (span,) = second.removed
    removed = texts[1][span.start : span.stop]
    assert (first.text, second.text) == (texts[0], without(texts[1], [span]))
    assert removed.strip() in passage and len(removed.split()) >= 250
    assert texts[0].startswith(removed, span.kept_start)


def test_rank_takes_precedence_over_doc_id(spark):
    text = generate_text(30, 1)
    rows = [
        (n, text, source) for n, source in enumerate([None, "web", "book", "book"], 1)
    ]
    result = deduplicate_spans(make_documents_df(spark, rows), rank=F.col("source"))
    assert_rows_equal(
        result.select("doc_id", "text"), [(1, ""), (2, ""), (3, text), (4, "")]
    )


def test_edge_case_rows_are_unchanged_unless_duplicated_in_another_document(spark):
    duplicate_text = generate_text(50, "repeated")
    expected = [
        (n, "" if (n, text) == (None, duplicate_text) else text)
        for n, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal(
        deduplicate_spans(make_documents_df(spark, make_edge_case_rows())).drop(
            "removed"
        ),
        expected,
    )
