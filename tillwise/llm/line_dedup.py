"""Deduplicate passages by hashing lines.

Each line is normalized and hashed. Digests are grouped across the corpus, the first occurrence by
rank is kept, and all others are removed from their texts.

Three refinements reduce false positives and false negatives. A short line is hashed together with
the following lines, and again with the preceding ones, so headings and boilerplate are removed
only as part of a duplicate passage that they start or end. Sentences are hashed in the same way,
which detects passages pasted into the middle of a line. Where sentence boundaries are too sparse,
as in transcripts and keyword lists, content-defined chunking adds synthetic lines that start at
the same words in every copy.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.columns import document_key, sanitize_text
from tillwise.llm.runtime import map_column, store
from tillwise.operators.joins import lookup_join
from tillwise.sources.folders import release

_WORD_AND_SPACE_PATTERN = re.compile(r"\S+\s*")
_LINE_END_PATTERN = re.compile(r"\n\s*")
# ASCII punctuation ends a sentence only before whitespace, allowing for closing quotes or brackets.
_LINE_OR_SENTENCE_END_PATTERN = re.compile(
    r"[\n.!?。！？](?:(?<![.!?])|[^\w\s]{0,3}(?=\s))\s*"
)
_UNITS_TYPE = "array<struct<digest: long, check: long, start: int, stop: int>>"
_SPAN_FIELDS = ("start", "stop", "kept_doc_id", "kept_start")
_DEDUP_RESULT_TYPE = f"struct<text: string, removed: array<struct<{': long, '.join(_SPAN_FIELDS)}: long>>>"
_DEDUP_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


class _TokenizedText:
    """A text's normalized ``words``, with line and sentence boundaries as word indices."""

    def __init__(self, text: str, separator: re.Pattern):
        matches = list(separator.finditer(text))
        self._text = text
        self._offsets = [0, *(match.end() for match in matches), len(text)]
        segments = [
            _normalize_and_split(text[start:stop])
            for start, stop in zip(self._offsets, self._offsets[1:])
        ]
        self.words = list(chain.from_iterable(segments))
        self.cuts = [0, *accumulate(map(len, segments))]
        delimiters = [
            (boundary, match[0]) for boundary, match in zip(self.cuts[1:], matches)
        ]
        self.lines = [
            0,
            *(boundary for boundary, delimiter in delimiters if "\n" in delimiter),
            len(self.words),
        ]
        self.sentences = [
            0,
            *(boundary for boundary, delimiter in delimiters if delimiter[0] != "\n"),
            len(self.words),
        ]
        self._offset_of = dict(zip(self.cuts, self._offsets))

    def offset(self, word_index: int) -> int:
        """Return the character offset at which the given word starts in the original text."""
        if word_index not in self._offset_of:
            segment_index = bisect_right(self.cuts, word_index) - 1
            word_start, word_stop = self.cuts[segment_index : segment_index + 2]
            char_start, char_stop = self._offsets[segment_index : segment_index + 2]
            raw_words = _WORD_AND_SPACE_PATTERN.findall(
                self._text, char_start, char_stop
            )
            starts = list(
                accumulate(
                    map(len, raw_words), initial=char_stop - sum(map(len, raw_words))
                )
            )
            # Unicode normalization can split one word into several.
            if len(raw_words) != word_stop - word_start:
                starts = [
                    start
                    for start, raw_word in zip(starts, raw_words)
                    for _ in _normalize_and_split(raw_word)
                ]
            self._offset_of.update(zip(range(word_start + 1, word_stop), starts[1:]))
        return self._offset_of[word_index]


@dataclass(frozen=True)
class LineDedupConfig:
    """Defines dedup units: spans of whole lines, or ``sentences``, with at least ``min_words``.

    With ``sentences`` enabled, all copies of a passage of at least ``passage_words`` words share a
    unit, regardless of punctuation or wrapping. ``LineDedupConfig(min_words=1, sentences=False)``
    compares each line individually. Case, whitespace and Unicode compatibility forms are ignored.
    """

    min_words: int = 20
    sentences: bool = True
    passage_words: int = 50

    def of(self, text: str) -> tuple[list[bytes], list[int]]:
        """Return each unit's 128-bit digest and a flat list of their start and stop offsets."""
        tokenized = _TokenizedText(
            text, _LINE_OR_SENTENCE_END_PATTERN if self.sentences else _LINE_END_PATTERN
        )
        words = tokenized.words
        spans = {*self._runs(tokenized.lines), *self._closing_runs(tokenized.lines)}
        if self.sentences:
            # First ignore line breaks to match rewrapped copies, then split on them for headings.
            sentence_spans = self._runs(tokenized.sentences)
            spans.update(sentence_spans, self._added_lines(words, sentence_spans))
            spans.update(self._closing_runs(tokenized.sentences))
            if len(tokenized.sentences) < len(tokenized.cuts):
                spans.update(
                    self._runs(tokenized.cuts), self._closing_runs(tokenized.cuts)
                )
        digests = [
            xxhash.xxh3_128_digest(" ".join(words[start:stop]).encode())
            for start, stop in spans
        ]
        return digests, list(map(tokenized.offset, chain.from_iterable(spans)))

    def _runs(self, boundaries: Sequence[int]) -> list[tuple[int, int]]:
        """Return the shortest span of at least ``min_words`` starting at each boundary, if any."""
        starts = boundaries[: bisect_right(boundaries, boundaries[-1] - self.min_words)]
        return [
            (start, boundaries[bisect_left(boundaries, start + self.min_words)])
            for start in starts
        ]

    def _closing_runs(self, boundaries: Sequence[int]) -> list[tuple[int, int]]:
        """Return the shortest span of at least ``min_words`` ending at each boundary, if any."""
        stops = boundaries[bisect_left(boundaries, self.min_words) :]
        return [
            (boundaries[bisect_right(boundaries, stop - self.min_words) - 1], stop)
            for stop in stops
        ]

    def _added_lines(
        self, words: list[str], spans: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Yield synthetic lines for passages that strictly contain none of the sorted ``spans``.

        Each line is half a passage long, so the lines of a longer duplicate leave no gaps.
        """
        passage_length = max(self.passage_words, self.min_words)
        line_length = max(passage_length // 2 + 1, self.min_words)
        window_size = passage_length - line_length + 1
        region_start = 0
        for start, stop in [*spans, (len(words), len(words))]:
            if stop - region_start >= passage_length:
                region_words = words[
                    region_start : min(start - 1 + passage_length, stop)
                ]
                for offset in _select_line_starts(
                    region_words, line_length, window_size
                ):
                    yield region_start + offset, region_start + offset + line_length
            region_start = start


def deduplicate_spans(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``removed`` spans.

    The occurrence with the lowest ``rank``, then ID, then offset is kept; null ranks and IDs sort
    last. Duplicates within a document are also removed. Each span has ``start`` and ``stop``
    character offsets into the original text, plus the ``kept_doc_id`` and ``kept_start`` of the
    earliest occurrence of its first unit. Null text stays null. Rows with the same rank, ID and
    text are treated as one document and get the same result.
    """
    rank_columns = (
        [] if rank is None else [F.isnull(rank).alias("unranked"), rank.alias("rank")]
    )
    keyed_docs = docs.select(
        F.struct(*rank_columns, document_key().alias("document")).alias("key"), "text"
    )
    spans = _find_duplicate_spans(keyed_docs, config)
    # Only send texts with duplicate spans to Python.
    udf_input = F.struct(
        F.when(F.col("spans").isNotNull(), sanitize_text()).alias("text"), "spans"
    )
    return (
        lookup_join(keyed_docs, spans, ["key"])
        .withColumn(
            "cut", map_column(udf_input, _remove_spans_batch, _DEDUP_RESULT_TYPE)
        )
        .select(
            "key.document.doc_id",
            F.coalesce("cut.text", "text").alias("text"),
            "cut.removed",
        )
    )


def _find_duplicate_spans(keyed_docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the sorted ``spans`` of previously seen units for each ``key`` that has any."""
    hashed_units = map_column(
        sanitize_text(), lambda texts: _digest_texts(texts, config), _UNITS_TYPE
    )
    doc_units = store(keyed_docs.select("key", hashed_units.alias("units")))
    occurrences = doc_units.select("key", F.inline("units"))
    # Most units are unique, and 64 bits of the digest are enough to filter them out.
    duplicate_digests = store(
        occurrences.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = store(
        lookup_join(occurrences, duplicate_digests, ["digest"], "left_semi")
    )
    release(doc_units, duplicate_digests)
    occurrence_key = F.struct("key", "start")
    first_occurrences = candidates.groupBy("digest", "check").agg(
        F.min(occurrence_key).alias("kept")
    )
    fields = "start", "stop", "kept.key.document.doc_id", "kept.start"
    span = F.struct(
        *(F.col(field).alias(name) for field, name in zip(fields, _SPAN_FIELDS))
    )
    spans = store(
        lookup_join(candidates, first_occurrences, ["digest", "check"], "inner")
        .filter(occurrence_key != F.col("kept"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    release(candidates)
    return spans


def _normalize_and_split(text: str) -> list[str]:
    return unicodedata.normalize("NFKC", text).casefold().split()


def _select_line_starts(
    words: list[str], line_length: int, window_size: int
) -> list[int]:
    """Select line starts by winnowing: take the lowest word hash in each window of valid starts.

    A line is dropped if identical lines at most ``window_size`` apart surround it, as when a single
    word repeats.
    """
    hashes = list(
        map(
            xxhash.xxh3_64_intdigest,
            map(str.encode, words[: len(words) - line_length + 1]),
        )
    )
    starts: list[int] = []
    for start in _sliding_window_argmin(hashes, window_size):
        if len(starts) > 1 and start - starts[-2] <= window_size:
            line = words[start : start + line_length]
            if all(
                words[prev_start : prev_start + line_length] == line
                for prev_start in starts[-2:]
            ):
                starts.pop()
        starts.append(start)
    return starts


def _sliding_window_argmin(values: list[int], window_size: int) -> Iterator[int]:
    """Yield the index of the leftmost minimum in each sliding window, without duplicates."""
    min_index = -1
    for left, right in enumerate(range(window_size - 1, len(values))):
        if min_index < left or values[right] < values[min_index]:
            min_index = values.index(min(values[left : right + 1]), left)
            yield min_index


def _digest_texts(texts: pa.StringArray, config: LineDedupConfig) -> pa.ListArray:
    digests, offsets = [], [np.zeros(0, np.int32)]
    for text in texts:
        doc_digests, doc_offsets = config.of(text.as_py())
        digests.append(b"".join(doc_digests))
        offsets.append(np.array(doc_offsets, np.int32))
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    bounds = np.concatenate(offsets)
    fields = [
        pa.array(pairs[i::2]) for pairs in (digest_halves, bounds) for i in (0, 1)
    ]
    flat_units = pa.StructArray.from_arrays(
        fields, ["digest", "check", "start", "stop"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(packed) // 16 for packed in digests]), flat_units
    )


def _remove_spans_batch(jobs: pa.StructArray) -> pa.StructArray:
    results = (
        _remove_spans(text.as_py(), spans.as_py()) if spans.is_valid else (None, [])
        for text, spans in zip(*jobs.flatten())
    )
    return pa.array(results, _DEDUP_RESULT_ARROW_TYPE, size=len(jobs))


def _remove_spans(text: str, spans: list[dict]) -> tuple[str, list[dict]]:
    """Merge overlapping or adjacent spans; return the text without them and the merged spans."""
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    output_parts, position = [], 0
    for span in merged:
        prefix = text[position : span["start"]]
        removed = text[span["start"] : span["stop"]]
        line_break = removed.find("\n", len(removed.rstrip()))
        # Preserve the trailing newline when the start of the line is kept.
        if line_break >= 0 and prefix.rpartition("\n")[2].strip():
            span["stop"] = span["start"] + line_break
        output_parts.append(prefix)
        position = span["stop"]
    return "".join([*output_parts, text[position:]]), merged
