"""Document-level text quality features for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    get_utf8_bytes,
    flatten_non_empty,
    get_offsets,
    offsets_to_segment_ids,
    iter_slices,
    split_on_whitespace,
)

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:?'\"()-",
    "exclamation_share": b"!",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "unlettered_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "mean_line_bytes",
    "repeated_line_share",
    "sentence_line_share",
)

_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in class_bytes
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_SHORT_WORD_BYTES = 3
_SLICE_BYTES = 1 << 20


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return a matrix with one row of ``FEATURE_NAMES`` per text. Empty texts get all zeros."""
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    for row_slice in iter_slices(texts, _SLICE_BYTES):
        chunk = texts[row_slice]
        chunk_features = (
            _extract_byte_features(chunk)
            | _extract_word_features(chunk)
            | _extract_line_features(chunk)
        )
        features[row_slice] = np.column_stack(
            [chunk_features[name] for name in FEATURE_NAMES]
        )
    return features


class _SegmentIndex:
    """Maps each unit (byte, word or line) to its text for per-text aggregation."""

    def __init__(self, offsets: np.ndarray):
        self.text = offsets_to_segment_ids(offsets)
        self.counts = np.diff(offsets)

    def per_unit(self, totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(self.counts, 1)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-unit values within each text. Missing trailing values count as zero."""
        return self.per_unit(
            np.bincount(self.text[: len(values)], values, len(self.counts))
        )

    def repeats(
        self, codes: np.ndarray, unit_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return per-text fractions of duplicate units and of the most common 40-bit code."""
        keys, counts = np.unique(
            self.text[unit_indices] << 40 | codes, return_counts=True
        )
        max_counts = np.zeros_like(self.counts)
        np.maximum.at(max_counts, keys >> 40, counts)
        duplicate_counts = np.bincount(keys >> 40, counts - 1, len(self.counts))
        return self.per_unit(np.array([duplicate_counts, max_counts]))


def _extract_byte_features(texts: pa.StringArray) -> dict[str, np.ndarray]:
    segments = _SegmentIndex(get_offsets(texts))
    num_classes = len(_BYTE_CLASSES) + 1
    bins = segments.text * num_classes + _BYTE_TO_CLASS.take(get_utf8_bytes(texts))
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return dict(zip(_BYTE_CLASSES, segments.per_unit(counts.T[1:])))


def _extract_word_features(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    segments = _SegmentIndex(offsets)
    byte_offsets = get_offsets(words)
    codes = _dictionary_encode(words)
    duplicate_share, top_word_share = segments.repeats(codes)
    trigram_starts = np.flatnonzero(segments.text[:-2] == segments.text[2:])
    trigram_hashes = (
        codes[trigram_starts] * 1_000_003 + codes[trigram_starts + 1]
    ) * 999_983 + codes[trigram_starts + 2]
    return {
        "words": segments.counts,
        "mean_word_bytes": segments.mean(np.diff(byte_offsets)),
        "short_word_share": segments.mean(np.diff(byte_offsets) <= _SHORT_WORD_BYTES),
        "unlettered_word_share": segments.mean(
            ~_IS_LETTER[get_utf8_bytes(words)[byte_offsets[:-1]]]
        ),
        "distinct_word_share": (segments.counts > 0) - duplicate_share,
        "top_word_share": top_word_share,
        "stutter_share": segments.mean(
            (np.diff(codes) == 0) & (np.diff(segments.text) == 0)
        ),
        "repeated_trigram_share": segments.repeats(
            trigram_hashes & (2**40 - 1), trigram_starts
        )[0],
    }


def _extract_line_features(texts: pa.StringArray) -> dict[str, np.ndarray]:
    lines, offsets = flatten_non_empty(pc.split_pattern_regex(texts, r"[\r\n]"))
    segments = _SegmentIndex(offsets)
    byte_offsets = get_offsets(lines)
    return {
        "mean_line_bytes": segments.mean(np.diff(byte_offsets)),
        "repeated_line_share": segments.repeats(_dictionary_encode(lines))[0],
        "sentence_line_share": segments.mean(
            np.isin(get_utf8_bytes(lines)[byte_offsets[1:] - 1], list(b'.?!"'))
        ),
    }


def _dictionary_encode(strings: pa.StringArray) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)
