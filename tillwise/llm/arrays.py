"""Vectorized helpers for strings and lists stored as flat arrays with offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_LENGTH = 2 << 20


def get_offsets(values: pa.StringArray | pa.ListArray) -> np.ndarray:
    """Return each row's byte or element offset, rebased to zero, followed by the end offset."""
    offsets = _get_raw_offsets(values).astype(np.int64)
    return offsets - offsets[0]


def get_utf8_bytes(texts: pa.StringArray) -> np.ndarray:
    """Return the concatenated UTF-8 bytes of all texts."""
    offsets = _get_raw_offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def iter_slices(
    values: pa.StringArray | pa.ListArray, max_length: int = SLICE_LENGTH
) -> Iterator[slice]:
    """Yield row slices of at most ``max_length`` bytes or elements.

    A row that exceeds the limit gets its own slice.
    """
    offsets = get_offsets(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_on_whitespace(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.StringArray, np.ndarray]:
    """Flatten the lists and return the non-empty strings with per-list offsets."""
    strings = lists.flatten()
    non_empty_mask = np.diff(get_offsets(strings)) > 0
    return (
        strings.filter(non_empty_mask),
        lengths_to_offsets(non_empty_mask)[get_offsets(lists)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return each value's index in the distinct ``value_set``, or -1 if not found."""
    value_set = value_set if isinstance(value_set, pa.Array) else pa.array(value_set)
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _get_raw_offsets(values: pa.StringArray | pa.ListArray) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    dtype = np.int64 if pa.types.is_large_string(values.type) else np.int32
    count = values.offset + len(values) + 1
    return np.frombuffer(values.buffers()[1], dtype, count)[values.offset :]
