"""Detect benchmark contamination in documents using approximate matching.

Item-length windows slide over each document one word at a time. Windows are embedded with CGK
random walks and hashed by coordinate sampling, using enough walks to reach the target recall.
Hash collisions between a window and an item are verified by exact edit distance. A lossless
prefilter skips windows that share too few bigrams with the items to match.

The benchmark index is broadcast, so the corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    get_utf8_bytes,
    get_offsets,
    lookup_indices,
    concat_ranges,
    iter_slices,
    split_on_whitespace,
)
from tillwise.llm.cgk import PADDING, Walks, find_closest_substring
from tillwise.llm.columns import sanitize_text
from tillwise.llm.runtime import map_column, store
from tillwise.sources.folders import release

_MATCHES_TYPE = "array<struct<item_id: long, edits: int, end_word: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "end_word": pa.int64()})
)
_MAX_WINDOW_LENGTH = 64
_WINDOW_BATCH_SIZE = 512
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and index settings for contamination detection.

    Words are case-insensitive runs of letters and digits. A match substitutes, inserts or deletes
    at most ``max_edit_share`` of the item's words. Exact matches are always found; matches at the
    edit limit are found with a probability of roughly ``recall`` or higher. Items with fewer than
    ``min_item_words`` words, including null items, are too short to indicate contamination and
    never match. The benchmark is indexed in blocks of about ``block_bytes``, each requiring one
    pass over the documents.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_item_words: int = 5
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share <= 0.3
            and self.recall < 1
            and self.min_item_words > 1
        ):
            raise ValueError(
                "Need max_edit_share <= 0.3, recall < 1 and min_item_words > 1"
            )

    def edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for ``num_words`` words."""
        return math.floor(self.max_edit_share * num_words + 1e-9)


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` against a benchmark of ``item_id`` and ``text``.

    Each match holds the item ID, the edit distance of its closest occurrence (``edits``) and that
    occurrence's exclusive end position (``end_word``). Ties go to the first occurrence. Benchmark
    items are deduplicated, while duplicate documents each produce a row. ``matches`` is empty if
    the text is null or empty, or if the benchmark is empty.
    """
    matches_df = docs_df.select(
        "doc_id", "text", F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    for block_idx, matches in enumerate(_iter_block_matches(benchmark_df, config)):
        matches_df = _materialize_previous_pass(matches_df, block_idx).withColumn(
            "matches", F.concat("matches", matches)
        )
    return matches_df.select("doc_id", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, preserving all columns."""
    for block_idx, matches in enumerate(_iter_block_matches(benchmark_df, config)):
        docs_df = _materialize_previous_pass(docs_df, block_idx).filter(
            F.size(matches) == 0
        )
    return docs_df


@dataclass(frozen=True)
class _HashTable:
    """Sorted hashes of all chunks of one length, with each chunk's item index and word offset."""

    walks: Walks
    hashes: np.ndarray
    piece_of_hash: np.ndarray
    pieces: list[tuple[int, int]]


class BenchmarkIndex:
    """Index of benchmark items with one hash table per chunk length.

    Items exceeding the maximum window length are indexed in chunks and verified in full. By the
    pigeonhole principle, at least one chunk has no more than its proportional share of the edits.
    """

    def __init__(
        self,
        item_ids: list[list[int | None]],
        texts: pa.StringArray,
        config: MatchConfig,
    ):
        self._item_ids, self._matching = item_ids, config
        words, offsets = _tokenize_words(texts)
        self._vocabulary = words.unique()
        self._items = np.split(self._symbols(words), offsets[1:-1])
        self._tables: dict[int, _HashTable] = {}
        length_mask_by_bigram: dict[int, int] = defaultdict(int)
        for length, chunks in self._pieces_by_length().items():
            sequences = np.array(
                [
                    self._items[item_idx][start : start + length]
                    for item_idx, start in chunks
                ]
            )
            walks = Walks.for_recall(sequences, config.edits(length), config.recall)
            hashes = walks.hashes(sequences)
            order = hashes.argsort(axis=None)
            chunk_indices = (order // hashes.shape[1]).astype(np.int32)
            self._tables[length] = _HashTable(
                walks, hashes.take(order), chunk_indices, chunks
            )
            for bigram in np.unique(_pairs(sequences)).tolist():
                length_mask_by_bigram[bigram] |= 1 << (length - 1)
        self._pairs = np.array(list(length_mask_by_bigram), np.uint64)
        self._lengths_with_pair = np.array(
            list(length_mask_by_bigram.values()), np.uint64
        )

    def matches(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the verified matches for each text."""
        results = [
            matches
            for batch_slice in iter_slices(texts)
            for matches in self._matches(texts[batch_slice])
        ]
        return pa.array(results, _MATCHES_ARROW_TYPE)

    def _matches(self, texts: pa.StringArray) -> list[list[tuple]]:
        words, offsets = _tokenize_words(texts)
        symbols = self._symbols(words)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in self._candidates(symbols, offsets).items():
            if best_match := self._verify(
                item_idx, symbols[offsets[text_idx] : offsets[text_idx + 1]], starts
            ):
                results[text_idx] += [
                    (item_id, *best_match) for item_id in self._item_ids[item_idx]
                ]
        return results

    def _candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, set[int]]:
        """Map each colliding (text, item) pair to the item's approximate starts in the text."""
        bigram_indices = lookup_indices(_pairs(symbols), self._pairs)
        known_positions = np.flatnonzero(bigram_indices >= 0)
        length_masks = self._lengths_with_pair[bigram_indices[known_positions]]
        candidates = defaultdict(set)
        for length, table in self._tables.items():
            shared_positions = known_positions[length_masks & (1 << (length - 1)) != 0]
            # Each edit changes at most two of an item's bigrams.
            min_shared_bigrams = length - 1 - 2 * self._matching.edits(length)
            candidate_starts = _find_dense_windows(
                shared_positions, min_shared_bigrams, length - 1
            )
            for batch_start in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
                starts = candidate_starts[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE
                ]
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                positions = starts[:, None] + np.arange(length)
                in_bounds = positions < offsets[text_indices + 1, None]
                windows = np.where(
                    in_bounds, symbols.take(positions, mode="clip"), PADDING
                )
                window_locations = list(
                    zip(
                        text_indices.tolist(), (starts - offsets[text_indices]).tolist()
                    )
                )
                for window_idx, chunk_idx in _find_hash_collisions(table, windows):
                    (text_idx, start), (item_idx, chunk_offset) = (
                        window_locations[window_idx],
                        table.pieces[chunk_idx],
                    )
                    candidates[text_idx, item_idx].add(start - chunk_offset)
        return candidates

    def _verify(
        self, item_idx: int, text_symbols: np.ndarray, starts: set[int]
    ) -> tuple[int, int] | None:
        """Return (edit distance, end position) of the best match near ``starts``, or None."""
        item_symbols = self._items[item_idx]
        max_edits = self._matching.edits(len(item_symbols))
        margin = max_edits + _MAX_WINDOW_LENGTH
        sorted_starts = np.sort(list(starts))
        matches = []
        for run in np.split(
            sorted_starts, np.flatnonzero(np.diff(sorted_starts) > margin) + 1
        ):
            search_start = max(int(run[0]) - margin, 0)
            edits, end = find_closest_substring(
                item_symbols,
                text_symbols[search_start : run[-1] + len(item_symbols) + margin],
            )
            if edits <= max_edits:
                matches.append((edits, search_start + end))
        return min(matches, default=None)

    def _pieces_by_length(self) -> dict[int, list[tuple[int, int]]]:
        chunks_by_length = defaultdict(list)
        for item_idx, item_symbols in enumerate(self._items):
            if len(item_symbols) >= self._matching.min_item_words:
                num_chunks = math.ceil(len(item_symbols) / _MAX_WINDOW_LENGTH)
                for positions in np.array_split(
                    np.arange(len(item_symbols)), num_chunks
                ):
                    chunks_by_length[len(positions)].append(
                        (item_idx, int(positions[0]))
                    )
        return chunks_by_length

    def _symbols(self, words: pa.StringArray) -> np.ndarray:
        """Encode words as non-zero symbols. All out-of-vocabulary words share one symbol."""
        word_ids = (lookup_indices(words, self._vocabulary) + 2).astype(np.uint32)
        # Both mixing steps are invertible, so distinct word IDs never collide.
        mixed = word_ids * np.uint32(0x9E3779B1)
        return mixed ^ (mixed >> 15)


def _iter_block_matches(
    benchmark_df: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    """Yield one column per benchmark block that matches ``text`` against the block's items."""
    sc = benchmark_df.sparkSession.sparkContext
    items_df = store(
        benchmark_df.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    for block_idx in range(num_blocks):
        ids_by_text = defaultdict(list)
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        for item_id, text in items_df.filter(in_block).collect():
            ids_by_text[text].append(item_id)
        texts = sorted(ids_by_text)
        item_ids = [ids_by_text[text] for text in texts]
        broadcast_index = sc.broadcast(
            BenchmarkIndex(item_ids, pa.array(texts, pa.string()), config)
        )
        yield map_column(
            sanitize_text(),
            lambda texts, index=broadcast_index: index.value.matches(texts),
            _MATCHES_TYPE,
        )
    release(items_df)


def _materialize_previous_pass(df: DataFrame, completed_passes: int) -> DataFrame:
    """Materialize the previous pass, if any, so each task holds only one index at a time."""
    return store(df) if completed_passes else df


def _tokenize_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    normalized_bytes = (
        get_utf8_bytes(lowercased).tobytes().translate(_SEPARATORS_TO_SPACES)
    )
    offsets = pa.py_buffer(get_offsets(lowercased).astype(np.int32))
    return split_on_whitespace(
        pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(normalized_bytes))
    )


def _pairs(symbols: np.ndarray) -> np.ndarray:
    return symbols[..., :-1].astype(np.uint64) << 32 | symbols[..., 1:]


def _find_dense_windows(
    positions: np.ndarray, min_count: int, width: int
) -> np.ndarray:
    """Return the starts of windows containing at least ``min_count`` of the sorted positions."""
    earliest = np.maximum(positions[min_count - 1 :] - width + 1, 0)
    latest = positions[: len(earliest)]
    earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
    is_valid = earliest <= latest
    return concat_ranges(earliest[is_valid], (latest - earliest + 1)[is_valid])


def _find_hash_collisions(
    table: _HashTable, windows: np.ndarray
) -> Iterable[tuple[int, int]]:
    """Yield (window, chunk) index pairs that share a hash. Duplicate windows are embedded once."""
    window_bytes = windows.view(f"V{windows[0].nbytes}").ravel()
    _, first_indices, inverse_indices = np.unique(
        window_bytes, return_index=True, return_inverse=True
    )
    hashes = table.walks.hashes(windows[first_indices])
    lower_bounds = np.searchsorted(table.hashes, hashes)
    hits = table.hashes.take(lower_bounds, mode="clip") == hashes
    for unique_idx in np.flatnonzero(hits.any(axis=1)):
        starts = lower_bounds[unique_idx, hits[unique_idx]]
        ends = np.searchsorted(table.hashes, table.hashes[starts], "right")
        chunk_indices = set(
            table.piece_of_hash[concat_ranges(starts, ends - starts)].tolist()
        )
        for window_idx in np.flatnonzero(inverse_indices == unique_idx).tolist():
            yield from ((window_idx, chunk_idx) for chunk_idx in chunk_indices)
