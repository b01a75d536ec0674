"""Word n-gram (sequence) extraction, and a Bloom filter to skip n-grams absent from a table.

A sequence is represented as its space-joined tokens, and that string is the key for counts and
joins. Fingerprints are used only for bucketing and prefiltering, so hash collisions never affect
results.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    get_offsets,
    offsets_to_segment_ids,
    split_on_whitespace,
    lengths_to_offsets,
)
from tillwise.llm.runtime import Batches, map_arrow_batches

END = ""
"""The end-of-text token. Also serves as the context for a text's first word."""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MOST_SIEVE_CELLS = 1 << 22


class TokenBatch:
    """ASCII-lowercased tokens of a batch of texts, with a leading ``END`` and one after each text.

    The tokens of text ``i`` occupy positions ``offsets[i] + 1`` to ``offsets[i + 1]`` inclusive.
    """

    def __init__(self, texts: pa.StringArray):
        words, offsets = split_on_whitespace(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        self.words = pa.concat_arrays([pa.array([END], words.type), encoded.dictionary])
        self.symbols = np.insert(encoded.indices.to_numpy() + 1, offsets, 0)
        self.offsets = offsets + np.arange(len(offsets))
        self._hashes = _hashes(self.words)[self.symbols]

    def fingerprints(self, length: int) -> np.ndarray:
        """Return the fingerprint of the ``length``-token sequence ending at each position."""
        rolling_hashes = self._hashes.copy()
        for _ in range(length - 1):
            rolling_hashes[1:] = (
                rolling_hashes[:-1] * _HASH_MULTIPLIER + self._hashes[1:]
            )
        return rolling_hashes

    def within_text(self, length: int) -> np.ndarray:
        """Return whether the ``length`` tokens ending at each position belong to a single text."""
        mask = np.ones(len(self.symbols), bool)
        mask[0] = False
        for lag in range(1, length - 1):
            mask[lag:] &= self.symbols[:-lag] != 0
        return mask

    def spelled(
        self, places: np.ndarray, length: int
    ) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the ``length``-token sequences ending at the positions in ``places``.

        Return the distinct sequence strings and each position's index into them.
        """
        sequences = self.words
        codes = self.symbols[places - length + 1]
        separator = pa.scalar(" ", self.words.type)
        for lag in reversed(range(length - 1)):
            keys = codes.astype(np.int64) * len(self.words) + self.symbols[places - lag]
            codes, unique_keys = pd.factorize(keys, size_hint=len(keys))
            prefix_ids, token_ids = np.divmod(unique_keys, len(self.words))
            parts = sequences.take(prefix_ids), self.words.take(token_ids)
            sequences = pc.binary_join_element_wise(*parts, separator)
        return sequences, codes


@dataclass(frozen=True)
class BloomFilter:
    """A bounded-size Bloom filter: no false negatives, but more false positives as it fills up."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a Bloom filter from the ``sequence`` column of a materialized DataFrame."""
        num_cells = min(1 << (df.count() // 2).bit_length(), _MOST_SIEVE_CELLS)

        def compute_bitmasks(batches: Batches) -> Batches:
            for batch in batches:
                cell_indices, bitmasks = _get_bloom_positions(
                    compute_fingerprints(batch["sequence"]), num_cells
                )
                yield pa.record_batch(
                    {"cell": cell_indices, "bits": bitmasks.view(np.int64)}
                )

        bitmasks_df = map_arrow_batches(
            df.select("sequence"), compute_bitmasks, "cell long, bits long"
        )
        merged_bitmasks = (
            bitmasks_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[merged_bitmasks["cell"].to_numpy()] = merged_bitmasks["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return whether each fingerprint's sequence might be in the source table."""
        cell_indices, bitmasks = _get_bloom_positions(fingerprints, len(self.cells))
        return self.cells[cell_indices] & bitmasks == bitmasks


def compute_fingerprints(sequences: pa.StringArray) -> np.ndarray:
    """Compute fingerprints from sequence strings, consistent with ``TokenBatch.fingerprints``."""
    token_lists = pc.split_pattern(sequences, " ")
    offsets = get_offsets(token_lists)
    tokens = token_lists.flatten().dictionary_encode()
    exponents = (
        offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(tokens)) - 1
    )
    hashes = _hashes(tokens.dictionary)[tokens.indices.to_numpy()]
    return np.add.reduceat(
        hashes * _HASH_MULTIPLIER ** exponents.astype(np.uint64), offsets[:-1]
    )


def assign_buckets(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each fingerprint to one of ``num_buckets`` hash buckets."""
    return ((fingerprints >> 16) % num_buckets).astype(np.min_scalar_type(num_buckets))


def group_by_bucket(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty bucket ids, the indices that sort items by bucket, and group offsets."""
    sizes = np.bincount(bucket)
    bucket_ids = np.flatnonzero(sizes)
    return (
        bucket_ids,
        np.argsort(bucket, kind="stable"),
        lengths_to_offsets(sizes[bucket_ids]),
    )


def pack_sequences(sequences: pa.StringArray, offsets: np.ndarray) -> pa.StringArray:
    """Join each non-empty group of sequences with newlines, which is more compact than a list."""
    groups = pa.ListArray.from_arrays(offsets, sequences.cast(pa.string()))
    return pc.binary_join(groups, "\n")


def unpack_sequences(packed: pa.ChunkedArray) -> pa.StringArray:
    """Split the output of ``pack_sequences`` into a flat array of sequences."""
    return pc.split_pattern(packed.combine_chunks(), "\n").flatten()


def _hashes(words: pa.StringArray) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def _get_bloom_positions(
    fingerprints: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's cell index and two-bit mask. ``size`` must be a power of two."""
    one = np.uint64(1)
    bitmasks = (one << (fingerprints >> 58)) | (one << ((fingerprints >> 52) & 63))
    return ((fingerprints >> 24) & (size - 1)).view(np.int64), bitmasks
