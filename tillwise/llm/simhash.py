"""Near-duplicate document detection using SimHash and pivot distance tables.

Each distinct fingerprint gets a vector of Hamming distances to fixed reference fingerprints
(pivots). By the triangle inequality, a pair whose vectors differ by more than the radius in any
coordinate cannot match. Exact distances are computed only for the remaining candidate pairs.

The table also provides blocking keys. Some pivots have bits set in only one region of the
fingerprint, and the distance to such a pivot minus the distance to zero depends only on that
region. Fingerprints within radius r differ in at most r regions, so their coordinates match in all
others. Each combination of matching regions gives a blocking key (cell) that Spark shuffles by.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.llm.arrays import (
    get_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_slices,
    split_on_whitespace,
    lengths_to_offsets,
)
from tillwise.llm.columns import document_key, get_unused_column_name, sanitize_text
from tillwise.llm.components import (
    UnionFind,
    find_component_leaders,
    compute_spanning_edges,
)
from tillwise.llm.runtime import Batches, map_arrow_batches, store
from tillwise.operators.joins import lookup_join
from tillwise.sources.folders import release

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_BYTES_PER_CHUNK = 1 << 18
_PIVOTS_PER_REGION = 10
_FREE_PIVOTS = 24
_MEMBERS_PER_BATCH = 1 << 17
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


class PivotTable:
    """A pivot index for finding all fingerprint pairs within Hamming distance ``radius``.

    Increasing ``agreeing_regions`` gives smaller cells but more cells per fingerprint. Cells with
    more than ``tile_size`` fingerprints are split into tiles, which are compared pairwise across
    tasks. Neither setting affects the result.
    """

    def __init__(
        self, radius: int = 2, agreeing_regions: int = 3, tile_size: int = 512
    ):
        self.radius, self.tile_size = radius, tile_size
        regions = np.array_split(
            np.arange(_FINGERPRINT_BITS, dtype=np.uint64), radius + agreeing_regions
        )
        sample_uint64 = partial(
            np.random.default_rng(0).integers, 2**_FINGERPRINT_BITS, dtype=np.uint64
        )
        region_pivots = [
            sample_uint64(size=_PIVOTS_PER_REGION) & (1 << bits).sum()
            for bits in regions
        ]
        self._pivots = np.concatenate(
            [np.zeros(1, np.uint64), *region_pivots, sample_uint64(size=_FREE_PIVOTS)]
        )
        self._mixers = sample_uint64(size=(len(regions), _PIVOTS_PER_REGION)).view(
            np.int64
        )
        self._choices = list(
            itertools.combinations(range(len(regions)), agreeing_regions)
        )

    def distances(self, simhashes: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from each fingerprint to each pivot."""
        return np.bitwise_count(simhashes.view(np.uint64)[:, None] ^ self._pivots).view(
            np.int8
        )

    def cells(self, simhashes: np.ndarray) -> np.ndarray:
        """Return each fingerprint's blocking keys. Pairs within the radius share at least one."""
        distances = self.distances(simhashes)
        relative_distances = distances[:, 1 : 1 + self._mixers.size] - distances[:, :1]
        region_hashes = (
            relative_distances.reshape(-1, *self._mixers.shape) * self._mixers
        ).sum(axis=2)
        return region_hashes[:, self._choices].sum(axis=2)

    def links(self, simhashes: np.ndarray, group_ids: np.ndarray) -> pa.RecordBatch:
        """Find near-duplicate pairs within each group and return edges spanning the components."""
        distances = self.distances(simhashes)
        sort_keys = group_ids * (2 * _FINGERPRINT_BITS + 1) + distances[:, -1]
        order = np.argsort(sort_keys)
        simhashes = simhashes[order]
        distances = distances[order]
        sort_keys = sort_keys[order]
        window_ends = np.searchsorted(sort_keys, sort_keys + self.radius, "right")
        union_find = UnionFind(len(simhashes))
        left = np.arange(len(simhashes))
        for step in range(1, np.max(window_ends - left, initial=0)):
            left = left[left + step < window_ends[left]]
            candidates = left[
                np.abs(distances[left] - distances[left + step]).max(axis=1)
                <= self.radius
            ]
            differing_bits = (
                simhashes[candidates] ^ simhashes[candidates + step]
            ).view(np.uint64)
            matches = candidates[np.bitwise_count(differing_bits) <= self.radius]
            union_find.join(matches, matches + step)
        is_non_root = simhashes != simhashes[union_find.roots]
        return compute_spanning_edges(
            simhashes[is_non_root], simhashes[union_find.roots[is_non_root]]
        )


def fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's document ``key`` and its SimHash in the long column ``node``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Texts
    are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint zero.
    """

    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            simhashes = np.zeros(len(batch), np.int64)
            for row_slice in iter_slices(batch["text"], _BYTES_PER_CHUNK):
                simhashes[row_slice] = _compute_simhash(
                    *_build_shingles(batch["text"][row_slice], shingle_words)
                )
            yield pa.record_batch({"key": batch["key"], "node": simhashes})

    texts_df = docs_df.select(document_key().alias("key"), sanitize_text())
    return map_arrow_batches(
        texts_df, hash_batches, StructType([texts_df.schema["key"]]).add("node", "long")
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are
    null. Texts with no words are matched like any other text.
    """
    fingerprints_df = store(fingerprints(docs_df, shingle_words))
    return lookup_join(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, max_distance),
        ["node"],
    ).select(
        "key.doc_id",
        F.format_string("%016x", "node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    fingerprints_df = store(fingerprints(docs_df, shingle_words))
    key_col = get_unused_column_name(docs_df, "_key")
    row_number_col = get_unused_column_name(docs_df, "_copy")
    representatives_df = (
        _find_group_representatives(fingerprints_df, max_distance)
        .filter("first = leader")
        .selectExpr(f"leader AS {key_col}")
    )
    release(fingerprints_df)
    # Matching key types let the window and the join share a shuffle. Spark also applies the window
    # limit before that shuffle, so a heavily duplicated row does not become a hot key.
    return (
        docs_df.withColumn(
            key_col, document_key().cast(representatives_df.schema[key_col].dataType)
        )
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
        )
        .filter(F.col(row_number_col) == 1)
        .join(representatives_df, key_col)
        .drop(key_col, row_number_col)
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, pivots: PivotTable
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the near-duplicate groups of distinct ``node`` values."""

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            cells = pivots.cells(nodes)
            yield pa.record_batch(
                {"cell": cells.ravel(), "node": nodes.repeat(cells.shape[1])}
            )

    def compare_candidates(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["nodes"], _MEMBERS_PER_BATCH):
                groups = batch["nodes"][row_slice]
                yield pivots.links(
                    groups.flatten().to_numpy(),
                    offsets_to_segment_ids(get_offsets(groups)),
                )

    cell_members_df = map_arrow_batches(
        fingerprints_df.select("node"), assign_cells, "cell long, node long"
    )
    candidate_cells_df = cell_members_df.groupBy("cell").count().filter("count > 1")
    num_tiles = F.ceil(F.col("count") / pivots.tile_size)
    tile_id = F.pmod(F.xxhash64("node"), num_tiles)
    tile_pairs_df = (
        lookup_join(cell_members_df, candidate_cells_df, ["cell"], "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .groupBy("cell", F.least(tile_id, "other"), F.greatest(tile_id, "other"))
        .agg(F.collect_list("node").alias("nodes"))
    )
    return map_arrow_batches(
        tile_pairs_df.select("nodes"), compare_candidates, "a long, b long"
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the minimum document key per fingerprint (``first``) and its group (``leader``)."""
    nodes_df = store(fingerprints_df.groupBy("node").agg(F.min("key").alias("first")))
    components_df = find_component_leaders(
        nodes_df, find_near_duplicate_edges(nodes_df, PivotTable(max_distance))
    )
    return nodes_df.join(components_df, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _build_shingles(
    texts: pa.StringArray, shingle_words: int
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of space-joined shingles and each text's offset into it."""
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    widths = widths.repeat(shingle_counts)
    shingle_tokens = words.cast(pa.binary()).take(
        concat_ranges(concat_ranges(offsets[:-1], shingle_counts), widths)
    )
    shingles = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(widths), shingle_tokens), b" "
    )
    return shingles, lengths_to_offsets(shingle_counts)


def _compute_simhash(shingles: pa.BinaryArray, offsets: np.ndarray) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    shingle_bytes = shingles.to_numpy(zero_copy_only=False)
    digests = b"".join(
        map(xxhash.xxh64_digest, shingle_bytes, itertools.repeat(_HASH_SEED))
    )
    hash_bytes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    bin_offsets = offsets_to_segment_ids(offsets) * 256
    thresholds = np.diff(offsets)[:, None] / 2
    simhash_bytes = np.zeros((len(thresholds), 8), np.uint8)
    for byte_index in range(8):
        counts = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=256 * len(thresholds)
        )
        simhash_bytes[:, byte_index] = np.packbits(
            counts.reshape(-1, 256) @ _BYTE_TO_BITS > thresholds
        )
    return simhash_bytes.view(">i8").ravel()
