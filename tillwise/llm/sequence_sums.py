"""Sum the weights of each text's n-gram sequences using an arbitrarily large lookup table.

This is logically a join, but one row per occurrence would be several times the size of the texts.
Instead, each slice of texts sends one batched request to each bucket of the table and receives a
list of partial sums. Buckets are joined in sequential passes (waves), each of which cleans up its
shuffle files before the next begins.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    get_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    lengths_to_offsets,
)
from tillwise.llm.runtime import (
    Batches,
    map_arrow_batches,
    apply_to_cogroups,
    apply_to_groups,
    store,
)
from tillwise.llm.sequences import (
    assign_buckets,
    group_by_bucket,
    compute_fingerprints,
    pack_sequences,
    unpack_sequences,
)
from tillwise.operators.joins import union_by_name
from tillwise.schemas import BIGINT, extend_schema

WEIGHT_COLUMNS = ("known", "credit", "lift")
REQUEST_SCHEMA = (
    "row long, bucket long, size long, sequences string, texts array<int>, wave long"
)

_NUM_WAVES = 4
_MIN_BUCKETS = 64
_ENTRIES_PER_BUCKET = 100_000
_OCCURRENCES_PER_GROUP = 750_000


@dataclass(frozen=True)
class WeightTable:
    """A materialized, hash-bucketed lookup table from ``sequence`` to ``WEIGHT_COLUMNS``."""

    entries: DataFrame
    buckets: int

    @classmethod
    def of(cls, weights: DataFrame, max_rows: int) -> Self:
        """Materialize ``weights``, which has one row per sequence and at most ``max_rows`` rows."""
        num_buckets = max(max_rows // _ENTRIES_PER_BUCKET, _MIN_BUCKETS)

        def add_bucket_columns(batches: Batches) -> Batches:
            for batch in batches:
                bucket_ids = assign_buckets(
                    compute_fingerprints(batch["sequence"]), num_buckets
                ).astype(np.int64)
                bucketed_batch = batch.append_column("bucket", pa.array(bucket_ids))
                yield bucketed_batch.append_column(
                    "wave", pa.array(bucket_ids % _NUM_WAVES)
                )

        entries_df = map_arrow_batches(
            weights,
            add_bucket_columns,
            extend_schema(weights.schema, bucket=BIGINT, wave=BIGINT),
        )
        return cls(
            store(entries_df, partition_by="wave", compression="zstd"), num_buckets
        )

    def sums(self, asked: DataFrame) -> DataFrame:
        """Sum ``WEIGHT_COLUMNS`` for each text, keyed by ``row``.

        ``asked`` is the materialized output of ``build_lookup_requests``, partitioned by ``wave``.
        """
        wave_sums_df = union_by_name(
            store(self._wave_sums(asked, wave)) for wave in range(_NUM_WAVES)
        )
        return wave_sums_df.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in WEIGHT_COLUMNS)
        )

    def _wave_sums(self, asked: DataFrame, wave: int) -> DataFrame:
        """Compute one wave's sums, salting hot buckets and replicating their entries per salt."""
        asked, entries_df = (
            df.filter(F.col("wave") == wave) for df in (asked, self.entries)
        )
        num_salts = F.ceil(F.sum("size") / _OCCURRENCES_PER_GROUP).alias("pieces")
        salt_counts_df = F.broadcast(
            asked.groupBy("bucket").agg(num_salts)
        )  # One row per bucket.
        request_salt = F.expr("pmod(xxhash64(row), pieces) AS piece")
        exploded_salts = F.expr("explode(sequence(0, pieces - 1)) AS piece")
        partial_sums_df = apply_to_cogroups(
            asked.join(salt_counts_df, "bucket").select(
                "bucket", request_salt, "row", "sequences", "texts"
            ),
            entries_df.join(salt_counts_df, "bucket").select(
                "bucket", exploded_salts, "sequence", *WEIGHT_COLUMNS
            ),
            ["bucket", "piece"],
            _compute_partial_sums,
            "row long, texts array<int>, "
            + ", ".join(f"{name} array<double>" for name in WEIGHT_COLUMNS),
        )
        schema = "row long, " + ", ".join(f"{name} double" for name in WEIGHT_COLUMNS)
        return apply_to_groups(partial_sums_df, ["row"], _merge_partial_sums, schema)


def build_lookup_requests(
    first_row: int, texts: np.ndarray, sequences: pa.StringArray, bucket: np.ndarray
) -> pa.Table:
    """Batch sequence occurrences into one lookup request per bucket.

    ``texts`` holds each occurrence's text index relative to ``first_row``, in ascending order.
    """
    bucket_ids, order, offsets = group_by_bucket(bucket)
    return pa.table(
        {
            "row": np.full(len(bucket_ids), first_row),
            "bucket": bucket_ids,
            "size": np.diff(offsets),
            "sequences": pack_sequences(sequences.take(order), offsets),
            "texts": pa.ListArray.from_arrays(offsets, texts[order].astype(np.int32)),
            "wave": bucket_ids % _NUM_WAVES,
        }
    )


def _compute_partial_sums(asked: pa.Table, entries: pa.Table) -> pa.Table:
    """For each request, return the ``texts`` with a match in ``entries`` and their weight sums."""
    text_id_lists = asked["texts"].combine_chunks()
    entry_indices = lookup_indices(
        unpack_sequences(asked["sequences"]), entries["sequence"].combine_chunks()
    )
    hits = np.flatnonzero(entry_indices >= 0)
    request_ids = offsets_to_segment_ids(get_offsets(text_id_lists))[hits]
    text_ids = text_id_lists.flatten().to_numpy()[hits]
    is_group_start = np.diff(request_ids << 32 | text_ids, prepend=-1) != 0
    group_ids = np.cumsum(is_group_start) - 1
    partial_sums = {"texts": text_ids[is_group_start]}
    for name in WEIGHT_COLUMNS:
        partial_sums[name] = np.bincount(
            group_ids, entries[name].to_numpy()[entry_indices[hits]]
        ).astype(float)
    offsets = lengths_to_offsets(
        np.bincount(request_ids[is_group_start], minlength=len(asked))
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in partial_sums.items()
    }
    return pa.table({"row": asked["row"], **list_columns})


def _merge_partial_sums(answers: pa.Table) -> pa.Table:
    """Merge the partial sums for one slice of texts into one row per text."""
    flat_columns = {
        name: answers[name].combine_chunks().flatten()
        for name in ("texts", *WEIGHT_COLUMNS)
    }
    text_ids = flat_columns["texts"].to_numpy()
    sums = {
        name: np.bincount(text_ids, flat_columns[name].to_numpy()).astype(float)
        for name in WEIGHT_COLUMNS
    }
    row_ids = answers["row"][0].as_py() + np.arange(
        text_ids.max(initial=-1) + 1, dtype=np.int64
    )
    return pa.table({"row": row_ids, **sums})
