"""A sharded corpus that can be resharded to new capacities with minimal data movement.

Documents are hashed into a fixed number of blocks, and a manifest maps each block to its shard and
file. Resharding solves a minimum-cost flow from the current sizes to the new capacities, selects
whole blocks to match the planned transfers, and rewrites only the files that lose a block.
Planning uses only the manifest, whose size is independent of the corpus size.

A new manifest takes effect only once fully written, so an interrupted run leaves the previous
layout active. Files are never overwritten, and unreferenced files remain until you expire them.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import document_key
from tillwise.llm.min_cost_flow import solve_min_cost_flow
from tillwise.operators.layout import quoted
from tillwise.sources.folders import glob_paths
from tillwise.sources.parts import STATIC_OVERWRITE_OPTIONS

_COPIES_PER_BLOCK = 4


@dataclass(frozen=True)
class ReshardingResult:
    """Summary of a resharding run. ``flow[old, new]`` is the planned transfer in bytes."""

    flow: np.ndarray
    moved_bytes: int
    rewritten_files: int
    untouched_files: int


def document_size() -> Column:
    """Return the text's UTF-8 byte length (zero if null) plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class ShardedCorpus:
    """A directory of Parquet files organized into shards numbered from 0."""

    spark: SparkSession
    folder: str

    @classmethod
    def create(
        cls,
        docs_df: DataFrame,
        output_dir: str,
        shard_key: Column,
        shards: int,
        num_blocks: int = 1 << 15,
    ) -> "ShardedCorpus":
        """Write each row to the shard given by the integer ``shard_key`` modulo ``shards``.

        Null keys go to shard 0. Choose ``num_blocks`` so that each block stays under a gigabyte.
        All columns are preserved except the reserved ``_shard``, ``_block`` and ``_size``.
        Every row is written regardless of its id or text, and heavily duplicated ids are salted
        across many blocks. Any existing corpus in ``output_dir`` is superseded.
        """
        blocks_per_shard = math.ceil(num_blocks / shards)
        shard_id = F.coalesce(F.pmod(shard_key, F.lit(shards)), F.lit(0)).cast("int")
        sharded_df = _with_salted_block_hash(
            docs_df.withColumns({"_shard": shard_id, "_size": document_size()}),
            num_blocks,
        )
        block_id = F.col("_shard") * blocks_per_shard + F.pmod(
            "_block", F.lit(blocks_per_shard)
        )
        sharded_df = sharded_df.withColumn("_block", block_id)
        corpus = cls(docs_df.sparkSession, output_dir)
        corpus._publish(corpus._write_files(sharded_df), sharded_df)
        return corpus

    def manifest(self) -> pd.DataFrame:
        """Return each ``block`` with ``shard``, ``file``, ``size`` and ``rows``, in read order."""
        manifest_df = self.spark.read.parquet(f"{self._current()}/manifest")
        return (
            manifest_df.toArrow()
            .to_pandas()
            .sort_values(["shard", "block"], ignore_index=True)
        )

    def rebalance(self, shards: int) -> ReshardingResult:
        """Reshard into the given number of equally sized shards."""
        total_bytes = int(self.manifest()["size"].sum())
        return self.reshard(
            [(total_bytes + shard) // shards for shard in range(shards)]
        )

    def reshard(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> ReshardingResult:
        """Reshard to the given capacities in bytes. Existing shards beyond the list are drained.

        ``costs[old, new]`` optionally sets an integer cost per byte moved, e.g. by distance; the
        default is uniform. Blocks are never split, so a shard may be up to one block over capacity.
        """
        manifest = self.manifest()
        flow, target_shards = plan_transfers(manifest, capacities, costs)
        is_moved = manifest["shard"] != target_shards
        needs_rewrite = manifest["file"].isin(manifest["file"][is_moved])
        if needs_rewrite.any():
            assignments_df = self._small_table(
                _block=manifest["block"][needs_rewrite],
                _shard=target_shards[needs_rewrite],
            )
            resharded_df = self._scan(manifest[needs_rewrite]).join(
                assignments_df, "_block"
            )
            self._publish(
                pd.concat([manifest[~needs_rewrite], self._write_files(resharded_df)]),
                resharded_df,
            )
        return ReshardingResult(
            flow,
            moved_bytes=int(manifest["size"][is_moved].sum()),
            rewritten_files=manifest["file"][needs_rewrite].nunique(),
            untouched_files=manifest["file"][~needs_rewrite].nunique(),
        )

    def read_shard(self, shard: int) -> DataFrame:
        """Read the documents of one shard, scanning only that shard's files."""
        manifest = self.manifest()
        return self._scan(manifest[manifest["shard"] == shard]).drop("_block", "_size")

    def slots(self, *columns: Column | str) -> DataFrame:
        """Select ``columns``, ``shard`` and ``slot``, a contiguous 0-based row index per shard."""
        manifest = self.manifest()
        row_offsets = manifest.groupby("shard")["rows"].cumsum() - manifest["rows"]
        offsets_df = self._small_table(
            _block=manifest["block"], shard=manifest["shard"], earlier=row_offsets
        )
        index_in_block = (
            F.row_number().over(Window.partitionBy("_block").orderBy("key")) - 1
        )
        return (
            self._scan(manifest)
            .select(
                "_block",
                document_key().alias("key"),
                F.struct(*columns).alias("wanted"),
            )
            .join(offsets_df, "_block")
            .select(
                "wanted.*", "shard", (F.col("earlier") + index_in_block).alias("slot")
            )
        )

    def _write_files(self, df: DataFrame) -> pd.DataFrame:
        """Write contiguous block ranges to new files and return their manifest entries."""
        relative_dir = f"data/{uuid.uuid4().hex}"
        (
            df.repartitionByRange("_shard", "_block")
            .sortWithinPartitions("_shard", "_block", document_key())
            .write.option("maxRecordsPerFile", 0)
            .parquet(
                f"{self.folder}/{relative_dir}",
                partitionBy="_shard",
                compression="zstd",
            )
        )
        file_path = F.format_string(
            f"{relative_dir}/_shard=%d/%s", "_shard", "_metadata.file_name"
        )
        return (
            self.spark.read.schema("_block long, _size long, _shard int")
            .parquet(f"{self.folder}/{relative_dir}")
            .groupBy("_block", "_shard", file_path)
            .agg(F.sum("_size"), F.count("*"))
            .toDF("block", "shard", "file", "size", "rows")
            .toArrow()
            .to_pandas()
        )

    def _publish(self, manifest: pd.DataFrame, df: DataFrame) -> None:
        """Commit a new version: write the schema of ``df`` for empty shards, then the manifest."""
        next_version = max(self._versions(), default=0) + 1
        version_dir = f"{self.folder}/versions/{next_version}-{uuid.uuid4().hex}"
        df.drop("_shard").limit(0).write.parquet(f"{version_dir}/empty")
        manifest_df = self.spark.createDataFrame(
            pa.Table.from_pandas(manifest, preserve_index=False)
        )
        manifest_df.coalesce(1).write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
            f"{version_dir}/manifest"
        )

    def _versions(self) -> dict[int, str]:
        """Return the directory names of committed versions, keyed by version number."""
        success_markers = glob_paths(
            self.spark, f"{self.folder}/versions/*/manifest/_SUCCESS"
        )
        dir_names = (marker.split("/")[-3] for marker in success_markers)
        return {int(name.partition("-")[0]): name for name in dir_names}

    def _current(self) -> str:
        if not (versions := self._versions()):
            raise FileNotFoundError(f"No sharded corpus in {self.folder}")
        return f"{self.folder}/versions/{versions[max(versions)]}"

    def _scan(self, manifest: pd.DataFrame) -> DataFrame:
        paths = [f"{self.folder}/{file}" for file in manifest["file"].unique()]
        return self.spark.read.parquet(*(paths or [f"{self._current()}/empty"]))

    def _small_table(self, **columns: pd.Series | np.ndarray) -> DataFrame:
        """Build a broadcast lookup table with at most one row per block."""
        return F.broadcast(self.spark.createDataFrame(pa.table(columns)))


def plan_transfers(
    manifest: pd.DataFrame, capacities: Sequence[int], costs: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost flow of bytes between shards and each block's target shard."""
    source_shards, sizes, files = (
        manifest[name].to_numpy() for name in ("shard", "size", "file")
    )
    num_shards = max(len(capacities), source_shards.max(initial=0) + 1)
    padded_capacities = np.pad(
        np.array(capacities, np.int64), (0, num_shards - len(capacities))
    )
    costs = (
        1 - np.eye(num_shards, dtype=np.int64)
        if costs is None
        else np.asarray(costs, np.int64)
    )
    flow = solve_min_cost_flow(
        np.bincount(source_shards, sizes, num_shards).astype(np.int64),
        padded_capacities,
        costs,
    )
    target_shards = source_shards.copy()
    for shard in np.unique(source_shards):
        reversed_indices = np.flatnonzero(source_shards == shard)[::-1]
        target_shards[reversed_indices] = _assign_blocks_to_transfers(
            shard, flow[shard], sizes[reversed_indices], files[reversed_indices]
        )
    _rebalance_remaining_blocks(target_shards, sizes, padded_capacities)
    return flow, target_shards


def _assign_blocks_to_transfers(
    source_shard: int, flow: np.ndarray, sizes: np.ndarray, files: np.ndarray
) -> np.ndarray:
    """Assign a shard's blocks to its outgoing transfers by first fit, one file at a time."""
    target_shards = np.full(len(sizes), source_shard)
    remaining_bytes = np.where(np.arange(len(flow)) == source_shard, 0, flow)
    rewrite_threshold = sizes.mean()
    for i, size in enumerate(sizes):
        if i and files[i] != files[i - 1] and remaining_bytes.sum() < rewrite_threshold:
            break
        target_shard = np.argmax(remaining_bytes >= size)
        if remaining_bytes[target_shard] >= size:
            target_shards[i] = target_shard
            remaining_bytes[target_shard] -= size
    return target_shards


def _rebalance_remaining_blocks(
    target_shards: np.ndarray, sizes: np.ndarray, capacities: np.ndarray
) -> None:
    """Reassign leftover blocks from shards with zero capacity or an excess beyond rounding."""
    excess = np.bincount(target_shards, sizes, len(capacities)) - capacities
    converged = False
    while not converged:
        converged = True
        for shard in np.flatnonzero(excess > 0):
            block_indices = np.flatnonzero(target_shards == shard)
            least_loaded = np.where(capacities > 0, excess, np.inf).argmin()
            imbalance = excess[shard] - excess[least_loaded]
            if not capacities[shard] or imbalance > sizes[block_indices].max():
                block = block_indices[
                    np.abs(
                        sizes[block_indices] - min(excess[shard], imbalance / 2)
                    ).argmin()
                ]
                target_shards[block] = least_loaded
                excess[[shard, least_loaded]] += -sizes[block], sizes[block]
                converged = False


def _with_salted_block_hash(docs_df: DataFrame, num_blocks: int) -> DataFrame:
    """Add a ``_block`` hash column, salting heavily duplicated ids to avoid skew."""
    hashed_df = docs_df.withColumn("_block", F.xxhash64("doc_id", "text"))
    id_hash = F.xxhash64("doc_id")
    # Fewer than num_blocks ids can exceed this threshold, so the collect is bounded.
    skew_threshold = max(docs_df.count() // num_blocks, _COPIES_PER_BLOCK)
    hot_keys = (
        docs_df.groupBy(id_hash)
        .count()
        .where(F.col("count") > skew_threshold)
        .collect()
    )
    if not hot_keys:
        return hashed_df
    is_hot_key = id_hash.isin([row[0] for row in hot_keys])
    # Sort first so that each row's salt is deterministic across task retries.
    content_hash = F.xxhash64(F.to_json(F.struct(*map(quoted, docs_df.columns))))
    sorted_df = hashed_df.where(is_hot_key).sortWithinPartitions("_block", content_hash)
    salted_df = sorted_df.withColumn(
        "_block", F.xxhash64("_block", F.monotonically_increasing_id())
    )
    return hashed_df.where(~is_hot_key).union(salted_df)
