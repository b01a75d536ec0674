"""Token ids as length-delimited binary records, with an offset index for random access.

Each write creates its own subfolder, with ``records/part-NNNNNN.records`` and a Parquet ``index``.
The write is committed once that index is complete. Each document is one record, and all numbers are
little-endian:

    uint64   length of the payload
    uint32   masked checksum of those eight bytes
    payload  bool has_id, int64 doc_id, uint8 bytes per token id (2 or 4), the token ids
    uint32   masked checksum of the payload

The checksums are masked CRC-32C, so the framing matches TFRecord files. Executors write and read
the files directly, on any filesystem that PyArrow supports.
"""

import itertools
import os
import struct
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import iter_slices, lengths_to_offsets
from tillwise.llm.checksums import masked_crc32c
from tillwise.llm.columns import document_key, sanitize_text
from tillwise.llm.runtime import Batches, map_arrow_batches, store
from tillwise.llm.tokenizing import shared_encoder
from tillwise.operators.layout import repartition_without_coalescing
from tillwise.sources.folders import qualify_path, make_folder, glob_paths, release
from tillwise.sources.parts import STATIC_OVERWRITE_OPTIONS

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_METADATA_STRUCT = struct.Struct("<?qB")
_PAYLOAD_OFFSET = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
_BYTES_PER_READER = 8 << 20


class CorruptRecordError(ValueError):
    """A record's length or payload doesn't match its checksum."""


def encode_records(
    doc_ids: Sequence[int | None], sequences: Sequence[np.ndarray]
) -> list[bytes]:
    """Serialize each document as a binary record."""
    payloads = list(map(_encode_payload, doc_ids, sequences))
    return list(
        map(b"".join, zip(_encode_headers(payloads), payloads, masked_crc32c(payloads)))
    )


def decode_records(records: Sequence[bytes]) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each record's document id and token ids. Raises at the first corrupt record."""
    payloads = [record[_PAYLOAD_OFFSET : -_CHECKSUM_STRUCT.size] for record in records]
    expected = zip(_encode_headers(payloads), masked_crc32c(payloads))
    for record, payload, (header, checksum) in zip(records, payloads, expected):
        if not record.startswith(header):
            raise CorruptRecordError("The record is cut short or its length is damaged")
        if not record.endswith(checksum):
            raise CorruptRecordError("The record's content is damaged")
        has_id, doc_id, width = _METADATA_STRUCT.unpack_from(payload)
        ids = np.frombuffer(payload, f"<u{width}", offset=_METADATA_STRUCT.size)
        yield doc_id if has_id else None, ids


@dataclass(frozen=True)
class TokenRecordStore:
    """A folder of token records."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
    ) -> Self:
        """Tokenize every text, append ``end_id``, and write the records sorted by ``doc_id``.

        A null text produces only the end id. Null ids sort last, and rows with the same id are
        ordered by a hash of their text. Files get their final names only when complete, so task
        retries are safe. An interrupted write can be rerun, and its partial output is never read.
        Raises ``FileExistsError`` if the folder already contains a committed write.
        """
        spark = docs.sparkSession
        if _list_committed_writes(spark, folder):
            raise FileExistsError(f"{folder} already holds records")
        location = f"{folder}/write-{uuid.uuid4().hex}"
        records_uri = make_folder(spark, f"{location}/records")
        tokenizer_json = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        sorted_docs = (
            docs.select(document_key().alias("key"), "text")
            .select("key.*", "text")
            .repartitionByRange(F.asc_nulls_last("doc_id"), "text_hash")
            .sortWithinPartitions(F.asc_nulls_last("doc_id"), "text_hash")
            .select(F.col("doc_id").cast("long"), sanitize_text())
        )
        entries = store(
            map_arrow_batches(
                sorted_docs,
                lambda batches: _write_file(
                    batches, records_uri, tokenizer_json.value, end_id
                ),
                "doc_id long, part int, offset long, length long, n_tokens long, start long",
            )
        )
        # One row per file, so the unpartitioned window stays small.
        file_totals = entries.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        cumulative_tokens = F.sum("tokens").over(Window.orderBy("part"))
        file_starts = file_totals.select(
            "part", (cumulative_tokens - F.col("tokens")).alias("earlier")
        )
        index = entries.join(F.broadcast(file_starts), "part")
        index = index.withColumn("start", F.col("start") + F.col("earlier")).select(
            entries.columns
        )
        index.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(f"{location}/index")
        release(entries)
        return cls(spark, folder)

    def location(self) -> str:
        """Return the subfolder of the committed write."""
        if not (committed := _list_committed_writes(self.spark, self.folder)):
            raise FileNotFoundError(f"No finished token records in {self.folder}")
        return committed[0]

    def index(self) -> DataFrame:
        """Read the index: ``doc_id``, ``part``, ``offset``, ``length``, ``n_tokens`` and ``start``.

        There is one row per record. ``start`` is the number of token ids in all earlier records.
        """
        return self.spark.read.parquet(f"{self.location()}/index")

    def read(self) -> DataFrame:
        """``fetch`` all records, with each task reading large contiguous byte ranges."""
        index = self.index().withColumn(
            "stretch", F.floor(F.col("offset") / _BYTES_PER_READER)
        )
        splits = repartition_without_coalescing(index, "part", "stretch")
        return self.fetch(splits.sortWithinPartitions("part", "offset"))

    def shuffled(self, seed: int) -> DataFrame:
        """``fetch`` all records in a random order. Only the index is shuffled."""
        index = self.index().withColumn("draw", F.xxhash64("start", F.lit(seed)))
        return self.fetch(
            repartition_without_coalescing(index, "draw").sortWithinPartitions("draw")
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for the given index entries, preserving order.

        ``ids`` holds little-endian unsigned 32-bit integers. A corrupt record fails the job.
        """
        records_uri = qualify_path(self.spark, f"{self.location()}/records")
        return map_arrow_batches(
            entries.select("part", "offset", "length", "start"),
            lambda batches: _read_records(batches, records_uri),
            "doc_id long, start long, ids binary",
        )


def _list_committed_writes(spark: SparkSession, folder: str) -> list[str]:
    markers = glob_paths(spark, f"{folder}/write-*/index/_SUCCESS")
    return [f"{folder}/{marker.split('/')[-3]}" for marker in markers]


def _write_file(
    batches: Batches, uri: str, tokenizer_json: str, end_id: int
) -> Batches:
    """Write a partition's records, and yield their index entries."""
    chunks = (batch[rows] for batch in batches for rows in iter_slices(batch["text"]))
    if (first_chunk := next(chunks, None)) is None:
        return
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = shared_encoder(tokenizer_json)
    task = TaskContext.get()
    fs, folder = _resolve_filesystem(uri)
    temp_path = f"{folder}/.attempt-{task.taskAttemptId()}"
    tokens_written = 0
    with fs.open_output_stream(temp_path) as stream:
        for docs in itertools.chain([first_chunk], chunks):
            sequences = [np.append(ids, end_id) for ids in encoder.encode(docs["text"])]
            records = encode_records(docs["doc_id"].to_pylist(), sequences)
            offsets = stream.tell() + lengths_to_offsets(
                [len(record) for record in records]
            )
            token_offsets = tokens_written + lengths_to_offsets(
                [len(ids) for ids in sequences]
            )
            stream.write(b"".join(records))
            tokens_written = token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "part": np.full(len(docs), task.partitionId(), np.int32),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                    "n_tokens": np.diff(token_offsets),
                    "start": token_offsets[:-1],
                }
            )
    fs.move(temp_path, _get_part_path(folder, task.partitionId()))


def _read_records(batches: Batches, uri: str) -> Batches:
    fs, folder = _resolve_filesystem(uri)
    for batch in batches:
        chunk_ids = np.cumsum(batch["length"].to_numpy()) // _BYTES_PER_READER
        for chunk_id in np.unique(chunk_ids):
            yield _read_chunk(batch.filter(chunk_ids == chunk_id), fs, folder)


def _read_chunk(entries: pa.RecordBatch, fs: FileSystem, folder: str) -> pa.RecordBatch:
    parts, offsets, lengths = (
        entries[name].to_numpy() for name in ("part", "offset", "length")
    )
    records = [b""] * len(entries)
    for part in np.unique(parts):
        with fs.open_input_file(_get_part_path(folder, part)) as file:
            for range_rows in _group_contiguous_ranges(
                np.flatnonzero(parts == part), offsets, lengths
            ):
                bounds = lengths_to_offsets(lengths[range_rows]).tolist()
                content = file.read_at(bounds[-1], int(offsets[range_rows[0]]))
                for row, start, stop in zip(range_rows.tolist(), bounds, bounds[1:]):
                    records[row] = content[start:stop]
    doc_ids, sequences = [], []
    try:
        for doc_id, ids in decode_records(records):
            doc_ids.append(doc_id)
            sequences.append(ids.astype("<u4").tobytes())
    except CorruptRecordError as error:
        corrupt_row = len(doc_ids)
        error.add_note(
            f"At byte {offsets[corrupt_row]} of {_get_part_path(folder, parts[corrupt_row])}"
        )
        raise
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": entries["start"],
            "ids": pa.array(sequences, pa.binary()),
        }
    )


def _group_contiguous_ranges(
    rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Group one file's rows into contiguous byte ranges, so each range takes one read request."""
    rows = rows[np.argsort(offsets[rows])]
    return np.split(
        rows, np.flatnonzero(np.diff(offsets[rows]) != lengths[rows[:-1]]) + 1
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _get_part_path(folder: str, part: int) -> str:
    return f"{folder}/part-{part:06d}.records"


def _encode_payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 2**16 else 4
    metadata = _METADATA_STRUCT.pack(doc_id is not None, doc_id or 0, width)
    return metadata + ids.astype(f"<u{width}").tobytes()


def _encode_headers(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [_LENGTH_STRUCT.pack(len(payload)) for payload in payloads]
    return list(map(b"".join, zip(lengths, masked_crc32c(lengths))))
