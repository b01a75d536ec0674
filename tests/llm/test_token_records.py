"""Tests that token records match the reference tokenizer and round-trip exactly."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from tests.builders import read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_text
from tests.stops import stopped_at
from tillwise.llm import queries
from tillwise.llm.token_records import (
    CorruptRecordError,
    TokenRecordStore,
    encode_records,
    decode_records,
)
from tillwise.llm.tokenizing import Encoder

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 '.,1sA\xe9́\U0001f600", "  ", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)


def encode_and_pack_ids(tokenizer, text):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
        )
    )
    def assert_encodings_match(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_records_round_trip_in_order(
    spark, like_a_cluster, rows, tokenizer_file, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    output_dir = str(tmp_path / "token files")
    store = TokenRecordStore.write(
        make_documents_df(spark, rows), output_dir, tokenizer_file, end_id=2
    )
    records = sorted(store.read().collect(), key=lambda record: record.start)
    expected = [
        (doc_id, encode_and_pack_ids(tokenizer, text)) for doc_id, text, _ in rows
    ]
    assert_rows_equal(store.read().drop("start"), expected)
    sorted_doc_ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [record.doc_id for record in records] == sorted_doc_ids
    token_counts = [len(record.ids) // 4 for record in records]
    assert [record.start for record in records] == np.cumsum([0, *token_counts])[
        :-1
    ].tolist()
    assert_rows_equal(store.shuffled(seed=1), records)


def test_files_are_readable_without_index_and_corruption_is_detected(
    spark, tokenizer_file, tmp_path
):
    docs = make_documents_df(spark, [(n, generate_text(20, n), "a") for n in range(40)])
    store = TokenRecordStore.write(docs, str(tmp_path), tokenizer_file, end_id=2)
    files = sorted(Path(store.location(), "records").iterdir())
    content = b"".join(file.read_bytes() for file in files)
    doc_ids = []
    while content:
        record_size = struct.unpack_from("<Q", content)[0] + 16
        doc_ids.append(next(decode_records([content[:record_size]]))[0])
        content = content[record_size:]
    assert doc_ids == list(range(40))
    shuffled_ids = [
        [row.doc_id for row in store.shuffled(seed).collect()] for seed in (1, 1, 2)
    ]
    assert doc_ids != shuffled_ids[0] == shuffled_ids[1] != shuffled_ids[2]

    with pytest.raises(FileExistsError):
        TokenRecordStore.write(docs, str(tmp_path), tokenizer_file, end_id=2)
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(Exception, match=files[0].name):
        store.read().collect()


def test_fetch_supports_random_access(spark, tokenizer_file, tmp_path):
    docs = make_documents_df(
        spark, [(n, generate_text(5 + n, n), "a") for n in range(12)]
    )
    store = TokenRecordStore.write(docs, str(tmp_path), tokenizer_file, end_id=2)
    index = sorted(store.index().collect())
    requested_ids = [7, 3, 4, 4, 11, 2, 0]
    entries_df = spark.createDataFrame(
        [index[n] for n in requested_ids], store.index().schema
    )
    actual = [
        (row.doc_id, row.ids) for row in store.fetch(entries_df.coalesce(1)).collect()
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert actual == [
        (n, encode_and_pack_ids(tokenizer, generate_text(5 + n, n)))
        for n in requested_ids
    ]


def test_interrupted_write_is_not_visible_and_can_be_retried(
    spark, tokenizer_file, tmp_path
):
    rows = [(n, generate_text(20, n), "a") for n in range(10)]
    output_dir = str(tmp_path)
    with stopped_at(
        DataFrameWriter, "parquet", lambda _, path, **__: path.endswith("/index")
    ):
        TokenRecordStore.write(
            make_documents_df(spark, rows), output_dir, tokenizer_file, end_id=2
        )
    assert list(tmp_path.rglob("*.records"))
    with pytest.raises(FileNotFoundError, match="No finished"):
        TokenRecordStore(spark, output_dir).read()

    store = TokenRecordStore.write(
        make_documents_df(spark, rows[5:]), output_dir, tokenizer_file, end_id=2
    )
    assert_rows_equal(store.read().select("doc_id"), [(n,) for n in range(5, 10)])


@pytest.mark.parametrize("ids", [[2], [0, 65_535], [65_536, 2**32 - 1]])
def test_detects_corruption_at_any_byte_offset(ids):
    (record,) = encode_records([-5], [np.array(ids)])
    ((doc_id, decoded_ids),) = decode_records([record])
    assert (doc_id, decoded_ids.tolist()) == (-5, ids)
    for offset in range(len(record)):
        with pytest.raises(CorruptRecordError):
            next(
                decode_records(
                    [
                        record[:offset]
                        + bytes([record[offset] ^ 1])
                        + record[offset + 1 :]
                    ]
                )
            )


def test_query_returns_checksum_for_every_document(spark, small_data, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    expected = []
    for row in sorted(
        read_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode_and_pack_ids(tokenizer, row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows_equal(queries.token_records(spark, small_data), expected)
