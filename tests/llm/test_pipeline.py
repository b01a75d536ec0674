"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.builders import read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df
from tillwise.llm.resharding import ShardedCorpus
from tillwise.sources.folders import materialize


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_every_stage_accepts_arbitrary_rows_and_filters_preserve_schema(
    spark, rows, small_data
):
    docs = make_documents_df(spark, rows)
    input_rows = set(docs.collect())
    *filter_stages, (_, final_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs, small_data)
        assert filtered_df.dtypes == docs.dtypes
        assert set(filtered_df.collect()) <= input_rows
    assert ids(final_stage(spark, docs, small_data)) == ids(docs)


def test_each_stage_removes_only_its_target_documents(spark, medium_data):
    benchmark_texts = [row["text"] for row in read_rows(medium_data, "benchmark")]
    high_quality_ids = {
        row["doc_id"] for row in read_rows(medium_data, "labels") if row["quality"]
    }
    rows_by_prefix = {
        row["text"][:20]: (row["doc_id"], row["text"], row["source"])
        for row in read_rows(medium_data, "documents")
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
        if not any(text in row["text"] for text in benchmark_texts)
    }
    base_row, *clean_rows = list(rows_by_prefix.values())[:30]
    injected_rows = [
        (5001, "BUY!! NOW!! " * 80, "src0"),
        (5002, clean_rows[0][1].replace(" ", "  ", 3), "src0"),
        (5003, f"{base_row[1]} {benchmark_texts[0].replace(' ', ' so ', 1)}", "src0"),
    ]
    docs = make_documents_df(spark, clean_rows + injected_rows)
    for (_, stage), injected_row in zip(corpus_pipeline.PIPELINE_STAGES, injected_rows):
        filtered_df = materialize(stage(spark, docs, medium_data))
        assert ids(docs) - ids(filtered_df) == {injected_row[0]: 1}
        docs = filtered_df


def test_run_writes_shards_matching_returned_assignments(spark, small_data, tmp_path):
    assignments = corpus_pipeline.run(spark, small_data, str(tmp_path))
    assert set(ids(assignments).values()) == {1, 2, 3}
    shard_df = ShardedCorpus(spark, str(tmp_path)).read_shard(5)
    assert shard_df.columns == list(read_rows(small_data, "documents")[0])
    assert_rows_equal(
        shard_df.select("doc_id"), assignments.filter("shard = 5").select("doc_id")
    )
