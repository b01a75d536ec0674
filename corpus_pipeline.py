"""Pipeline that turns raw documents into balanced training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. All stages but the last return rows of ``docs``
with their columns unchanged. See ``tillwise.llm`` and each operator for edge-case handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.mixing import Mix
from tillwise.llm.queries import (
    cycled_weights,
    train_quality_classifier,
    shard_by_source,
)
from tillwise.llm.runtime import store
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.session import build_session
from tillwise.sources.folders import output_folder, release
from tillwise.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return train_quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the first document per group. Empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights. A document appears up to three times, with the same id."""
    return Mix.plan(docs, cycled_weights).apply(docs)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write eight byte-balanced shards to ``output`` and return each row's shard and slot."""
    return shard_by_source(docs, output_folder(spark, output))


PIPELINE_STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Shards are written to ``output``, or by default to a new directory under
    ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        options = {"output": output} if stage is shard else {}
        result = store(stage(spark, docs, sf_dir, **options))
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the size of each shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the shards")
    args = parser.parse_args()
    assignments_df = run(build_session(), args.data_dir, args.output)
    assignments_df.groupBy("shard").agg({"*": "count", "size": "sum"}).orderBy(
        "shard"
    ).show()


if __name__ == "__main__":
    main()
