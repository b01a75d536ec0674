"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
"""

import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.columns import held_out
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.embedding_dedup import find_near_duplicate_vectors
from tillwise.llm.language_model import LanguageModel
from tillwise.llm.licenses import LicenseScanner
from tillwise.llm.line_dedup import deduplicate_spans
from tillwise.llm.mixing import Mix
from tillwise.llm.quality import QualityClassifier
from tillwise.llm.resharding import ShardedCorpus, document_size
from tillwise.llm.simhash import find_near_duplicate_groups
from tillwise.llm.token_records import TokenRecordStore
from tillwise.sources.folders import output_folder
from tillwise.sources.tables import read_table

NUM_SHARDS = 8
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to eight shards balanced by bytes and return each document's location."""
    return shard_by_source(
        _read_documents(spark, data_dir), output_folder(spark, output_dir)
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as binary records, then read them back and checksum them."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    docs_df = _read_documents(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    return (
        TokenRecordStore.write(docs_df, output_path, tokenizer_file, EOS_TOKEN_ID)
        .read()
        .selectExpr(
            "doc_id",
            "start",
            "length(ids) div 4 AS n_tokens",
            "crc32(ids) AS ids_crc32",
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with each match's item, position and edits."""
    matches_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return LicenseScanner(_read_documents(spark, data_dir)).report()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep in each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood with a language model trained on 80% of the corpus."""
    docs_df = _read_documents(spark, data_dir)
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.fit(docs_df.filter(~is_held_out))
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on two thirds of the labels."""
    score = train_quality_classifier(spark, data_dir).score()
    return (
        _read_documents(spark, data_dir)
        .select(
            "doc_id", held_out(QUALITY_FOLDS).alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted source mix."""
    docs_df = _read_documents(spark, data_dir)
    return (
        Mix.plan(docs_df, cycled_weights)
        .report(docs_df)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "rate",
            "copies",
        )
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen spans removed, along with those spans' offsets."""
    removed_chars = F.expr(
        "aggregate(removed, 0L, (sum, span) -> sum + span.stop - span.start)"
    )
    return deduplicate_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.size("removed") > 0).alias("has_repeats"),
        removed_chars.alias("removed_chars"),
        "removed",
        "text",
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in ``data_dir``, excluding the held-out split."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~held_out(QUALITY_FOLDS)
    )
    return QualityClassifier.fit(_read_documents(spark, data_dir), train_labels_df)


def cycled_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source by cycling through ``SOURCE_WEIGHTS``."""
    return list(itertools.islice(itertools.cycle(SOURCE_WEIGHTS), len(sources)))


def shard_by_source(
    docs_df: DataFrame, output_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Shard the documents by source, rebalance the shards, and return each row's location."""
    corpus = ShardedCorpus.create(docs_df, output_dir, F.xxhash64("source"), num_shards)
    corpus.rebalance(num_shards)
    return corpus.slots(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    ).withColumn("grown_shard", F.lit(None).cast("int"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
