"""Score texts with a probabilistic suffix tree trained on a full corpus in Spark.

All counts are exact, and the minimum n-gram count does not depend on corpus size. The vocabulary
and tree grow with the corpus, so they remain DataFrames. The most frequent entries, which would be
hot join keys, are broadcast and scored without a shuffle. The rest are looked up with a join.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.arrays import offsets_to_segment_ids, iter_slices, split_on_whitespace
from tillwise.llm.columns import sanitize_text
from tillwise.llm.runtime import Batches, map_arrow_batches, store
from tillwise.llm.saving import load_arrays, save_arrays
from tillwise.llm.sequence_sums import (
    REQUEST_SCHEMA,
    WEIGHT_COLUMNS,
    WeightTable,
    build_lookup_requests,
)
from tillwise.llm.sequences import (
    END,
    BloomFilter,
    TokenBatch,
    assign_buckets,
    compute_fingerprints,
)
from tillwise.llm.suffix_tree import build_suffix_tree
from tillwise.sources.folders import release

_PRIOR_COUNT = 0.5
_COUNT_BATCH_SIZE = 6 << 20
_MAX_BROADCAST_SEQUENCE_BYTES = 100
_ROWS_PER_TASK = 1 << 33
_NO_WAVE = (
    -1
)  # Marks per-document rows, which are written in the same pass as lookup requests.


@dataclass(frozen=True)
class LanguageModel:
    """A ``vocabulary`` of ``token`` and ``count`` rows, corpus totals, and the suffix tree."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    max_context: int
    tree: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_context: int = 3,
        min_count: int = 5,
        min_divergence: float = 0.01,
        smoothing: float = 20.0,
    ) -> "LanguageModel":
        """Train on ASCII-lowercased words, with an end token appended to each text.

        Contexts have up to ``max_context`` tokens. An n-gram is frequent if it occurs at least
        ``min_count`` times. ``smoothing`` is the pseudocount used to interpolate each state with
        its suffix.
        """
        texts = docs.select(sanitize_text())
        vocabulary = store(_count_tokens(texts))
        total_tokens, vocab_size = vocabulary.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        unigram_prob = (F.col("count") + _PRIOR_COUNT) / _smoothed_root_count(
            total_tokens, vocab_size
        )
        frequent_tokens = vocabulary.where(
            (F.col("count") >= min_count) | (F.col("token") == END)
        )
        root = frequent_tokens.select("token", "count", unigram_prob).toDF(
            "sequence", "count", "probability"
        )
        tree = build_suffix_tree(
            texts, root, max_context, min_count, min_divergence, smoothing
        )
        return cls(vocabulary, total_tokens, vocab_size, max_context, tree)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model from ``path``. Its tables are read lazily."""
        sizes = load_arrays(spark, f"{path}/sizes")["sizes"].tolist()
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        return cls(vocabulary, *sizes, spark.read.parquet(f"{path}/tree"))

    def save(self, path: str) -> None:
        """Save the model to a new directory. Unsaved tables are lost when the application ends."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        self.tree.write.parquet(f"{path}/tree")
        sizes = np.array([self.train_tokens, self.distinct_tokens, self.max_context])
        save_arrays(self.vocabulary.sparkSession, f"{path}/sizes", {"sizes": sizes})

    def score(self, docs: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Scores are log10 probabilities of the text, including its end token. ``base_score`` uses
        unigram frequencies, with a pseudocount of 0.5 for every word and the unknown token, and
        ``score`` uses the tree. A null or empty text counts as one token. Duplicate rows count
        separately in both training and scoring. A model trained on an empty corpus scores every
        text 0. Up to ``broadcast_rows`` words and n-grams are broadcast and the rest are joined;
        this split does not affect the scores.
        """
        weights = WeightTable.of(
            self._weights(), self.distinct_tokens + self.tree.count()
        )
        num_buckets = weights.buckets
        max_order = self.max_context + 1
        broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
            (
                _FrequentNgramLookup(_get_top_ngrams(weights.entries, broadcast_rows)),
                BloomFilter.of(self.tree),
            )
        )

        def score_partition(batches: Batches) -> Batches:
            row_id = TaskContext.get().partitionId() * _ROWS_PER_TASK
            for batch in batches:
                for chunk in iter_slices(batch["text"]):
                    tables = _score_frequent_ngrams(
                        batch[chunk],
                        row_id + chunk.start,
                        *broadcast_lookups.value,
                        max_order,
                        num_buckets,
                    )
                    yield from pa.concat_tables(
                        tables, promote_options="default"
                    ).to_batches()
                row_id += len(batch)

        weight_schema = ", ".join(f"{name} double" for name in WEIGHT_COLUMNS)
        schema = f"{REQUEST_SCHEMA}, doc_id long, n_tokens long, {weight_schema}"
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
        staged = map_arrow_batches(texts, score_partition, schema)
        staged = store(
            staged.fillna({"wave": _NO_WAVE}), partition_by="wave", compression="zstd"
        )
        frequent_sums = store(
            staged.where(F.col("wave") == _NO_WAVE).select(
                "row", "doc_id", "n_tokens", *WEIGHT_COLUMNS
            )
        )
        rare_sums = weights.sums(staged).withColumnsRenamed(
            {name: f"rare_{name}" for name in WEIGHT_COLUMNS}
        )
        release(staged, weights.entries)
        known, credit, lift = (
            F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
            for name in WEIGHT_COLUMNS
        )
        unknown_prob = _PRIOR_COUNT / _smoothed_root_count(
            self.train_tokens, self.distinct_tokens
        )
        base_score = F.col("n_tokens") * F.log10(F.lit(unknown_prob)) + credit
        return frequent_sums.join(rare_sums, "row", "left").select(
            "doc_id",
            "n_tokens",
            known.cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + lift).alias("score"),
        )

    def _weights(self) -> DataFrame:
        """Return per-occurrence weights by ``sequence``, relative to a text of unknown words."""
        credit = F.log10(1 + F.col("count") / _PRIOR_COUNT)
        unigram_weights = self.vocabulary.select(
            "token", "count", F.lit(1.0), credit, F.lit(0.0)
        )
        return (
            self.tree.selectExpr(
                "sequence", "count", "0D AS known", "0D AS credit", "lift"
            )
            .union(unigram_weights)
            .groupBy("sequence", "count")
            .agg(*(F.sum(name).alias(name) for name in WEIGHT_COLUMNS))
        )


class _FrequentNgramLookup:
    """N-gram weights indexed by fingerprint. Each worker builds the index only once.

    On a fingerprint collision, one n-gram is kept and the others fall back to the join.
    """

    def __init__(self, weights: pa.Table):
        fingerprints = compute_fingerprints(weights["sequence"].combine_chunks())
        unique_fingerprints, first_indices = np.unique(fingerprints, return_index=True)
        self.table = weights.take(first_indices).combine_chunks()
        self._index = pd.Index(unique_fingerprints)

    def places(self, ngrams: pa.StringArray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index in ``table``, or -1 if it is missing."""
        indices = self._index.get_indexer(fingerprints)
        candidates = np.flatnonzero(indices >= 0)
        is_collision = pc.not_equal(
            self.table["sequence"].take(indices[candidates]), ngrams.take(candidates)
        )
        indices[candidates[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return indices


def _smoothed_root_count(total_tokens: int, vocab_size: int) -> float:
    return total_tokens + _PRIOR_COUNT * (vocab_size + 1)


def _tokenize_with_end_tokens(texts: pa.StringArray) -> pa.ChunkedArray:
    words, _ = split_on_whitespace(pc.ascii_lower(texts))
    return pa.chunked_array([words, pa.array([END] * len(texts), words.type)])


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` and its ``count`` across all texts."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_slices(batch["text"], _COUNT_BATCH_SIZE):
                counts = pc.value_counts(
                    _tokenize_with_end_tokens(batch["text"][chunk])
                )
                yield pa.record_batch(counts.flatten(), ["token", "count"])

    # Counts are pre-aggregated in bounded chunks; a task-wide partial aggregation would only spill.
    partial_counts = map_arrow_batches(
        texts, count_partition, "token string, count long"
    ).repartition("token")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _get_top_ngrams(weights: DataFrame, max_rows: int) -> pa.Table:
    """Return up to ``max_rows`` of the most frequent n-grams that are short enough to broadcast."""
    short_ngrams = weights.where(
        F.octet_length("sequence") <= _MAX_BROADCAST_SEQUENCE_BYTES
    )
    # Safe to collect: the number of distinct counts grows only as the square root of corpus size.
    histogram = short_ngrams.groupBy("count").agg(F.count("*").alias("rows")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["rows"].to_numpy()) > max_rows
    ]
    top_ngrams = short_ngrams.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    )
    return top_ngrams.select("sequence", *WEIGHT_COLUMNS).toArrow().combine_chunks()


def _score_frequent_ngrams(
    docs: pa.RecordBatch,
    first_row_id: int,
    lookup: _FrequentNgramLookup,
    bloom_filter: BloomFilter,
    max_order: int,
    num_buckets: int,
) -> list[pa.Table]:
    """Return lookup requests for rare n-grams and per-document weight sums for frequent ones."""
    tokens = TokenBatch(docs["text"])
    ngram_chunks = []
    id_chunks = []
    ends = []
    fingerprint_chunks = []
    for order in range(1, max_order + 1):
        is_candidate = tokens.within_text(order)
        window_fingerprints = tokens.fingerprints(order)
        if order > 1:
            is_candidate &= bloom_filter.passes(window_fingerprints)
        ends.append(np.flatnonzero(is_candidate))
        ngrams, ngram_ids = tokens.spelled(ends[-1], order)
        id_chunks.append(ngram_ids + sum(map(len, ngram_chunks)))
        ngram_chunks.append(ngrams)
        fingerprint_chunks.append(window_fingerprints[ends[-1]])
    ngrams = pa.concat_arrays(ngram_chunks)
    ngram_ids = np.concatenate(id_chunks)
    fingerprints = np.zeros(len(ngrams), np.uint64)
    fingerprints[ngram_ids] = np.concatenate(fingerprint_chunks)
    doc_indices = offsets_to_segment_ids(tokens.offsets)[np.concatenate(ends) - 1]
    lookup_indices = lookup.places(ngrams, fingerprints)[ngram_ids]
    is_rare = lookup_indices < 0
    hit_doc_indices = doc_indices[~is_rare]
    weight_indices = lookup_indices[~is_rare]
    weight_sums = {
        name: np.bincount(
            hit_doc_indices, lookup.table[name].to_numpy()[weight_indices], len(docs)
        ).astype(float)
        for name in WEIGHT_COLUMNS
    }
    rare_by_doc = np.flatnonzero(is_rare)[
        np.argsort(doc_indices[is_rare], kind="stable")
    ]
    rare_ids = ngram_ids[rare_by_doc]
    row_ids = first_row_id + np.arange(len(docs))
    token_counts = np.diff(tokens.offsets)
    return [
        build_lookup_requests(
            first_row_id,
            doc_indices[rare_by_doc],
            ngrams.take(rare_ids),
            assign_buckets(fingerprints[rare_ids], num_buckets),
        ),
        pa.table(
            {
                "row": row_ids,
                "doc_id": docs["doc_id"],
                "n_tokens": token_counts,
                **weight_sums,
            }
        ),
    ]
