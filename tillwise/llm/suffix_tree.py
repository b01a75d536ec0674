"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as a table.

The root is a unigram model. A context of one or more words becomes a state if its next-word
distribution diverges from that of its suffix state. Each state stores explicit probabilities for
its frequent next words, smoothed towards its suffix, and backs off to the suffix distribution for
the remaining probability mass. A word's probability is therefore its unigram probability times a
backoff factor for each matching state, and an extra factor for each of those with an explicit entry
for the word. The tree stores the log10 of these factors as the ``lift`` of a sequence, and a text's
lift is the sum over its sequences.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import iter_slices
from tillwise.llm.runtime import Batches, map_arrow_batches, apply_to_groups, store
from tillwise.llm.sequences import (
    BloomFilter,
    TokenBatch,
    assign_buckets,
    group_by_bucket,
    pack_sequences,
    unpack_sequences,
)
from tillwise.operators.joins import lookup_join
from tillwise.sources.folders import release

_COUNT_BATCH_SIZE = 6 << 20
_TOKENS_PER_BUCKET = 500_000


def build_suffix_tree(
    texts: DataFrame,
    root: DataFrame,
    max_context: int,
    min_count: int,
    min_divergence: float,
    smoothing: float,
) -> DataFrame:
    """Build the tree, with one row per sequence that is a state or an explicit entry of a state.

    The result has the columns ``sequence``, ``count``, ``lift`` and ``is_state``.
    ``root`` has each frequent token as a ``sequence``, with its ``count`` and ``probability``.
    """
    nodes = [
        root.selectExpr("sequence", "count", "0D AS lift", "false AS is_state").limit(0)
    ]
    parent_level, intermediates = root, []
    for length in range(2, max_context + 2):
        num_contexts, occurrences = parent_level.agg(
            F.count("*"), F.sum("count")
        ).first()
        if not num_contexts:
            break
        bloom_filter = texts.sparkSession.sparkContext.broadcast(
            BloomFilter.of(parent_level)
        )
        num_buckets = occurrences // _TOKENS_PER_BUCKET + 1
        counts = store(
            _find_frequent_sequences(
                texts, length, bloom_filter, num_buckets, min_count
            )
        )
        bloom_filter.destroy()
        level = store(
            _compute_smoothed_probabilities(counts, parent_level, length, smoothing)
        )
        states = store(_select_states(level, num_contexts, smoothing, min_divergence))
        parent_level = store(
            lookup_join(
                level, states.select("context", "backoff"), ["context"]
            ).selectExpr(
                "sequence",
                "count",
                "if(backoff IS NULL, inherited, own) AS probability",
                "log10(own / inherited / backoff) AS lift",
            )
        )
        nodes += [
            states.selectExpr("context", "uses", "log10(backoff)", "true"),
            parent_level.filter("lift IS NOT NULL").selectExpr(
                "sequence", "count", "lift", "false"
            ),
        ]
        intermediates += [states, parent_level]
        release(counts, level)
    tree = store(
        reduce(DataFrame.union, nodes)
        .groupBy("sequence", "count")
        .agg(F.sum("lift").alias("lift"), F.max("is_state").alias("is_state"))
    )
    release(*intermediates)
    return tree


def _find_frequent_sequences(
    texts: DataFrame,
    length: int,
    bloom_filter: Broadcast,
    num_buckets: int,
    min_count: int,
) -> DataFrame:
    """Return each ``sequence`` of ``length`` tokens with a ``count`` of at least ``min_count``.

    The prefix and suffix of a frequent sequence must also be frequent, so a sequence is counted
    only if both pass ``bloom_filter``. Partial counts are packed into lists, which are cheaper to
    shuffle than individual rows.
    """

    def compute_partial_counts(tokens: TokenBatch) -> pa.RecordBatch:
        in_filter = bloom_filter.value.passes(tokens.fingerprints(length - 1))
        positions = np.flatnonzero(
            tokens.within_text(length) & in_filter & np.roll(in_filter, 1)
        )
        sequences, inverse = tokens.spelled(positions, length)
        fingerprints = np.zeros(len(sequences), np.uint64)
        fingerprints[inverse] = tokens.fingerprints(length)[positions]
        bucket_ids, order, offsets = group_by_bucket(
            assign_buckets(fingerprints, num_buckets)
        )
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "sequence": pack_sequences(sequences.take(order), offsets),
                "count": pa.ListArray.from_arrays(
                    offsets, np.bincount(inverse)[order].astype("i4")
                ),
            }
        )

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_slices(batch["text"], _COUNT_BATCH_SIZE):
                yield compute_partial_counts(TokenBatch(batch["text"][rows]))

    def merge_counts(bucket: pa.Table) -> pa.Table:
        sequences = unpack_sequences(bucket["sequence"])
        counts = pc.list_flatten(bucket["count"])
        flat = pa.table({"sequence": sequences, "count": counts})
        sums = flat.group_by("sequence", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = pa.table({"sequence": sums["sequence"], "count": sums["count_sum"]})
        return totals.filter(pc.greater_equal(totals["count"], min_count))

    partial_counts = map_arrow_batches(
        texts, count_partition, "bucket long, sequence string, count array<int>"
    )
    return apply_to_groups(
        partial_counts, ["bucket"], merge_counts, "sequence string, count long"
    )


def _compute_smoothed_probabilities(
    counts: DataFrame, parent_level: DataFrame, length: int, smoothing: float
) -> DataFrame:
    """Add each sequence's ``context``, the context's count (``uses``) and two probabilities.

    ``inherited`` is the probability of the suffix, and ``own`` is the estimate smoothed towards it.
    """
    keyed_counts = counts.select(
        "*",
        F.substring_index("sequence", " ", length - 1).alias("context"),
        F.substring_index("sequence", " ", 1 - length).alias("suffix"),
    )
    suffixes = parent_level.selectExpr("sequence AS suffix", "probability AS inherited")
    contexts = parent_level.selectExpr("sequence AS context", "count AS uses")
    joined = lookup_join(
        lookup_join(keyed_counts, suffixes, ["suffix"], "inner"),
        contexts,
        ["context"],
        "inner",
    )
    smoothed_prob = (F.col("count") + smoothing * F.col("inherited")) / (
        F.col("uses") + smoothing
    )
    return joined.drop("suffix").withColumn("own", smoothed_prob)


def _select_states(
    level: DataFrame, num_contexts: int, smoothing: float, min_divergence: float
) -> DataFrame:
    """Return each ``context`` that qualifies as a state, with its ``uses`` and ``backoff`` weight.

    A context qualifies if its Kullback-Leibler divergence from its suffix is at least
    ``min_divergence`` nats, and the gain over all its occurrences exceeds its description length.
    """
    context_count, prob = F.col("uses"), F.col("own")
    suffix_residual = F.greatest(1 - F.sum("inherited"), F.lit(1e-15))
    residual = (context_count - F.sum("count") + smoothing * suffix_residual) / (
        context_count + smoothing
    )
    backoff = residual / suffix_residual
    divergence = F.sum(prob * F.log(prob / F.col("inherited"))) + residual * F.log(
        backoff
    )
    description_length = (
        F.log(F.lit(num_contexts + 1)) + F.count("*") * F.log(context_count + 1) / 2
    )
    is_state = (divergence >= min_divergence) & (
        context_count * divergence > description_length
    )
    return (
        level.groupBy("context", "uses")
        .agg(backoff.alias("backoff"), is_state.alias("is_state"))
        .filter("is_state")
        .drop("is_state")
    )
