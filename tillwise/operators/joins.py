"""Skew-tolerant many-to-one joins, and helpers that combine aggregates without a join."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.layout import add_optimizer_barrier, is_broadcastable
from tillwise.sources.folders import materialize

FILTER_CAPACITY = 8_000_000
"""The number of keys up to which ``bloom_semi_join`` has a false positive rate below 5%."""

MAYBE_DUPLICATE_COLUMN = "_may_repeat"
"""The column that ``flag_possible_duplicates`` adds."""

_BLOOM_FILTER_WORDS = 2**20
_DIGEST_BITS = 38  # Enough to address one Bloom filter word and three bits in it.
_DIGESTS_PER_TASK = 500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive execution broadcasts ``lookup_df`` if it turns out small, and otherwise splits the
    skewed partitions of ``df``. It can't if the join shares its shuffle with an upstream or
    downstream aggregation on the same key. The two optimizer barriers force separate shuffles.
    """
    return add_optimizer_barrier(
        df.join(add_optimizer_barrier(lookup_df, on), list(on), how), on
    )


def lookup_join_skip_nulls(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup_join``. Rows with a null key bypass it, since they cannot match."""
    return union_by_name(
        [
            lookup_join(df.filter(F.isnotnull(key)), lookup_df, [key]),
            df.filter(F.isnull(key)),
        ]
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join like ``lookup_join``, but salt hot keys instead of relying on adaptive execution.

    Both inputs should be materialized. A broadcastable ``lookup_df`` is joined directly. Otherwise
    the keys are counted. A key with more rows than an average partition is salted in proportion to
    its size by hashing ``spread_by``, and its ``lookup_df`` rows are replicated for each salt.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), how)
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(F.struct(*on).alias("_hot")).count()
    skew_ratio = (
        F.col("count") * partition_count / scalar_aggregate(key_counts, F.sum("count"))
    )
    # There are fewer hot keys than partitions. Small salt buckets hash more evenly.
    hot_keys = materialize(
        key_counts.filter(skew_ratio > 1).select(
            "_hot", F.ceil(4 * skew_ratio).alias("_pieces")
        )
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = side_df.join(
            F.broadcast(hot_keys), F.struct(*on) == F.col("_hot"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hot", "_pieces")

    salt_count = F.coalesce("_pieces", F.lit(1))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), salt_count))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Approximate ``null_safe_semi_join`` without shuffling ``df``, allowing false positives.

    ``lookup_df`` is reduced to a Bloom filter of bounded size, which is broadcast.
    """
    word_index, bitmask = _get_bloom_position(f"xxhash64({', '.join(on)})")
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def flag_possible_duplicates(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Add ``MAYBE_DUPLICATE_COLUMN``, true for every duplicate ``key`` and some false positives.

    Unflagged rows can skip a shuffle by that key. Only a short digest of each key is counted,
    eagerly, and repeated digests are broadcast as a Bloom filter of bounded size. A saturated
    filter only adds false positives. If ``df`` is small enough to broadcast, every row is flagged.
    """
    if is_broadcastable(df):
        return df.withColumn(MAYBE_DUPLICATE_COLUMN, F.lit(True))
    hashed_df = df.withColumn(
        "_digest", F.shiftrightunsigned(F.xxhash64(*key), 64 - _DIGEST_BITS)
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_count = max(df.count() // _DIGESTS_PER_TASK + 1, parallelism)
    digest_counts = (
        hashed_df.select("_digest")
        .repartition(partition_count, "_digest")
        .groupBy("_digest")
        .count()
    )
    word_index, bitmask = _get_bloom_position("_digest")
    bloom_filter = materialize(
        digest_counts.filter("count > 1")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    return (
        hashed_df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(
            MAYBE_DUPLICATE_COLUMN,
            bitmask.bitwiseAND(F.col("_bits")).eqNullSafe(bitmask),
        )
        .drop("_digest", "_word", "_bits")
    )


def materialize_or_empty(df: DataFrame) -> DataFrame:
    """Materialize ``df``. If it is empty, let the optimizer eliminate joins against it."""
    materialized_df = materialize(df)
    return materialized_df.limit(0) if materialized_df.isEmpty() else materialized_df


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable as a column of any DataFrame."""
    return df.agg(aggregate).scalar()


def join_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary_df``, which has one row per ``by`` group or a single row."""
    if by:
        return lookup_join(df, summary_df, by)
    summary_struct = summary_df.select(F.struct(*summary_df.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row into a single row. Empty inputs contribute nulls."""
    union_df = union_by_name(dfs)
    return union_df.selectExpr(
        *(f"first({name}, true) AS {name}" for name in union_df.columns)
    )


def null_safe_semi_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with a match in ``lookup_df``, treating null keys as equal."""
    return _null_safe_join(df, lookup_df, on, "left_semi")


def null_safe_anti_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``lookup_df``, treating null keys as equal."""
    return _null_safe_join(df, lookup_df, on, "left_anti")


def _get_bloom_position(digest: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a digest."""
    word_index = F.expr(f"pmod({digest} >> 18, {_BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(f"(1L << int({digest} >> {shift} & 63))" for shift in (0, 6, 12))
    )
    return word_index, bitmask


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    join_condition = " AND ".join(f"candidate.{name} <=> known.{name}" for name in on)
    return df.alias("candidate").join(
        lookup_df.alias("known"), F.expr(join_condition), how
    )
