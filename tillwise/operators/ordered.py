"""Running aggregates and row numbers over windows too large for one task.

A plain window sends a whole group to one task. Here the rows are partitioned into contiguous ranges
of about equal size, regardless of group boundaries. Each range runs its own window, and a group
that spans ranges carries over the partial aggregates of its earlier ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.operators.layout import is_broadcastable, quoted
from tillwise.sources.folders import materialize

_RANGE_COLUMN = "_range"
_BLOCK_BITS = 12  # A block's bitmap has up to 64 words of 64 bits.
_MOST_BROADCAST_BLOCKS = 100_000  # About 70 MB of bitmaps.


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the current and preceding rows, or over the whole group."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False


def running_sum(value: Column | str) -> WindowAggregate:
    """Define the cumulative sum of a non-null value, including the current row."""
    return WindowAggregate(
        value, F.sum, lambda carry, local: F.coalesce(carry + local, local)
    )


def running_max(value: Column | str) -> WindowAggregate:
    """Define the cumulative maximum of non-null values, including the current row."""
    return WindowAggregate(value, F.max, F.greatest)


def group_sum(value: Column | str) -> WindowAggregate:
    """Define the sum of a value over each row's whole group."""
    return WindowAggregate(value, F.sum, F.coalesce, whole_group=True)


@dataclass(frozen=True)
class SortedRanges:
    """A DataFrame range-partitioned on ``by``, then ``order``."""

    ranged: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]
    range_count: int
    is_shuffled: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
    ) -> "SortedRanges":
        """Eagerly range-partition ``df``. The sort key should have few ties, as ties share a range.

        Range boundaries are sampled, so the result is materialized to keep them stable downstream.
        A broadcastable input becomes a single range, with no sampling or materialization.
        """
        if is_broadcastable(df):
            single_range = df.repartition(1).withColumn(
                _RANGE_COLUMN, F.spark_partition_id()
            )
            return cls(single_range, by, order, range_count=1, is_shuffled=True)
        ranged = materialize(
            df.repartitionByRange(*by, *order).withColumn(
                _RANGE_COLUMN, F.spark_partition_id()
            )
        )
        return cls(ranged, by, order, range_count=len(ranged.inputFiles()))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.ranged.drop(_RANGE_COLUMN)

    def with_columns(self, **columns: WindowAggregate) -> "SortedRanges":
        """Add window aggregates as new columns. Chained calls may reference them."""
        range_window = Window.partitionBy(*self.by, _RANGE_COLUMN).orderBy(*self.order)
        local_aggregates = {
            name: spec.aggregate(spec.value).over(
                _apply_window_frame(range_window, spec, Window.currentRow)
            )
            for name, spec in columns.items()
        }
        # One task per range: hash partitioning would distribute so few keys unevenly.
        shuffled = self.ranged.repartitionById(max(self.range_count, 1), _RANGE_COLUMN)
        ranged = (self.ranged if self.is_shuffled else shuffled).withColumns(
            local_aggregates
        )
        if self.range_count > 1:
            ranged = self._with_carries(ranged, columns)
        return replace(self, ranged=ranged, is_shuffled=True)

    def _with_carries(
        self, ranged: DataFrame, columns: dict[str, WindowAggregate]
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.by).orderBy(_RANGE_COLUMN)
        spans_ranges = F.coalesce(
            F.lag(_RANGE_COLUMN).over(group_window),
            F.lead(_RANGE_COLUMN).over(group_window),
        ).isNotNull()
        carry_columns = [
            spec.aggregate(name)
            .over(_apply_window_frame(group_window, spec, -1))
            .alias(name)
            for name, spec in columns.items()
        ]
        join_key = F.struct(*self.by, _RANGE_COLUMN)
        carries = (
            self.ranged.groupBy(*self.by, _RANGE_COLUMN)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in columns.items()
                )
            )
            .select(
                join_key.alias("_piece"),
                F.struct(*carry_columns).alias("_carry"),
                spans_ranges.alias("_cut"),
            )
            .filter("_cut")
        )
        combined = {
            name: spec.combine(F.col("_carry")[name], F.col(name))
            for name, spec in columns.items()
        }
        # At most two rows per range are broadcast: only its first and last group can span ranges.
        return (
            ranged.join(F.broadcast(carries), join_key == F.col("_piece"), "left")
            .withColumns(combined)
            .drop(*carries.columns)
        )


def ordinal_block(ordinal: str) -> Column:
    """Return the ``_block`` ID that ``assign_row_numbers`` uses to group adjacent ordinals."""
    return F.shiftright(ordinal, _BLOCK_BITS).alias("_block")


def assign_row_numbers(
    df: DataFrame,
    ordinal: str,
    name: str,
    after: int = 0,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers from ``after + 1``, ordered by a unique integer column.

    Rows are numbered within blocks, so only the block sizes have to be sorted. ``sizes`` may supply
    the ``count`` of each ``ordinal_block``. Each row's rank is looked up in a bitmap of its block's
    ordinals, which avoids shuffling the rows. If the bitmaps are too large to broadcast, the rows
    are shuffled by block instead. ``df`` is read several times and should be materialized.
    """
    blocked_df = df.select("*", ordinal_block(ordinal))
    offsets = (
        SortedRanges.of(
            blocked_df.groupBy("_block").count() if sizes is None else sizes, ["_block"]
        )
        .with_columns(through=running_sum("count"))
        .rows.selectExpr("_block", "count AS _size", "through - count AS _offset")
    )
    if blocks := _with_bitmaps(offsets, blocked_df, ordinal):
        word_index = _count_bits_below_sql("_used", f"{quoted(ordinal)} >> 6")
        rank_in_block = F.expr(
            f"_before[{word_index}] + {_count_bits_below_sql(f'_words[{word_index}]', quoted(ordinal))} + 1"
        )
        ranked_df = blocked_df.join(F.broadcast(blocks), "_block").withColumn(
            name, rank_in_block
        )
    else:
        blocks = offsets
        rank_in_block = F.row_number().over(
            Window.partitionBy("_block").orderBy(ordinal)
        )
        ranked_df = blocked_df.withColumn(name, rank_in_block).join(blocks, "_block")
    return ranked_df.withColumn(name, F.col(name) + F.col("_offset") + after).drop(
        *blocks.columns
    )


def _with_bitmaps(blocks: DataFrame, df: DataFrame, ordinal: str) -> DataFrame | None:
    """Add each block's non-empty ``_words``, their occupancy mask, and the row count before each.

    Returns None if ``df`` is too small to benefit, there are too many blocks, or the ordinals are
    not unique.
    """
    if is_broadcastable(df) or blocks.count() > _MOST_BROADCAST_BLOCKS:
        return None
    block_window = Window.partitionBy("_block").orderBy("word")
    preceding_count = F.sum(F.bit_count("bits")).over(block_window) - F.bit_count(
        "bits"
    )
    words = F.sort_array(F.collect_list(F.struct("word", "bits", "before")))
    bitmaps = materialize(
        df.groupBy("_block", F.expr(f"int({quoted(ordinal)} >> 6 & 63)").alias("word"))
        .agg(F.expr(f"bit_or(1L << int({quoted(ordinal)} & 63)) AS bits"))
        .withColumn("before", preceding_count.cast("short"))
        .groupBy("_block")
        .agg(
            F.expr("bit_or(1L << word) AS _used"),
            words["bits"].alias("_words"),
            words["before"].alias("_before"),
        )
        .join(blocks, "_block", "right")
    )
    distinct_count = F.expr(
        "element_at(_before, -1) + bit_count(element_at(_words, -1))"
    )
    return (
        bitmaps
        if bitmaps.filter(~distinct_count.eqNullSafe(F.col("_size"))).isEmpty()
        else None
    )


def _count_bits_below_sql(word: str, position: str) -> str:
    """Build SQL that counts the set bits of ``word`` below bit ``position`` modulo 64."""
    return f"bit_count({word} & ~(-1L << int({position} & 63)))"


def _apply_window_frame(
    window: WindowSpec, spec: WindowAggregate, end_offset: int
) -> WindowSpec:
    frame_end = Window.unboundedFollowing if spec.whole_group else end_offset
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
