"""Incremental Parquet tables stored as numbered parts, which make writes idempotent.

Each load or micro-batch writes the part with its own number. Readers only see committed parts
(those with a ``_SUCCESS`` marker), and a retry overwrites its own part, so no rows are lost or
duplicated. Concurrent writers are not supported.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.schemas import BIGINT, extend_schema
from tillwise.sources.folders import is_complete, glob_paths

PART_COLUMN = "part_no"

# Always overwrite the whole folder and write a _SUCCESS marker, regardless of session settings.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class AppendTable:
    """An append-only table, read as the union of its committed parts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def part_numbers(self, before: int | None = None) -> list[int]:
        """Return the sorted committed part numbers, optionally only those below ``before``."""
        markers = glob_paths(self.spark, f"{self.path}/{PART_COLUMN}=*/_SUCCESS")
        part_nos = sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [part_no for part_no in part_nos if before is None or part_no < before]

    def next_part_number(self) -> int:
        """Return the last committed part number plus one, or 0 if there are no parts."""
        return max(self.part_numbers(), default=-1) + 1

    def write_part(self, part_no: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as part ``part_no`` and read it back."""
        writer = df.select(*self.schema.names).write.options(**STATIC_OVERWRITE_OPTIONS)
        writer.parquet(
            self.part_path(part_no), mode="overwrite", partitionBy=self.partition_by
        )
        return self.read_parts([part_no]).drop(PART_COLUMN)

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next part."""
        self.write_part(self.next_part_number(), df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to part ``before``."""
        return self.read_parts(self.part_numbers(before)).drop(PART_COLUMN)

    def read_parts(self, part_nos: Sequence[int]) -> DataFrame:
        """Read the given parts, including the part number column."""
        reader = self.spark.read.schema(
            extend_schema(self.schema, **{PART_COLUMN: BIGINT})
        )
        if part_nos:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self.part_path, part_nos)).select(
            *self.schema.names, PART_COLUMN
        )

    def part_path(self, part_no: int) -> str:
        """Return the path of a part's folder."""
        return f"{self.path}/{PART_COLUMN}={part_no}"


class StreamTable:
    """An append-only table with tiered compaction, for micro-batches numbered consecutively from 0.

    Every ``fan_in`` parts in a tier are compacted into one part in the next tier. Readers open only
    a few dozen folders even for a long-running stream, and each row is rewritten once per tier.
    Compacted files are sorted by ``order``. Parts can be expired once they have been compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str],
        partition_by: Sequence[str] = (),
        fan_in: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = list(order)
        self.partition_by = list(partition_by)
        self.fan_in = fan_in

    def write_part(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a micro-batch and read it back. Only earlier batches are compacted."""
        span = self.fan_in
        while batch_no and batch_no % span == 0:
            if not is_complete(self.spark, self._folder(batch_no - span, span)):
                merged_df = self._scan(self._cover(batch_no - span, batch_no, span))
                order = [*self.partition_by, *self.order]
                sorted_df = merged_df.repartitionByRange(*order).sortWithinPartitions(
                    *order
                )
                self._tier(span).write_part(batch_no - span, sorted_df)
            span *= self.fan_in
        return self._tier(1).write_part(batch_no, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        stop = self._tier(1).next_part_number() if before is None else before
        span = 1
        while span * self.fan_in <= stop:
            span *= self.fan_in
        return self._scan(self._cover(0, stop, span))

    def _cover(self, start: int, stop: int, span: int) -> list[str]:
        """Return the fewest committed folders that cover batches ``[start, stop)``.

        Each folder holds at most ``span`` batches.
        """
        folders = []
        for first_batch in range(start, stop, span):
            if first_batch + span <= stop and is_complete(
                self.spark, self._folder(first_batch, span)
            ):
                folders.append(self._folder(first_batch, span))
            elif span > 1:
                folders += self._cover(
                    first_batch, min(first_batch + span, stop), span // self.fan_in
                )
        return folders

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _tier(self, span: int) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/span={span}", self.schema, self.partition_by
        )

    def _folder(self, first_batch: int, span: int) -> str:
        return self._tier(span).part_path(first_batch)


class KeyedTable:
    """A merge-on-read table with one row per key, whose parts hold the changed rows.

    A full snapshot is written every ``snapshot_every`` parts, so readers merge at most that many.
    Parts older than the latest snapshot are no longer read and can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self.parts = AppendTable(spark, path, schema)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def upsert(self, part_no: int, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key, as part ``part_no``."""
        if part_no % self.snapshot_every == 0 and self._since_snapshot(before=part_no):
            versioned_df = updates_df.select(
                *self.parts.schema.names, F.lit(part_no).alias(PART_COLUMN)
            )
            updates_df = self._latest(
                self._versions(before=part_no).unionByName(versioned_df)
            )
        self.parts.write_part(part_no, updates_df)

    def add(self, part_no: int, increments_df: DataFrame) -> None:
        """Add ``increments_df`` to the stored totals as part ``part_no``. Keys may repeat."""
        sums = [
            F.coalesce(F.sum(field.name), F.lit(0))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.parts.schema
            if field.name not in self.key
        ]
        self.combine(part_no, increments_df, sums)

    def combine(
        self, part_no: int, df: DataFrame, aggregates: Sequence[Column]
    ) -> None:
        """Aggregate ``df`` with the stored row for each key and upsert it as part ``part_no``."""
        incoming_df = df.groupBy(*self.key).agg(*aggregates)
        existing_df = self._latest(
            self._versions(before=part_no).join(incoming_df, self.key, "left_semi")
        )
        self.upsert(
            part_no,
            existing_df.unionByName(incoming_df).groupBy(*self.key).agg(*aggregates),
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as the next snapshot."""
        next_snapshot_index = math.ceil(
            self.parts.next_part_number() / self.snapshot_every
        )
        self.parts.write_part(next_snapshot_index * self.snapshot_every, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to part ``before``."""
        return self._latest(self._versions(before))

    def _versions(self, before: int | None) -> DataFrame:
        return self.parts.read_parts(self._since_snapshot(before))

    def _since_snapshot(self, before: int | None) -> list[int]:
        """Return the part numbers back to the latest snapshot, without visiting older parts."""
        part_nos = []
        for part_no in reversed(
            range(self.parts.next_part_number() if before is None else before)
        ):
            if is_complete(self.parts.spark, self.parts.part_path(part_no)):
                part_nos.append(part_no)
                if part_no % self.snapshot_every == 0:
                    break
        return part_nos

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(PART_COLUMN))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .select(*self.parts.schema.names)
        )
