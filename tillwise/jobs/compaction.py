"""Append-only fact table with small-file compaction by month.

Each compaction writes data files to its own directory, followed by a manifest of the files they
replace. It is committed only once the manifest is complete, so readers always see each line
exactly once and an interrupted compaction is safe to rerun.
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_day, truncate_to_month
from tillwise.functions.money import total
from tillwise.schemas import FACT_SALES_LINE_SCHEMA
from tillwise.sources.folders import (
    TrackedParquetWriter,
    glob_paths,
    materialize,
    temporary_tables,
)
from tillwise.sources.parts import PART_COLUMN, STATIC_OVERWRITE_OPTIONS, AppendTable

# Captures a file's path relative to the table root, which stays valid if the table is moved.
_RELATIVE_PATH_PATTERN = rf".*/((?:{PART_COLUMN}|compaction)=\d+/.*)"


@dataclass(frozen=True)
class CompactionResult:
    """The compacted months and the replaced files left for the caller to delete."""

    months: list[date]
    expired_files: list[str]


class FactTable:
    """Fact table at ``path`` containing all loads, read from compacted files where available.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._loads = AppendTable(spark, path, FACT_SALES_LINE_SCHEMA)
        self._own_files = TrackedParquetWriter(spark)

    def part_numbers(self) -> list[int]:
        """Return the part numbers of committed loads."""
        return self._loads.part_numbers()

    def append(self, lines: DataFrame, by_day: bool = False) -> None:
        """Append ``lines`` as the next load, optionally partitioned by day."""
        lines = lines.select(*FACT_SALES_LINE_SCHEMA.names)
        if by_day:
            lines = lines.withColumn("day", truncate_to_day("invoice_at")).hint(
                "rebalance", "day"
            )
        writer = lines.write.options(**STATIC_OVERWRITE_OPTIONS).partitionBy(
            ["day"] if by_day else []
        )
        self._own_files.write(
            writer, self._loads.part_path(self._loads.next_part_number())
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        compaction_ids = self._compactions()
        data_dirs = [
            *map(self._loads.part_path, self.part_numbers()),
            *map(self._merged, compaction_ids),
        ]
        all_lines = self._scan(data_dirs)
        if not compaction_ids:
            return all_lines
        manifest_rows = self.spark.read.text(
            [self._replaced(compaction_id) for compaction_id in compaction_ids]
        ).collect()
        active_files = set(map(_to_relative_path, all_lines.inputFiles())) - {
            row.value for row in manifest_rows
        }
        return self._scan([f"{self.path}/{file}" for file in sorted(active_files)])

    def months(self) -> DataFrame:
        """Return line count, revenue, file count and max lines and months per file, by month."""
        return _summarize_files_by_month(self._files())

    @temporary_tables()
    def compact(self, max_lines: int = 1_000_000) -> CompactionResult:
        """Compact the table into single-month files of at most ``max_lines`` rows.

        Months that already have such files, and no more than twice the minimum file count, are
        skipped. Replaced files are never read again. Those written by this instance are deleted;
        it does not own the others, so they are returned for the caller to delete.
        """
        file_stats = materialize(self._files())
        target_file_counts = dict(
            _summarize_files_by_month(file_stats)
            .withColumn("fewest", F.ceil(F.col("line_count") / max_lines))
            .filter(
                f"file_count > 2 * fewest OR most_lines > {max_lines:d} OR most_months > 1"
            )
            .select("month", "fewest")
            .collect()  # One row per month.
        )
        if not target_file_counts:
            return CompactionResult([], [])
        replaced_files = (
            file_stats.filter(F.col("month").isin(*target_file_counts))
            .select("file")
            .distinct()
        )
        paths = [
            f"{self.path}/{row.file}" for row in replaced_files.collect()
        ]  # One row per file.
        compaction_id = max(self._compactions(), default=-1) + 1
        self._merge(
            self._scan(paths),
            target_file_counts,
            max_lines,
            self._merged(compaction_id),
        )
        self._publish(replaced_files, compaction_id)
        return CompactionResult(
            sorted(target_file_counts), self._own_files.remove(paths)
        )

    def _merge(
        self,
        lines: DataFrame,
        target_file_counts: dict[date, int],
        max_lines: int,
        output_dir: str,
    ) -> None:
        """Rewrite each month with one hash bucket per target file. A task may add an extra file."""
        months = F.lit(list(target_file_counts))
        counts = F.lit(list(target_file_counts.values()))
        num_buckets = F.map_from_arrays(months, counts)[F.col("month")]
        writer = (
            lines.withColumn("month", truncate_to_month("invoice_at"))
            .repartition("month", F.pmod(F.xxhash64("sale_line_id"), num_buckets))
            .sortWithinPartitions("month", "invoice_at", "sale_line_id")
            .write.options(**STATIC_OVERWRITE_OPTIONS, maxRecordsPerFile=max_lines)
        )
        self._own_files.write(writer.partitionBy("month"), output_dir)

    def _publish(self, replaced_files: DataFrame, compaction_id: int) -> None:
        replaced_files.write.options(**STATIC_OVERWRITE_OPTIONS).mode("overwrite").text(
            self._replaced(compaction_id)
        )

    def _files(self) -> DataFrame:
        relative_path = F.regexp_extract(
            "_metadata.file_path", _RELATIVE_PATH_PATTERN, 1
        ).alias("file")
        by_file_month = self.read().groupBy(
            relative_path, truncate_to_month("invoice_at").alias("month")
        )
        return by_file_month.agg(
            F.count("*").alias("lines"), total("line_revenue_gbp").alias("revenue")
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(FACT_SALES_LINE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _compactions(self) -> list[int]:
        success_markers = glob_paths(self.spark, f"{self._replaced('*')}/_SUCCESS")
        return [
            int(marker.split("/")[-3].removeprefix("compaction="))
            for marker in success_markers
        ]

    def _merged(self, compaction_id: int) -> str:
        return f"{self.path}/compaction={compaction_id}/lines"

    def _replaced(self, compaction_id: int | str) -> str:
        return f"{self.path}/compaction={compaction_id}/replaced"


def _summarize_files_by_month(file_stats: DataFrame) -> DataFrame:
    return (
        file_stats.withColumn("months", F.count("*").over(Window.partitionBy("file")))
        .groupBy("month")
        .agg(
            F.sum("lines").alias("line_count"),
            total("revenue").alias("revenue_gbp"),
            F.count("*").alias("file_count"),
            F.max("lines").alias("most_lines"),
            F.max("months").alias("most_months"),
        )
    )


def _to_relative_path(address: str) -> str:
    return re.fullmatch(_RELATIVE_PATH_PATTERN, address)[1]
