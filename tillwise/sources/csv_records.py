"""Parallel CSV reader that supports multiline records and reports malformed lines.

Spark's multiline reader uses one task per file, and a single stray quote makes it consume the
following lines. This reader splits files by line instead. The few lines with an unpaired quote are
then paired and merged with the lines between them, but only if the result is a well-formed record.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.csv_fields import (
    has_unpaired_quote,
    may_end_multiline_record,
    may_start_multiline_record,
    split_fields,
)
from tillwise.operators.joins import materialize_or_empty
from tillwise.operators.layout import add_optimizer_barrier, ensure_parallelism
from tillwise.operators.ordered import SortedRanges, running_sum
from tillwise.sources.folders import materialize

# A quote that is not closed within this many lines is treated as a stray quote.
MAX_RECORD_LINES = 10_000


class MalformedCsvError(ValueError):
    """Raised when CSV input has malformed lines or inconsistent headers."""


class CsvRecords(NamedTuple):
    """Parsed ``rows``, with string columns named after the header, and ``malformed`` lines.

    Each row includes ``_position``, its line position across all files. A malformed line has a
    misplaced quote or the wrong field count, and includes ``file``, ``line_no`` and ``line_text``.
    """

    rows: DataFrame
    malformed: DataFrame


def read_records(spark: SparkSession, source_path: str) -> CsvRecords:
    """Read CSV files with a common header. Empty fields become null and empty lines are skipped."""
    text_df = spark.read.text(source_path, lineSep="\n").select(
        F.make_valid_utf8("value").alias("line")
    )
    lines_df = with_file_positions(text_df, header_rows=1)
    header = _get_common_header(lines_df)
    body_df = lines_df.filter("_row_in_file > 1")
    records_df = _parse_record_fields(body_df).filter("record != ''")
    candidates_df = materialize_or_empty(
        _parse_record_fields(_merge_multiline_records(body_df)).filter(
            F.size("fields") == len(header)
        )
    )
    # A line that ends one multiline record cannot also start another.
    multiline_df = candidates_df.join(
        candidates_df.selectExpr("last AS _position"), "_position", "left_anti"
    )
    merged_positions_df = multiline_df.selectExpr(
        "explode(sequence(_position, last)) AS _position"
    )
    single_line_df = add_optimizer_barrier(
        records_df.join(merged_positions_df, "_position", "left_anti"), ["fields"]
    )
    is_well_formed = F.size("fields").eqNullSafe(len(header))
    fields = (
        F.expr(f"nullif(fields[{i}], '')").alias(name) for i, name in enumerate(header)
    )
    valid_df = single_line_df.filter(is_well_formed).unionByName(
        multiline_df, allowMissingColumns=True
    )
    malformed_df = single_line_df.filter(~is_well_formed).select(
        "_file", "_row_in_file", "record"
    )
    return CsvRecords(
        valid_df.select(*fields, "_position"),
        malformed_df.toDF("file", "line_no", "line_text"),
    )


def with_file_positions(scan_df: DataFrame, header_rows: int = 0) -> DataFrame:
    """Add ``_file``, ``_row_in_file`` and a global ``_position`` to each row of a file scan.

    ``_position`` excludes each file's ``header_rows``. IDs are consecutive within a file split, so
    only the splits need sorting.
    """
    split_key = ["_file", "_start"]
    indexed_df = materialize(
        scan_df.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _id",
        )
    )
    split_sizes_df = indexed_df.groupBy(*split_key).agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets_df = materialize(
        SortedRanges.of(split_sizes_df, split_key)
        .with_columns(
            through=running_sum(F.expr(f"size - IF(_start = 0, {header_rows}, 0)"))
        )
        .rows.selectExpr(
            *split_key,
            "through - last_id AS _position",
            "sum(size) OVER (PARTITION BY _file ORDER BY _start) - last_id AS _row_in_file",
        )
    )
    position_columns = {
        name: F.col("_id") + F.col(name) for name in ("_position", "_row_in_file")
    }
    return (
        ensure_parallelism(indexed_df, "_id")
        .join(offsets_df, split_key)
        .withColumns(position_columns)
        .drop("_start", "_id")
    )


def _get_common_header(lines_df: DataFrame) -> list[str]:
    line_without_bom = F.regexp_replace("line", r"\A\x{FEFF}", "")
    headers_df = _parse_record_fields(
        lines_df.filter("_row_in_file = 1").withColumn("line", line_without_bom)
    )
    headers = (
        headers_df.groupBy("fields")
        .agg(F.min("_file").alias("file"))
        .sort("file")
        .take(2)
    )
    if len(headers) > 1:
        raise MalformedCsvError(
            f"{headers[0].file} and {headers[1].file} differ in their headers"
        )
    return (headers and headers[0].fields) or []


def _parse_record_fields(lines_df: DataFrame) -> DataFrame:
    line = F.col("line")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return lines_df.withColumn("record", record).withColumn(
        "fields", split_fields(F.col("record"))
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines from each opening quote to its closing line (``last``) into one row."""
    line = F.col("line")
    end_position = F.when(may_end_multiline_record(line), F.col("_position"))
    record_positions_df = materialize_or_empty(
        lines_df.filter(has_unpaired_quote(line))
        .select(
            "_file",
            "_position",
            may_start_multiline_record(line).alias("opens"),
            end_position.alias("closes"),
        )
        .withColumn(
            "last",
            F.lead("closes").over(Window.partitionBy("_file").orderBy("_position")),
        )
        .filter(f"opens AND last - _position < {MAX_RECORD_LINES}")
        .selectExpr(
            "_position AS first",
            "last",
            "explode(sequence(_position, last)) AS _position",
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("_position", "line")))["line"]
    return (
        lines_df.join(record_positions_df, "_position")
        .groupBy("first", "last")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
        .withColumnRenamed("first", "_position")
    )
