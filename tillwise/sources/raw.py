"""Readers for raw invoice lines and file deliveries."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.layout import ensure_parallelism
from tillwise.schemas import SOURCE_HEADERS, require_columns
from tillwise.sources.csv_records import (
    MalformedCsvError,
    with_file_positions,
    read_records,
)
from tillwise.sources.folders import qualify_path, exists, glob_paths
from tillwise.sources.tables import table_path, write_table

MALFORMED_LINES = "malformed_lines"

_log = logging.getLogger(__name__)


def read_raw_lines(
    spark: SparkSession,
    source_path: str,
    date_pattern: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read a CSV or Parquet file or folder that has the eight required source columns.

    CSV columns are read as strings to preserve leading zeros in identifiers. All CSV files must
    have the same header; use ``jobs.ingest`` if they differ. Lines with a stray quote or the wrong
    field count are written to the ``malformed_lines`` table in the ``quarantine`` folder. If
    ``quarantine`` is not set, they raise a ``MalformedCsvError`` that names the file.

    ``date_pattern`` is a Spark datetime pattern for non-ISO dates, such as ``M/d/yyyy H:mm``. If
    the source has no ``source_row`` column, rows are numbered by file name and position.
    """
    if not exists(spark, source_path):
        raise FileNotFoundError(f"No source at {source_path}")
    if _is_csv(spark, source_path):
        raw_df, malformed_df = read_records(spark, source_path)
        require_columns(raw_df.columns, SOURCE_HEADERS, "The source")
        _quarantine_malformed(malformed_df, quarantine)
    else:
        raw_df = spark.read.parquet(source_path)
        require_columns(raw_df.columns, SOURCE_HEADERS, "The source")
        raw_df = (
            ensure_parallelism(raw_df, "source_row")
            if _has_source_row(raw_df)
            else with_file_positions(raw_df)
        )
    if date_pattern:
        raw_df = raw_df.withColumn(
            "InvoiceDate", _normalize_dates_to_iso("InvoiceDate", date_pattern)
        )
    source_row = F.col("source_row" if _has_source_row(raw_df) else "_position").cast(
        "bigint"
    )
    return raw_df.withColumn("source_row", source_row).drop(
        "_file", "_row_in_file", "_position"
    )


def read_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """Read each file under ``inbox`` as one delivery. ``received_at`` is its UTC modification time.

    ``file_name`` is the path relative to ``inbox``, so names can repeat across subfolders.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(inbox)
    )
    path = F.col("path")
    prefix = qualify_path(spark, inbox).rstrip("/") + "/"
    relative_path = F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    )
    return files_df.withColumn("file_name", relative_path.otherwise(path)).selectExpr(
        "xxhash64(path, modificationTime) AS delivery_id",
        "file_name",
        "TIMESTAMP_NTZ '1970-01-01' + unix_millis(modificationTime) * INTERVAL '0.001' SECOND"
        " AS received_at",
        "make_valid_utf8(CAST(content AS string)) AS csv_text",
    )


def _quarantine_malformed(malformed_df: DataFrame, quarantine: str | None) -> None:
    if quarantine:
        if count := write_table(malformed_df, quarantine, MALFORMED_LINES).count():
            path = table_path(quarantine, MALFORMED_LINES)
            _log.warning("%d malformed lines were set aside in %s", count, path)
    elif first_row := malformed_df.orderBy("file", "line_no").first():
        raise MalformedCsvError(
            f"Line {first_row.line_no} of {first_row.file} is malformed"
        )


def _normalize_dates_to_iso(column: str, pattern: str) -> Column:
    """Convert dates matching ``pattern`` to ISO format, leaving other values unchanged.

    Uses ``from_csv``, the only lenient parser that accepts a pattern without applying a time zone.
    """
    options = {"timestampNTZFormat": pattern, "sep": "\x01"}
    parsed = F.from_csv(F.trim(column), "moment timestamp_ntz", options)["moment"]
    return F.coalesce(parsed.cast("string"), column)


def _is_csv(spark: SparkSession, source_path: str) -> bool:
    basename = source_path.rstrip("/").rpartition("/")[2]
    return ".csv" in basename.lower() or bool(
        glob_paths(spark, f"{source_path}/*.[cC][sS][vV]*")
    )


def _has_source_row(raw_df: DataFrame) -> bool:
    return "source_row" in map(str.lower, raw_df.columns)
