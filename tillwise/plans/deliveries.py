"""Validate the headers of delivered CSV files (one file per row) and parse them into raw lines.

Column order varies by file, and a malformed line must not affect adjacent lines. Spark's CSV
reader handles neither requirement, so lines and fields are split with column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.csv_fields import split_fields
from tillwise.operators.layout import (
    add_optimizer_barrier,
    repartition_without_coalescing,
)
from tillwise.schemas import RAW_FIELDS, SOURCE_HEADERS

# Lines from files above this size are repartitioned before being split into fields.
LARGE_FILE_BYTES = 4 * 2**20


def with_header_check(deliveries: DataFrame) -> DataFrame:
    """Validate headers, adding ``header``, ``missing_columns``, ``extra_columns`` and ``accepted``."""
    header_line = _extract_header_line(F.col("csv_text"))
    header_columns = F.when(header_line != "", F.split(header_line, ",")).otherwise(
        F.array()
    )
    required_columns = F.lit(list(SOURCE_HEADERS))
    return (
        deliveries.withColumn("header", header_columns)
        .withColumn(
            "missing_columns",
            _format_sorted_names(F.array_except(required_columns, "header")),
        )
        .withColumn(
            "extra_columns",
            _format_sorted_names(F.array_except("header", required_columns)),
        )
        .withColumn("accepted", F.col("missing_columns") == "")
    )


def get_latest_accepted_deliveries(checked_deliveries: DataFrame) -> DataFrame:
    """Return the latest accepted ``delivery_id`` for each ``file_name``."""
    latest_id = F.max(F.struct("received_at", "delivery_id"))["delivery_id"]
    return (
        checked_deliveries.filter("accepted")
        .groupBy("file_name")
        .agg(latest_id.alias("delivery_id"))
    )


def build_header_report(checked_deliveries: DataFrame) -> DataFrame:
    """Report ``with_header_check`` results, flagging each file's latest accepted delivery."""
    current_deliveries = get_latest_accepted_deliveries(checked_deliveries).selectExpr(
        "delivery_id", "true AS is_current"
    )
    return checked_deliveries.join(
        current_deliveries, "delivery_id", "left"
    ).selectExpr(
        "delivery_id",
        "file_name",
        "missing_columns",
        "extra_columns",
        "accepted",
        "is_current IS NOT NULL AS is_current",
    )


def scan_lines(
    deliveries: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse the non-empty data lines of every accepted delivery.

    Each row has ``line_no``, ``line_text`` and, if ``well_formed``, the raw values of the eight
    source fields. Empty fields become null.
    """
    positions = F.array(*(F.array_position("header", name) for name in SOURCE_HEADERS))
    files = (
        add_optimizer_barrier(with_header_check(deliveries), ["header", "accepted"])
        .filter("accepted")
        .select(
            "delivery_id",
            "csv_text",
            F.size("header").alias("width"),
            positions.alias("positions"),
        )
    )
    is_large = F.octet_length("csv_text") > large_file_bytes
    large_file_lines = repartition_without_coalescing(
        _explode_data_lines(files.filter(is_large)), "delivery_id", "index"
    )
    lines = (
        _explode_data_lines(files.filter(~is_large))
        .unionByName(large_file_lines)
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn(
            "well_formed", F.expr("fields IS NOT NULL AND size(fields) = width")
        )
    )
    return lines.selectExpr(
        "delivery_id",
        "index + 1 AS line_no",
        "well_formed",
        *(
            f"IF(well_formed, nullif(fields[positions[{index}] - 1], ''), NULL) AS {name}"
            for index, name in enumerate(RAW_FIELDS)
        ),
        "line_text",
    )


def get_malformed_lines(scanned_lines: DataFrame) -> DataFrame:
    """Return the lines that ``scan_lines`` could not parse, for quarantine."""
    return scanned_lines.filter("NOT well_formed").select(
        "delivery_id", "line_no", "line_text"
    )


def _extract_header_line(text: Column) -> Column:
    """Extract the first line without its BOM. A trailing CR is removed only if followed by LF."""
    line = F.regexp_replace(F.substring_index(text, "\n", 1), r"\A\x{FEFF}", "")
    return F.when(text.contains("\n"), F.regexp_replace(line, r"\r\z", "")).otherwise(
        line
    )


def _explode_data_lines(files: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("csv_text", r"\r?\n")).alias("index", "line_text")
    return (
        files.select("*", lines)
        .drop("csv_text")
        .filter("index > 0 AND line_text != ''")
    )


def _format_sorted_names(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ", ")
