"""CSV exports and JSON reports for downstream tools. Each export is a folder of part files."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.csv_fields import has_unpaired_quote
from tillwise.operators.layout import is_broadcastable, quoted
from tillwise.schemas import (
    TIMESTAMP_NTZ,
    STAR_SCHEMAS,
    TEXT,
    require_columns,
    build_schema,
)
from tillwise.session import get_conf_bytes, run_concurrently
from tillwise.sources.folders import get_size_bytes, exists
from tillwise.sources.tables import Star

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    order: Sequence[Column | str] = (),
    keep_empty: bool = False,
) -> None:
    """Write ``df`` as CSV to ``folder/name``, overwriting any existing export.

    Nulls and empty strings are both written as empty fields, unless ``keep_empty`` is set, which
    quotes empty strings. If ``order`` is given, reading the part files in ascending file name
    order yields globally sorted rows.
    """
    export_df = _sort_for_export(df, order) if order else df
    # Unlike a format pattern, a cast includes fractional seconds only when they are nonzero.
    string_columns = {
        field.name: F.col(quoted(field.name)).cast("string")
        for field in df.schema
        if field.dataType == TIMESTAMP_NTZ
    }
    empty_value = '""' if keep_empty else ""
    if len(df.columns) == 1:
        # With a single column, an empty field would be a blank line that readers skip, so quote it.
        [column] = df.columns
        string_columns = {column: F.concat_ws("", quoted(column))}
        empty_value = '""'
    export_df.withColumns(string_columns).write.options(**CSV_DIALECT).csv(
        f"{folder}/{name}", mode="overwrite", emptyValue=empty_value
    )


def read_csv(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the CSV export at ``folder/name`` using ``schema``, matching columns by name.

    Missing columns fail immediately. Type mismatches and inconsistent part file headers fail
    lazily, when the rows are read. With ``keep_empty``, a quoted empty field is read as an empty
    string. Large files are split across tasks unless they contain multiline fields.
    """
    path = f"{folder}/{name}"
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    require_columns(header, schema.names, f"Export {name}")
    types = {field.name.lower(): field.dataType for field in schema}
    file_schema = build_schema(
        **{column: types.get(column.lower(), TEXT) for column in header}
    )
    # Spark reads an unquoted empty field as this sentinel, and any field equal to it as null.
    null_sentinel = uuid.uuid4().hex if keep_empty and TEXT in types.values() else ""

    def scan_csv(multi_line: bool) -> DataFrame:
        reader = spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
        return reader.csv(
            path, schema=file_schema, multiLine=multi_line, nullValue=null_sentinel
        )

    split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    if get_size_bytes(spark, path) <= split_bytes:
        return scan_csv(multi_line=True).select(*schema.names)
    file_name = F.col("_metadata.file_name")
    is_large = F.col("_metadata.file_size") > split_bytes
    unpaired_quotes_df = spark.read.text(path).filter(
        is_large & has_unpaired_quote(F.col("value"))
    )
    multiline_files = [
        row[0] for row in unpaired_quotes_df.select(file_name).distinct().collect()
    ]  # One row per file.
    is_splittable = is_large & ~file_name.isin(multiline_files)
    splittable_df = (
        scan_csv(multi_line=False).filter(is_splittable).select(*schema.names)
    )
    return splittable_df.union(
        scan_csv(multi_line=True).filter(~is_splittable).select(*schema.names)
    )


def read_star_export(
    spark: SparkSession, folder: str, keep_empty: bool = False
) -> Star:
    """Read the four star schema CSV exports. Raises an error listing any that are missing."""
    missing_tables = [
        name for name in STAR_SCHEMAS if not exists(spark, f"{folder}/{name}")
    ]
    if missing_tables:
        raise FileNotFoundError(f"No export of {', '.join(missing_tables)} in {folder}")
    reads = (
        partial(read_csv, spark, folder, *table, keep_empty)
        for table in STAR_SCHEMAS.items()
    )
    return dict(zip(STAR_SCHEMAS, run_concurrently(spark, reads)))


def write_report(report_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a single-row report as a JSON object, including null fields, and read it back."""
    report_df.coalesce(1).write.options(
        ignoreNullFields=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss"
    ).json(f"{folder}/{name}", mode="overwrite")
    return read_report(report_df.sparkSession, folder, name, report_df.schema)


def read_report(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read the fields in ``schema`` from a JSON report."""
    return spark.read.json(f"{folder}/{name}", schema=schema, mode="FAILFAST")


def _sort_for_export(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally. Small tables use one partition to skip sampling for range partitioning."""
    if is_broadcastable(df):
        return df.repartition(1).sortWithinPartitions(*order)
    return df.orderBy(*order)
