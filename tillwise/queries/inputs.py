"""Readers for common query inputs, supporting every storage layout that the jobs write."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.batch import CLEAN_TABLE, LINES_EXPORT
from tillwise.jobs.incremental import IncrementalStar
from tillwise.jobs.warehouse import PUBLISHED_LOADS_TABLE, read_published
from tillwise.operators.layout import ensure_parallelism
from tillwise.plans import cleaning
from tillwise.schemas import CLEAN_LINES_SCHEMA, FACT_TABLE, STAR_SCHEMAS
from tillwise.sources.exports import read_csv
from tillwise.sources.folders import exists, materialize
from tillwise.sources.tables import Star, read_table, table_path

RAW_TABLE = "invoice_lines"


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return ensure_parallelism(read_table(spark, data_dir, RAW_TABLE), "source_row")


def read_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated lines without filling descriptions. Requires the raw table."""
    return cleaning.deduplicate_lines(read_raw_lines(spark, data_dir))


def read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid lines that may contain duplicates, for queries unaffected by duplicates."""
    return _read_stored_lines(spark, data_dir) or cleaning.get_valid_lines(
        read_raw_lines(spark, data_dir)
    )


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clean lines whose descriptions may be unfilled, for queries unaffected by the fill."""
    return _read_stored_lines(spark, data_dir) or read_distinct_lines(spark, data_dir)


def materialize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the same rows as ``lines``, for queries that scan them several times."""
    if stored_lines := _read_stored_lines(spark, data_dir):
        return materialize(stored_lines)
    return cleaning.materialize_distinct_lines(read_raw_lines(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean lines with missing descriptions filled."""
    return _read_stored_lines(spark, data_dir) or cleaning.clean_lines(
        read_raw_lines(spark, data_dir)
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of delivered CSV files."""
    return ensure_parallelism(
        read_table(spark, data_dir, "invoice_files"), "delivery_id"
    )


def read_star_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a star schema table from Parquet, a published load, an incremental table or CSV."""
    if exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    if not exists(spark, f"{data_dir}/{name}"):
        raise FileNotFoundError(f"No {name} in {data_dir}")
    if exists(spark, f"{data_dir}/{PUBLISHED_LOADS_TABLE}"):
        return read_published(spark, data_dir, name)
    if (
        incremental_table := IncrementalStar(spark, data_dir).tables[name]
    ).part_numbers():
        return incremental_table.read()
    return read_csv(spark, data_dir, name, STAR_SCHEMAS[name], keep_empty=True)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read all four star schema tables."""
    return {name: read_star_table(spark, data_dir, name) for name in STAR_SCHEMAS}


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales line fact table."""
    return read_star_table(spark, data_dir, FACT_TABLE)


def _read_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read clean lines written by a job. Return None if raw lines exist, as they may be newer."""
    if exists(spark, table_path(data_dir, RAW_TABLE)):
        return None
    if exists(spark, table_path(data_dir, CLEAN_TABLE)):
        return read_table(spark, data_dir, CLEAN_TABLE)
    if exists(spark, f"{data_dir}/{LINES_EXPORT}"):
        return read_csv(
            spark, data_dir, LINES_EXPORT, CLEAN_LINES_SCHEMA, keep_empty=True
        )
    raise FileNotFoundError(f"No raw or clean lines in {data_dir}")
