"""Readers and writers for Parquet tables stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import DELIVERIES_SCHEMA, FACT_TABLE, STAR_SCHEMAS

Star = dict[str, DataFrame]
"""The four star schema tables, keyed by the names in ``STAR_SCHEMAS``."""

STAGED_NAMES = {
    "dim_date": "staged_dates",
    "dim_product": "staged_products",
    "dim_customer": "staged_customers",
    FACT_TABLE: "staged_fact",
}

_DECLARED_SCHEMAS = {
    "invoice_files": DELIVERIES_SCHEMA,
    **STAR_SCHEMAS,
    **{STAGED_NAMES[name]: schema for name, schema in STAR_SCHEMAS.items()},
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[name])
        if name in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, overwriting any existing one, and read it back."""
    path = table_path(folder, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the warehouse's star schema tables."""
    return {name: read_table(spark, folder, name) for name in STAR_SCHEMAS}


def read_staged_star(spark: SparkSession, folder: str) -> Star:
    """Read the unvalidated staging tables, keyed by target table name."""
    return {
        name: read_table(spark, folder, staged_name)
        for name, staged_name in STAGED_NAMES.items()
    }
