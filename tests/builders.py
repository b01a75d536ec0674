"""Builders for small test tables, with defaults for any fields a test doesn't specify."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.schemas import (
    DELIVERIES_SCHEMA,
    FACT_TABLE,
    FACT_SALES_LINE_SCHEMA,
    RAW_LINES_SCHEMA,
    STAR_SCHEMAS,
)
from tillwise.sources.tables import STAGED_NAMES, Star, table_path

CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

TABLE_SCHEMAS = {
    "invoice_lines": RAW_LINES_SCHEMA,
    "invoice_files": DELIVERIES_SCHEMA,
    **STAR_SCHEMAS,
    **{STAGED_NAMES[name]: schema for name, schema in STAR_SCHEMAS.items()},
}


def parse_datetime(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def make_raw_line(**overrides) -> dict:
    return {
        "invoiceno": "500",
        "stockcode": "0042",
        "description": "Tin kettle",
        "quantity": "1",
        "invoicedate": "2024-05-06 09:30:00",
        "unitprice": "10",
        "customerid": "7",
        "country": "Vessland",
        "received_at": parse_datetime("2024-05-06 10:00"),
        **overrides,
    }


def make_fact_line(
    invoice="500",
    product="KETTLE",
    quantity=1,
    price="10",
    when="2023-05-06",
    customer=7,
    **overrides,
) -> dict:
    """Build a fact row that follows the business rules, then apply any column ``overrides``."""
    invoice_at = parse_datetime(when)
    is_cancelled = invoice.startswith("C")
    revenue_eligible = not is_cancelled and quantity != 0 and Decimal(price) > 0
    return {
        "invoice_no": invoice,
        "product_code": product,
        "customer_id": customer,
        "date_key": int(f"{invoice_at:%Y%m%d}"),
        "invoice_at": invoice_at,
        "country": "Vessland",
        "quantity": quantity,
        "unit_price_gbp": Decimal(price),
        "line_revenue_gbp": (
            quantity * Decimal(price) if revenue_eligible else Decimal(0)
        ),
        "is_cancelled": is_cancelled,
        "is_return": quantity < 0 and not is_cancelled,
        "revenue_eligible": revenue_eligible,
        **overrides,
    }


def make_date_row(day: date) -> dict:
    return {
        "full_date": day,
        "date_key": int(f"{day:%Y%m%d}"),
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": f"{day:%B}",
        "day_of_week": day.isoweekday(),
        "day_name": f"{day:%A}",
        "is_weekend": day.isoweekday() > 5,
    }


def make_delivery(
    delivery_id: int, file_name: str, csv_text: str | None, received_at="2025-04-01"
) -> dict:
    return {
        "delivery_id": delivery_id,
        "file_name": file_name,
        "received_at": parse_datetime(received_at),
        "csv_text": csv_text,
    }


def add_sequential_ids(rows: Iterable[dict], id_column: str) -> list[dict]:
    """Set ``id_column`` to the 1-based row number in rows that don't already have it."""
    return [
        {id_column: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def make_star_rows(lines: Iterable[dict]) -> dict[str, list[dict]]:
    """Build the fact rows and the dimension rows they reference, keyed by table name."""
    fact_rows = add_sequential_ids(lines, "sale_line_id")
    dates = sorted({line["invoice_at"].date() for line in fact_rows})
    codes = sorted({line["product_code"] for line in fact_rows})
    customer_ids = sorted({line["customer_id"] for line in fact_rows} - {None})
    return {
        "dim_date": [make_date_row(day) for day in dates],
        "dim_product": [
            {"product_code": c, "product_description": f"A {c}"} for c in codes
        ],
        "dim_customer": [{"customer_id": customer} for customer in customer_ids],
        FACT_TABLE: fact_rows,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, add_sequential_ids(rows, "source_row"), RAW_LINES_SCHEMA)


def make_fact_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark, add_sequential_ids(rows, "sale_line_id"), FACT_SALES_LINE_SCHEMA
    )


def make_star_dfs(spark: SparkSession, tables: dict[str, list[dict]]) -> Star:
    return {
        name: make_df(spark, tables[name], schema)
        for name, schema in STAR_SCHEMAS.items()
    }


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
