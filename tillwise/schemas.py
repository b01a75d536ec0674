"""Schemas of the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 4)
TOTAL = DecimalType(38, 4)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` if required columns are missing, listing them in sorted order.

    Column names are matched case-insensitively, as in Spark.
    """
    available_lower = {name.lower() for name in available}
    missing = sorted(name for name in required if name.lower() not in available_lower)
    if missing:
        raise MissingColumnsError(f"{source_name} lacks columns: {', '.join(missing)}")


# Maps source file headers to normalized column names.
SOURCE_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_at",
    "UnitPrice": "unit_price_gbp",
    "CustomerID": "customer_id",
    "Country": "country",
}
RAW_FIELDS = tuple(header.lower() for header in SOURCE_HEADERS)
LINE_FIELDS = tuple(SOURCE_HEADERS.values())
OPTIONAL_FIELDS = ("description", "customer_id")
REQUIRED_FIELDS = tuple(name for name in LINE_FIELDS if name not in OPTIONAL_FIELDS)

# Ingestion metadata: where and when a raw row was read. These are not attributes of the sale.
INGESTION_FIELDS = ("source_row", "received_at")

RAW_FIELD_TYPES = dict.fromkeys(RAW_FIELDS, TEXT)
RAW_LINES_SCHEMA = build_schema(
    source_row=BIGINT, **RAW_FIELD_TYPES, received_at=TIMESTAMP_NTZ
)
DELIVERIES_SCHEMA = build_schema(
    delivery_id=BIGINT, file_name=TEXT, received_at=TIMESTAMP_NTZ, csv_text=TEXT
)

CLASSIFIED_LINES_SCHEMA = build_schema(
    invoice_no=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=INT,
    invoice_at=TIMESTAMP_NTZ,
    unit_price_gbp=AMOUNT,
    customer_id=BIGINT,
    country=TEXT,
    is_cancelled=BOOLEAN,
    is_return=BOOLEAN,
    revenue_eligible=BOOLEAN,
    line_revenue_gbp=AMOUNT,
)
CLEAN_LINES_SCHEMA = StructType(
    [StructField("source_row", BIGINT), *CLASSIFIED_LINES_SCHEMA]
)

DIM_DATE_SCHEMA = build_schema(
    full_date=DATE,
    date_key=BIGINT,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=TEXT,
    day_of_week=INT,
    day_name=TEXT,
    is_weekend=BOOLEAN,
)
DIM_PRODUCT_SCHEMA = build_schema(product_code=TEXT, product_description=TEXT)
DIM_CUSTOMER_SCHEMA = build_schema(customer_id=BIGINT)
FACT_SALES_LINE_SCHEMA = build_schema(
    sale_line_id=BIGINT,
    invoice_no=TEXT,
    product_code=TEXT,
    customer_id=BIGINT,
    date_key=BIGINT,
    invoice_at=TIMESTAMP_NTZ,
    country=TEXT,
    quantity=INT,
    unit_price_gbp=AMOUNT,
    line_revenue_gbp=AMOUNT,
    is_cancelled=BOOLEAN,
    is_return=BOOLEAN,
    revenue_eligible=BOOLEAN,
)

FACT_TABLE = "fact_sales_line"

# Star schema tables in load order: dimensions come before the fact table that references them.
STAR_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    FACT_TABLE: FACT_SALES_LINE_SCHEMA,
}
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_code",
    "dim_customer": "customer_id",
}
PRIMARY_KEYS = {**DIMENSION_KEYS, FACT_TABLE: "sale_line_id"}

# Star schema constraints in addition to the primary and foreign keys.
NULLABLE_COLUMNS = {(FACT_TABLE, "customer_id")}
UNIQUE_CONSTRAINTS = [*PRIMARY_KEYS.items(), ("dim_date", "full_date")]
RANGE_CONSTRAINTS = {
    "dim_date": {"quarter": (1, 4), "month": (1, 12), "day_of_week": (1, 7)}
}
