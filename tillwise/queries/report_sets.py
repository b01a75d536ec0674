"""Queries that write a full set of reports and return the key metrics of each."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillwise.jobs import batch, reports
from tillwise.operators.joins import union_by_name
from tillwise.queries import inputs
from tillwise.schemas import BIGINT, TEXT, TOTAL, build_schema
from tillwise.sources.folders import output_folder
from tillwise.sources.tables import table_path

_LINE_SUMMARY_SCHEMA = build_schema(
    item=TEXT, detail=TEXT, amount_gbp=TOTAL, tally=BIGINT
)
_LINE_SUMMARY_EXPRS = {
    "monthly_kpis": "month, NULL, revenue_gbp, order_count",
    "product_performance": "product_code, description, revenue_gbp, invoice_count",
    "country_performance": "country, NULL, revenue_gbp, invoice_count",
    "customer_rfm": "customer_id, rfm_score, monetary_gbp, frequency",
    "customer_segments": "segment, NULL, revenue_gbp, customer_count",
    "analysis_summary": (
        "'all', top_country_by_net_revenue, revenue_gbp, dataset_rows_after_cleaning"
    ),
    "column_profile": "column_name, data_type, NULL, null_count",
    "top_countries_by_lines": "country, NULL, NULL, line_count",
}

_WAREHOUSE_SUMMARY_SCHEMA = build_schema(
    item=TEXT, amount_gbp=TOTAL, tally=BIGINT, ratio=DoubleType()
)
_WAREHOUSE_SUMMARY_EXPRS = {
    "kpi_overview": "'all', net_revenue_gbp, positive_quantity_orders, average_order_value_gbp",
    "monthly_growth": "month_start, revenue_gbp, order_count, revenue_change_rate",
    "product_ranking": "product_code, revenue_gbp, invoice_count, revenue_share",
    "repeat_customer_split": "customer_type, positive_sales_gbp, customers, customer_share",
    "country_revenue": "country, revenue_gbp, order_count, NULL",
    "top_quartile_customers": "customer_id, revenue_gbp, invoice_count, NULL",
    "fact_quality_checks": "check_name, NULL, issue_count, NULL",
}


def stored_lines_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean lines once and build eight reports from that table alone."""
    output_dir = output_folder(spark, output)
    batch.write_clean_lines(inputs.read_raw_lines(spark, data_dir), output_dir)
    return _digest(
        reports.write_line_reports(spark, output_dir, output_dir),
        _LINE_SUMMARY_EXPRS,
        _LINE_SUMMARY_SCHEMA,
    )


def raw_to_warehouse_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw lines into a new warehouse and run its six analyses and eight quality checks."""
    source = table_path(data_dir, inputs.RAW_TABLE)
    namespace = f"tillwise_{uuid.uuid4().hex}"
    report_dfs = reports.load_and_report(
        spark, source, output_folder(spark, output), namespace
    )
    return _digest(report_dfs, _WAREHOUSE_SUMMARY_EXPRS, _WAREHOUSE_SUMMARY_SCHEMA)


def _digest(
    report_dfs: reports.Reports, summary_exprs: dict[str, str], schema: StructType
) -> DataFrame:
    def select_key_metrics(name: str) -> DataFrame:
        expr_field_pairs = zip(summary_exprs[name].split(", "), schema)
        typed_columns = (
            F.expr(expr).cast(field.dataType).alias(field.name)
            for expr, field in expr_field_pairs
        )
        return report_dfs[name].select(F.lit(name).alias("report"), *typed_columns)

    return union_by_name(map(select_key_metrics, report_dfs))
