"""Data quality audits of the raw lines and the effects of cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.functions.dates import truncate_to_day, truncate_to_month
from tillwise.functions.money import total, sum_where
from tillwise.operators.joins import combine_single_row_tables
from tillwise.operators.layout import quoted
from tillwise.plans import cleaning
from tillwise.schemas import INGESTION_FIELDS, LINE_FIELDS, TOTAL


def count_line_occurrences(raw_df: DataFrame) -> DataFrame:
    """Return the deduplicated lines, each with its occurrence count in ``copies``."""
    return cleaning.deduplicate_lines(raw_df, [F.count("*").alias("copies")])


def quality_report(
    raw_df: DataFrame,
    line_occurrences: DataFrame,
    duplicate_split: cleaning.DuplicateSplit | None = None,
) -> DataFrame:
    """Build a single row of data quality metrics from before, during and after cleaning.

    ``line_occurrences`` is the materialized result of ``count_line_occurrences(raw_df)``. Weighting
    it by ``copies`` gives the counts before deduplication without normalizing the source again.
    ``duplicate_split`` is an optional precomputed result of ``cleaning.split_possible_duplicates``.
    """
    raw_metrics = _compute_raw_metrics(
        *(duplicate_split or cleaning.split_possible_duplicates(raw_df))
    )
    metrics = combine_single_row_tables(
        raw_metrics,
        _compute_line_counts(line_occurrences),
        _compute_distinct_counts(line_occurrences),
    )
    return metrics.selectExpr(
        "raw_rows",
        "raw_columns",
        "raw_exact_duplicate_rows",
        "raw_missing_descriptions",
        "raw_missing_customer_ids",
        "raw_rows - valid_rows AS rows_missing_required_fields_removed",
        "zero_quantity_rows",
        "zero_or_negative_unit_price_rows",
        "negative_quantity_rows",
        "cancellation_rows",
        "clean_rows",
        "valid_rows - clean_rows AS clean_exact_duplicate_rows_removed",
        "clean_missing_customer_ids",
        "clean_missing_descriptions",
        "identified_customers",
        "distinct_products",
        "distinct_invoices_including_cancellations",
        "date_min",
        "date_max",
        "countries",
        "eligible_revenue_lines",
        "cancelled_invoices",
        "non_cancellation_return_lines",
        "rows_with_nonpositive_price",
    )


def find_duplicate_lines(raw_df: DataFrame) -> DataFrame:
    """Return the duplicated lines and the revenue that their extra copies would have added."""
    _, candidates = cleaning.split_possible_duplicates(raw_df)
    duplicates = (
        cleaning.normalize_with_raw_values(candidates)
        .filter(cleaning.is_valid())
        .groupBy(*LINE_FIELDS)
        .agg(
            F.min("source_row").alias("source_row"),
            F.count("*").alias("copies"),
            F.count_distinct(cleaning.RAW_VALUES_COLUMN).alias("raw_spellings"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter("copies > 1")
    )
    return cleaning.classify_lines(duplicates).select(
        "source_row",
        "invoice_no",
        "stock_code",
        "copies",
        "raw_spellings",
        "first_received_at",
        "last_received_at",
        F.expr("(copies - 1) * line_revenue_gbp")
        .cast(TOTAL)
        .alias("surplus_revenue_gbp"),
    )


def revenue_reconciliation(line_occurrences: DataFrame) -> DataFrame:
    """Break down the monthly face value of all valid rows into the five cleaning categories.

    ``line_occurrences`` is the result of ``count_line_occurrences``. Purchases and returns make up
    the reported net revenue.
    """
    line_amount = rules.compute_line_amount()
    line_category = F.expr("""CASE WHEN is_cancelled THEN 'cancelled'
                WHEN unit_price_gbp <= 0 THEN 'unpriced'
                WHEN quantity < 0 THEN 'returns'
                ELSE 'purchases' END""")
    return (
        line_occurrences.groupBy(truncate_to_month("invoice_at").alias("month"))
        .agg(
            total(line_amount * F.col("copies")).alias("face_value_gbp"),
            total(line_amount * F.expr("copies - 1")).alias("duplicates_gbp"),
            *(
                sum_where(line_category == category, line_amount).alias(
                    f"{category}_gbp"
                )
                for category in ("cancelled", "unpriced", "returns", "purchases")
            ),
        )
        .withColumn("net_revenue_gbp", F.expr("purchases_gbp + returns_gbp"))
    )


def find_inconsistent_invoices(lines: DataFrame) -> DataFrame:
    """Return the invoices whose lines have conflicting customers, countries or dates."""
    variants = lines.groupBy(
        "invoice_no",
        "customer_id",
        "country",
        truncate_to_day("invoice_at").alias("day"),
    ).count()
    return (
        variants.groupBy("invoice_no")
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.expr("sum(IF(customer_id IS NULL, count, 0))").alias("anonymous_lines"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("day").alias("invoice_days"),
            F.count_distinct(truncate_to_month("day")).alias("invoice_months"),
        )
        .filter(
            "customers > 1 OR countries > 1 OR invoice_days > 1"
            " OR (customers > 0 AND anonymous_lines > 0)"
        )
    )


def _compute_raw_metrics(
    unique_df: DataFrame, possible_duplicates: DataFrame
) -> DataFrame:
    columns = [quoted(name) for name in unique_df.drop(*INGESTION_FIELDS).columns]
    deduplicated_df = possible_duplicates.groupBy(*columns).agg(
        F.count("*").alias("copies")
    )
    row_occurrences = deduplicated_df.union(unique_df.select(*columns, F.lit(1)))
    return row_occurrences.selectExpr(
        f"{_count_rows_sql('true')} AS raw_rows",
        f"{len(columns)}L AS raw_columns",
        f"{_count_rows_sql('true')} - count(*) AS raw_exact_duplicate_rows",
        f"{_count_rows_sql('description IS NULL')} AS raw_missing_descriptions",
        f"{_count_rows_sql('customerid IS NULL')} AS raw_missing_customer_ids",
    )


def _compute_line_counts(line_occurrences: DataFrame) -> DataFrame:
    return cleaning.fill_descriptions(line_occurrences).selectExpr(
        f"{_count_rows_sql('true')} AS valid_rows",
        f"{_count_rows_sql('quantity = 0')} AS zero_quantity_rows",
        f"{_count_rows_sql('unit_price_gbp <= 0')} AS zero_or_negative_unit_price_rows",
        f"{_count_rows_sql('quantity < 0')} AS negative_quantity_rows",
        f"{_count_rows_sql('is_cancelled')} AS cancellation_rows",
        "count(*) AS clean_rows",
        "count_if(customer_id IS NULL) AS clean_missing_customer_ids",
        "count_if(description IS NULL) AS clean_missing_descriptions",
        "min(invoice_at) AS date_min",
        "max(invoice_at) AS date_max",
        "count_if(revenue_eligible) AS eligible_revenue_lines",
        "count_if(is_return) AS non_cancellation_return_lines",
        "count_if(unit_price_gbp <= 0) AS rows_with_nonpositive_price",
    )


def _compute_distinct_counts(lines: DataFrame) -> DataFrame:
    """Compute distinct counts separately, so the other counts aren't shuffled per distinct value."""
    return lines.selectExpr(
        "count(DISTINCT customer_id) AS identified_customers",
        "count(DISTINCT stock_code) AS distinct_products",
        "count(DISTINCT invoice_no) AS distinct_invoices_including_cancellations",
        "count(DISTINCT invoice_no) FILTER (WHERE is_cancelled) AS cancelled_invoices",
        "count(DISTINCT country) AS countries",
    )


def _count_rows_sql(condition: str) -> str:
    """Build a SQL aggregate that counts source rows matching a condition, including duplicates."""
    return f"coalesce(sum(copies) FILTER (WHERE {condition}), 0)"
