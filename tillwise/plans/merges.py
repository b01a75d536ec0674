"""Validate a staged export and upsert it into the stored star schema. Rows are never deleted."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_month
from tillwise.operators.joins import lookup_join, lookup_join_skip_nulls
from tillwise.operators.ranking import compute_group_mode
from tillwise.schemas import (
    DIMENSION_KEYS,
    FACT_TABLE,
    FACT_SALES_LINE_SCHEMA,
    NULLABLE_COLUMNS,
)
from tillwise.sources.folders import materialize
from tillwise.sources.tables import Star

_FACT_COLUMNS = FACT_SALES_LINE_SCHEMA.names


class ValidationResult(NamedTuple):
    """Deduplicated staged fact rows: valid (``fit``) or rejected with a ``reason`` (``set_aside``)."""

    fit: DataFrame
    set_aside: DataFrame


def validate_staged_fact(stored: Star, staged: Star) -> ValidationResult:
    """Validate staged fact rows, rejecting those that would violate a warehouse constraint.

    A foreign key may match either the stored or the staged dimension. Otherwise valid rows that
    conflict on a ``sale_line_id`` are all rejected, since the correct one cannot be determined.
    """
    staged_rows = staged[FACT_TABLE].select(*_FACT_COLUMNS).distinct()
    checks = [
        f"WHEN {column} IS NULL THEN 'null {column}'"
        for column in _FACT_COLUMNS
        if (FACT_TABLE, column) not in NULLABLE_COLUMNS
    ]
    for name, key in DIMENSION_KEYS.items():
        keys = stored[name].select(key).union(staged[name].select(key)).distinct()
        key_lookup = keys.withColumn(f"in_{name}", F.lit(True))
        is_nullable = (FACT_TABLE, key) in NULLABLE_COLUMNS
        staged_rows = (
            lookup_join_skip_nulls(staged_rows, key_lookup, key)
            if is_nullable
            else lookup_join(staged_rows, key_lookup, [key])
        )
        checks.append(
            f"WHEN {key} IS NOT NULL AND in_{name} IS NULL THEN 'unknown {key}'"
        )
    checked_rows = materialize(
        staged_rows.selectExpr(*_FACT_COLUMNS, f"CASE {' '.join(checks)} END AS reason")
    )
    candidate_rows = checked_rows.filter("reason IS NULL").drop("reason")
    conflicting_ids = materialize(
        candidate_rows.groupBy("sale_line_id").count().filter("count > 1")
    )
    conflicting_rows = candidate_rows.join(conflicting_ids, "sale_line_id", "left_semi")
    return ValidationResult(
        fit=materialize(
            candidate_rows.join(conflicting_ids, "sale_line_id", "left_anti")
        ),
        set_aside=checked_rows.filter("reason IS NOT NULL").unionByName(
            conflicting_rows.withColumn("reason", F.lit("conflicting sale_line_id"))
        ),
    )


def detect_fact_changes(fact: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Return the inserts and updates in ``valid_rows``, with ``previous_invoice_at`` for updates."""
    # Compare only stored lines with a staged ID, so a small export does not shuffle the whole table.
    matched_rows = fact.join(valid_rows, "sale_line_id", "left_semi").select(
        "sale_line_id", F.struct(*_FACT_COLUMNS).alias("stored")
    )
    return (
        valid_rows.join(matched_rows, "sale_line_id", "left")
        .filter(~F.struct(*_FACT_COLUMNS).eqNullSafe(F.col("stored")))
        .selectExpr(
            *_FACT_COLUMNS,
            "IF(stored IS NULL, 'inserted', 'updated') AS merge_action",
            "stored.invoice_at AS previous_invoice_at",
        )
    )


def upsert_fact(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``detect_fact_changes`` output to the fact table, adding each line's ``merge_action``."""
    unchanged_rows = fact.join(changes, "sale_line_id", "left_anti")
    return unchanged_rows.selectExpr(
        *_FACT_COLUMNS, "'unchanged' AS merge_action"
    ).unionByName(changes.drop("previous_invoice_at"))


def count_changes_by_month(changes: DataFrame) -> DataFrame:
    """Count ``detect_fact_changes`` rows per month. A line whose month changed counts in both."""
    months = F.array_distinct(
        F.array(
            truncate_to_month("invoice_at"), truncate_to_month("previous_invoice_at")
        )
    )
    return (
        changes.select(F.explode(months).alias("month"))
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(F.count("*").alias("changed_lines"))
    )


def upsert_products(dim_product: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged products into the dimension using each code's most frequent staged description."""
    staged_descriptions = compute_group_mode(
        staged.dropna(), ["product_code"], "product_description"
    )
    return (
        dim_product.withColumnRenamed("product_description", "previous_description")
        .join(staged_descriptions, "product_code", "full")
        .selectExpr(
            "product_code",
            "coalesce(product_description, previous_description) AS product_description",
            "previous_description",
            """CASE WHEN previous_description IS NULL THEN 'inserted'
                    WHEN product_description != previous_description THEN 'updated'
                    ELSE 'unchanged' END AS merge_action""",
        )
    )
