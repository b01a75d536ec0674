"""The star schema: a sales line fact table with date, product and customer dimensions."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import date_key, day_name, truncate_to_day, month_name
from tillwise.functions.rules import UNKNOWN_DESCRIPTION
from tillwise.operators.joins import salted_lookup_join
from tillwise.operators.ordered import assign_row_numbers, ordinal_block
from tillwise.operators.ranking import compute_group_mode
from tillwise.schemas import DIM_DATE_SCHEMA, FACT_TABLE, FACT_SALES_LINE_SCHEMA
from tillwise.sources.folders import materialize
from tillwise.sources.tables import Star


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """Build the date dimension with one row per invoice date. Weeks start with Monday as day 1."""
    days = lines.select(truncate_to_day("invoice_at").alias("full_date")).distinct()
    day = F.col("full_date")
    return days.withColumns(
        {
            "date_key": date_key(day),
            "year": F.year(day),
            "quarter": F.quarter(day),
            "month": F.month(day),
            "month_name": month_name(day),
            "day_of_week": F.weekday(day) + 1,
            "day_name": day_name(day),
            "is_weekend": day_name(day).isin("Saturday", "Sunday"),
        }
    )


def build_product_dimension(lines: DataFrame, weight: str = "1") -> DataFrame:
    """Return each stock code with its most frequent description, weighting rows by ``weight``.

    Imputing missing descriptions doesn't change the mode, so this can run before or after it.
    """
    return compute_group_mode(lines, ["stock_code"], "description", weight).select(
        F.col("stock_code").alias("product_code"),
        F.coalesce("description", F.lit(UNKNOWN_DESCRIPTION)).alias(
            "product_description"
        ),
    )


def build_customer_dimension(lines: DataFrame) -> DataFrame:
    """Return distinct non-null customer IDs, including those with only cancellations or returns."""
    return lines.select("customer_id").filter("customer_id IS NOT NULL").distinct()


def build_fact_table(
    lines: DataFrame, last_line_id: int = 0, blocks: DataFrame | None = None
) -> DataFrame:
    """Build the fact table, assigning sequential IDs after ``last_line_id`` in source order."""
    return (
        assign_row_numbers(lines, "source_row", "sale_line_id", last_line_id, blocks)
        .withColumns(
            {"product_code": F.col("stock_code"), "date_key": date_key("invoice_at")}
        )
        .select(*FACT_SALES_LINE_SCHEMA.names)
    )


def build_dimensions(lines: DataFrame) -> dict[str, DataFrame]:
    """Build the three dimensions, keyed by table name, in a single pass over ``lines``."""
    return _build_dimensions_from_counts(_compute_line_counts(lines))


def build_star(lines: DataFrame) -> Star:
    """Build all four tables. ``lines`` is scanned several times and should be materialized."""
    line_counts = _compute_line_counts(lines)
    return {
        **_build_dimensions_from_counts(line_counts),
        FACT_TABLE: build_fact_table(lines, blocks=line_counts["blocks"]),
    }


def flatten(star: Star) -> DataFrame:
    """Denormalize the star schema, keeping every fact row. Unmatched attributes are null."""
    date_attributes = [name for name in DIM_DATE_SCHEMA.names if name != "date_key"]
    # There are normally no orphaned customer IDs, in which case the line-level join is skipped.
    fact_customers = build_customer_dimension(star[FACT_TABLE])
    orphan_customers = materialize(
        fact_customers.join(star["dim_customer"], "customer_id", "left_anti")
    )
    lines = star[FACT_TABLE].withColumn("stranger", F.lit(None))
    if not orphan_customers.isEmpty():
        identified = star[FACT_TABLE].filter("customer_id IS NOT NULL")
        orphan_flags = orphan_customers.withColumn("stranger", F.lit(True))
        flagged = salted_lookup_join(
            identified, orphan_flags, ["customer_id"], "sale_line_id"
        )
        lines = flagged.unionByName(lines.filter("customer_id IS NULL"))
    return (
        salted_lookup_join(lines, star["dim_product"], ["product_code"], "sale_line_id")
        .transform(with_calendar, star["dim_date"], "left")
        .selectExpr(
            *FACT_SALES_LINE_SCHEMA.names,
            "product_description",
            *date_attributes,
            "customer_id IS NOT NULL AND stranger IS NULL AS known_customer",
        )
    )


def with_calendar(
    fact: DataFrame, dim_date: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join the date dimension, which has one row per day regardless of data volume."""
    return fact.join(F.broadcast(dim_date), "date_key", how)


def _compute_line_counts(lines: DataFrame) -> dict[str, DataFrame]:
    """Count lines per day, product, customer and block of source rows in a single pass."""
    grouping_sets = {
        "days": ["invoice_at"],
        "products": ["stock_code", "description"],
        "customers": ["customer_id"],
        "blocks": ["_block"],
    }
    label_exprs = (
        F.when(F.grouping(keys[0]) == 0, name) for name, keys in grouping_sets.items()
    )
    counts = materialize(
        lines.select("*", ordinal_block("source_row"))
        .withColumn("invoice_at", truncate_to_day("invoice_at"))
        .groupingSets(list(grouping_sets.values()), *chain(*grouping_sets.values()))
        .agg(F.count("*").alias("count"), F.coalesce(*label_exprs).alias("tally")),
        partition_by="tally",
    )
    return {
        name: counts.filter(f"tally = '{name}'").select(*grouping_sets[name], "count")
        for name in grouping_sets
    }


def _build_dimensions_from_counts(
    line_counts: dict[str, DataFrame],
) -> dict[str, DataFrame]:
    return {
        "dim_date": build_date_dimension(line_counts["days"]),
        "dim_product": build_product_dimension(line_counts["products"], weight="count"),
        "dim_customer": build_customer_dimension(line_counts["customers"]),
    }
