"""Catalogue analysis: detect description changes, recoded products and corrupted product codes.

Inputs are deduplicated lines before descriptions are filled, since imputed values would bias results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import truncate_to_day
from tillwise.functions.money import total
from tillwise.functions.rules import is_sale
from tillwise.operators.graph import connected_components
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import compute_group_mode, top_rows
from tillwise.sources.folders import materialize


def build_description_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each product's most frequent description per sale date.

    Each version applies from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    """
    described_sales = lines.filter(is_sale() & F.expr("description != ''")).select(
        F.col("stock_code").alias("product_code"),
        truncate_to_day("invoice_at").alias("valid_from"),
        "description",
    )
    product_window = Window.partitionBy("product_code").orderBy(
        "valid_from"
    )  # One row per day.
    return (
        compute_group_mode(
            described_sales, ["product_code", "valid_from"], "description"
        )
        .withColumn("previous", F.lag("description").over(product_window))
        .filter("description IS DISTINCT FROM previous")
        .select(
            "product_code",
            F.row_number().over(product_window).alias("version_no"),
            "description",
            "valid_from",
            F.lead("valid_from").over(product_window).alias("valid_to"),
        )
    )


def find_code_families(lines: DataFrame) -> DataFrame:
    """Assign each sold code to a family: its connected component over shared descriptions."""
    code_descriptions = materialize(
        lines.filter(is_sale())
        .groupBy(F.col("stock_code").alias("product_code"), "description")
        .agg(total("line_revenue_gbp").alias("revenue"))
    )
    described_codes = code_descriptions.filter("description != ''")
    # Linking to the minimum code per description gives the same components as linking all pairs.
    min_codes = described_codes.groupBy("description").agg(
        F.min("product_code").alias("b")
    )
    edges = lookup_join(described_codes, min_codes, ["description"]).selectExpr(
        "product_code AS a", "b"
    )
    components = connected_components(edges).selectExpr(
        "node AS product_code", "component"
    )
    codes = materialize(
        code_descriptions.groupBy("product_code")
        .agg(total("revenue").alias("revenue"))
        .join(components, "product_code", "left")
        .withColumn("component", F.coalesce("component", "product_code"))
    )
    families = codes.groupBy("component").agg(
        F.min("product_code").alias("family_code"),
        F.count("*").alias("family_size"),
        total("revenue").alias("family_revenue_gbp"),
    )
    return lookup_join(codes, families, ["component"]).drop("component", "revenue")


def find_codes_missing_leading_zeros(lines: DataFrame) -> DataFrame:
    """Find numeric codes that match another code with its leading zeros stripped.

    Spreadsheets strip leading zeros, splitting a product's sales across two codes. A short code
    may also be a separate product, so it is reported only if most of its lines match the same
    zero-padded code. A line matches if that code was sold with the same description or, when the
    line has no description, at the same price. ``repaired_code`` is the code with the most matches.
    """
    normalized_description = F.upper(F.nullif("description", F.lit("")))
    code_stats = materialize(
        lines.filter(F.col("stock_code").rlike(r"\A[0-9]++\z"))
        .groupBy(
            "stock_code",
            normalized_description.alias("name"),
            F.expr("string(unit_price_gbp) AS price"),
        )
        .agg(
            F.count("*").alias("lines"),
            total("line_revenue_gbp").alias("revenue"),
            F.bool_or(is_sale()).alias("sold"),
        )
    )
    padded_codes = code_stats.filter("sold AND stock_code LIKE '0%'").selectExpr(
        "trim(LEADING '0' FROM stock_code) AS stock_code",
        "stock_code AS repaired_code",
        "explode(array(name, price)) AS clue",
    )
    best_matches = (
        code_stats.selectExpr("stock_code", "coalesce(name, price) AS clue", "lines")
        .join(padded_codes.distinct(), ["stock_code", "clue"])
        .groupBy("stock_code", "repaired_code")
        .agg(F.sum("lines").alias("matching_lines"))
        .transform(
            top_rows, [F.desc("matching_lines"), "repaired_code"], 1, by=["stock_code"]
        )
    )
    code_totals = code_stats.groupBy("stock_code").agg(
        F.sum("lines").alias("line_count"), total("revenue").alias("revenue_gbp")
    )
    return (
        best_matches.drop("place")
        .join(code_totals, "stock_code")
        .filter("2 * matching_lines > line_count")
    )
